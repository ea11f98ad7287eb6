"""Stored counts of late rows against a count made from the batches themselves."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import time

from ledgerflow.streaming import pipelines
from ledgerflow.streaming.dropped import DroppedRows, read_dropped

SCHEMA = ("kafka_partition int, kafka_offset long, order_id long, product_id long, quantity long, "
          "price decimal(15,2), cost_price decimal(15,2), created_at timestamp")


def test_stored_counts_equal_the_late_rows_of_each_batch(spark):
    """Made-up item records in four batches, some of them hours behind the newest one."""
    pick = random.Random(6)
    work = tempfile.mkdtemp(prefix="dropped-", dir="/tmp")
    listener = DroppedRows(spark, f"{work}/dropped")
    spark.streams.addListener(listener)
    noon, offset, newest, want = dt.datetime(2025, 5, 1, 12), 0, None, []
    try:
        for batch in range(4):
            times = [noon + dt.timedelta(hours=2 * batch, minutes=pick.randint(-240, 60)) for _ in range(40)]
            # A window is closed once the newest time of earlier batches, less ten seconds, has passed its end.
            late = [t for t in times if newest and t.replace(minute=0) + dt.timedelta(hours=1) <= newest - dt.timedelta(seconds=10)]
            want += [len(late)] if late else []
            newest = max([*times, newest] if newest else times)
            rows = [(0, offset + n, n, 1, 1, None, None, t) for n, t in enumerate(times)]
            offset += len(rows)
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{work}/in/part{batch}")
            query = pipelines.start_hourly(spark.readStream.schema(SCHEMA).parquet(f"{work}/in/*"), "order", f"{work}/hourly",
                                           f"{work}/checkpoint", once=True)
            query.awaitTermination()
        until = time.time() + 30
        while True:
            got = [r.dropped_rows for r in read_dropped(spark, f"{work}/dropped", query.id).orderBy("batch_id").collect()]
            if len(got) >= len(want) or time.time() > until:
                break
            time.sleep(0.5)
    finally:
        spark.streams.removeListener(listener)
    assert got == want and len(want) == 3
