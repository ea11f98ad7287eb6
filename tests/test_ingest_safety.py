"""Records that once got lost, stopped a job or came back; all payloads here are made up for the tests."""

from __future__ import annotations

import base64
import json
import os

from pyspark.sql import functions as F

from ledgerflow.functions import json_fields, money, times
from ledgerflow.schemas import ITEMS_TOPIC
from ledgerflow.sinks.tables import read_batches
from ledgerflow.sources.topics import read_topic_stream
from ledgerflow.streaming import ingest, state
from ledgerflow.streaming.runner import run_to_end


def record(partition, offset, day, op="c", item=None):
    row = {"id": item or 100 * partition + offset, "order_id": 1, "product_id": 1, "quantity": 1, "price": 2.5,
           "cost_price": 1.5, "created_at": f"2025-05-{day:02d}T10:00:00Z", "updated_at": f"2025-05-{day:02d}T10:00:00Z"}
    image = {"before": row, "after": None} if op == "d" else {"before": None, "after": row}
    return (ITEMS_TOPIC, partition, offset, f"2025-05-{day:02d} 10:00:00", json.dumps({"id": row["id"]}),
            json.dumps({**image, "source": {"file": "b.1", "pos": offset, "row": 0}, "op": op, "ts_ms": 1}))


def landed(spark, records):
    names = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "payload"]
    return spark.createDataFrame(records, names).select(
        "topic", F.col("kafka_partition").cast("int"), F.col("kafka_offset").cast("long"),
        F.col("kafka_ts").cast("timestamp"), "msg_key", "payload")


def test_a_lagging_partition_and_a_redelivered_copy_are_stored_exactly_once(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    parts = [[record(0, o, 20) for o in range(3)] + [record(1, 0, 2)],
             [record(1, o, 2) for o in range(1, 5)] + [record(0, 2, 20), record(0, 3, 20), record(0, 3, 20)]]
    for number, part in enumerate(parts):
        landed(spark, part).coalesce(1).write.parquet(str(source / f"part{number}"))
        run_to_end(ingest.start_ingest(read_topic_stream(spark, f"{source}/*"), "order_items", str(tmp_path / "table"),
                                       str(tmp_path / "dead"), str(tmp_path / "checkpoint"), once=True))
    got = sorted((r.kafka_partition, r.kafka_offset) for r in read_batches(spark, str(tmp_path / "table")).collect())
    assert got == [(0, o) for o in range(4)] + [(1, o) for o in range(5)]


def test_each_batch_is_read_once_and_its_highest_offsets_are_kept(spark, tmp_path):
    """Accepted, rejected and empty records, some of them twice; empty ones come last in both partitions."""
    source = tmp_path / "in"
    source.mkdir()
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def odd(partition, offset, payload):
        return (*record(partition, offset, 3)[:5], payload)

    def positions(path):
        return sorted((r.kafka_partition, r.kafka_offset) for r in read_batches(spark, str(tmp_path / path)).collect())

    first = [record(0, 0, 2), record(0, 0, 2), odd(0, 1, "{broken"), odd(0, 1, "{broken"), odd(0, 2, None),
             record(1, 0, 2), odd(1, 1, '{"id": null}'), odd(1, 2, " { } ")]
    second = [odd(0, 2, None), record(0, 3, 4), odd(1, 1, '{"id": null}'), odd(2, 0, "{}")]
    marks = []
    for number, part in enumerate([first, second]):
        landed(spark, part).coalesce(1).write.parquet(str(source / f"part{number}"))
        stream = read_topic_stream(spark, f"{source}/*")
        run_to_end(ingest.start_ingest(stream.mapInArrow(counted, stream.schema), "order_items",
                                       str(tmp_path / "table"), str(tmp_path / "dead"), str(tmp_path / "checkpoint"), once=True))
        marks.append(sorted(tuple(r) for r in ingest.stored_offsets(spark, str(tmp_path / "table"), number + 1).collect()))
    assert positions("table") == [(0, 0), (0, 3), (1, 0)]
    assert positions("dead") == [(0, 1), (1, 1)]
    assert marks == [[(ITEMS_TOPIC, 0, 2), (ITEMS_TOPIC, 1, 2)],
                     [(ITEMS_TOPIC, 0, 3), (ITEMS_TOPIC, 1, 2), (ITEMS_TOPIC, 2, 0)]]
    assert seen.value == len(first) + len(second)


def test_columns_that_are_stored_nowhere_are_not_read(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    landed(spark, [record(0, 0, 2), (*record(0, 1, 2)[:5], "{broken")]).coalesce(1).write.parquet(str(source / "part0"))
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    stream = read_topic_stream(spark, f"{source}/*").withColumn("msg_key", counted("msg_key")).withColumn(
        "kafka_ts", counted(F.col("kafka_ts").cast("string")).cast("timestamp"))
    run_to_end(ingest.start_ingest(stream, "order_items", str(tmp_path / "table"), str(tmp_path / "dead"),
                                   str(tmp_path / "checkpoint"), once=True))
    assert [r.kafka_offset for r in read_batches(spark, str(tmp_path / "table")).collect()] == [0]
    assert [(r.kafka_offset, r.payload) for r in read_batches(spark, str(tmp_path / "dead")).collect()] == [(1, "{broken")]
    assert read.value == 0


def test_deleted_items_stay_deleted_after_compaction(spark, tmp_path):
    root = os.fspath(tmp_path / "state")
    for batch, change in enumerate([record(0, 0, 1, item=7), record(0, 1, 2, "d", item=7), record(0, 0, 1, item=7)]):
        state.upsert_batch(landed(spark, [change]), batch, "order_items", root, compact_every=2)
    assert state.read_state(spark, root, state.state_ddl("order_items")).count() == 0


def test_odd_values_are_rejected_instead_of_stopping_the_job(spark):
    row = spark.range(1).select(
        money.money_from_base64(F.lit("12345")).alias("not_base64"),
        money.money_from_base64(F.lit(base64.b64encode((500).to_bytes(10, "big")).decode())).alias("long"),
        money.money_from_base64(F.lit(base64.b64encode((-500).to_bytes(10, "big", signed=True)).decode())).alias("long_negative"),
        times.parse_change_time(F.lit("9999999999999")).alias("far"),
        times.parse_change_time(F.lit("1748772000000")).alias("millis"),
        times.parse_change_time(F.lit("1748772000")).cast("long").alias("seconds"),
        json_fields.parse(F.lit('{"id": 1} xyz')).isNull().alias("trailing"),
        json_fields.parse(F.lit('{"id": 1}')).isNull().alias("plain")).first()
    assert row.not_base64 is None and row.far is None and row.millis is None
    assert (float(row.long), float(row.long_negative)) == (5.0, -5.0)
    assert row.seconds == 1748772000 and row.trailing and not row.plain
