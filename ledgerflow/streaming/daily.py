"""Daily sales kept current from the order and order-item change streams.

One query reads both topics. The state holds every item and, per order, its
header with the sums over its items. For each changed item its old amounts are
subtracted from its order and the new ones added; for each changed order the
same happens to its day. A micro-batch therefore reads and writes only the
buckets of the rows it changes and the summary, which has one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.dates import utc_date
from ledgerflow.functions.money import line_cost, line_revenue
from ledgerflow.operators import changes as ch
from ledgerflow.operators import sales as sales_ops
from ledgerflow.schemas import ITEM_FIELDS, ITEMS_TOPIC, ORDER_FIELDS, ORDERS_TOPIC
from ledgerflow.sinks.buckets import StateTable
from ledgerflow.streaming.runner import foreach_batch, start
from ledgerflow.streaming.state import net_changes

SUMS = ["units", "revenue", "cost"]
SUMS_DDL = "units long, revenue decimal(38,2), cost decimal(38,2)"


def state_tables(root: str, span: int = 1 << 16) -> tuple[StateTable, StateTable, StateTable]:
    """Stored items, orders with the sums over their items, and sums per day."""
    return (StateTable(f"{root}/items", "id long, op string, order_id long, quantity long, price decimal(15,2), "
                       "cost_price decimal(15,2), kafka_offset long", "id", span),
            StateTable(f"{root}/orders", "order_id long, op string, status string, created_at timestamp, kafka_offset long, "
                       f"lines long, {SUMS_DDL}", "order_id", span),
            StateTable(f"{root}/days", f"day long, total_orders long, {SUMS_DDL}", "day", span))


def newest(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, the row with the highest offset; deletes stay, so that an older record cannot undo them."""
    best = rows.groupBy(key).agg(F.max_by(F.struct(*columns), "kafka_offset").alias("_b"))
    return best.select(key, *[f"_b.{c}" for c in columns])


def added_up(rows: DataFrame, key: str, sign: Column, counter: str, amounts: dict[str, Column]) -> DataFrame:
    """Signed sums of ``amounts`` and, as ``counter``, of the rows themselves."""
    types = {"units": "long", "revenue": "decimal(38,2)", "cost": "decimal(38,2)"}
    return rows.groupBy(key).agg(F.sum(sign).cast("long").alias(counter),
                                 *[F.sum(sign * a).cast(types[n]).alias(n) for n, a in amounts.items()])


def daily_batch(batch: DataFrame, batch_id: int, root: str, span: int = 1 << 16) -> None:
    """Take one micro-batch into the state and revise the days it affects."""
    spark = batch.sparkSession
    items, orders, days = state_tables(root, span)
    if batch_id <= days.last_batch(spark):
        return

    def changed(entity: str, fields: list[str]) -> DataFrame:
        return net_changes(ch.accepted(ch.decode(ch.topic_records(batch, entity), entity)), fields).persist()

    held = [changed("order_items", ITEM_FIELDS), changed("orders", ORDER_FIELDS)]
    try:
        item_rest = [c for c in spark.createDataFrame([], items.ddl).columns if c != "id"]
        touched = items.touched(held[0])
        old = items.read(spark, touched, before=batch_id)
        new = newest(old.unionByName(held[0].select(old.columns)), "id", item_rest)
        items.replace(new, touched, batch_id)
        new = items.read(spark, touched)

        ids, kept = held[0].select("id"), F.col("op").isNull() | (F.col("op") != "d")
        both = (old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
                .where(kept & F.col("order_id").isNotNull()).join(ids, "id", "left_semi"))
        moved = added_up(both, "order_id", F.col("sign"), "lines", {
            "units": F.col("quantity"), "revenue": line_revenue(F.col("price"), F.col("quantity")),
            "cost": line_cost(F.col("cost_price"), F.col("quantity"))}).persist()
        held.append(moved)

        heads = held[1].select(F.col("id").alias("order_id"), "op", "status", "created_at", "kafka_offset")
        order_ids = heads.select("order_id").union(moved.select("order_id")).distinct()
        touched = orders.touched(order_ids)
        old = orders.read(spark, touched, before=batch_id)
        parts = old.unionByName(heads, allowMissingColumns=True).unionByName(moved, allowMissingColumns=True)
        new = parts.groupBy("order_id").agg(
            F.max_by(F.struct("op", "status", "created_at", "kafka_offset"), "kafka_offset").alias("_h"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast(old.schema[c].dataType).alias(c) for c in ("lines", *SUMS)])
        orders.replace(new.select("order_id", "_h.*", "lines", *SUMS), touched, batch_id)
        new = orders.read(spark, touched)

        sold = kept & (F.col("status") == sales_ops.COMPLETED) & (F.col("lines") > 0)
        both = (old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
                .where(sold).join(order_ids, "order_id", "left_semi")
                .withColumn("day", F.unix_date(utc_date(F.col("created_at"))).cast("long")))
        revised = added_up(both, "day", F.col("sign"), "total_orders", {c: F.col(c) for c in SUMS}).persist()
        held.append(revised)
        touched = days.touched(revised)
        before = days.read(spark, touched, before=batch_id)
        sums = before.unionByName(revised).groupBy("day").agg(
            *[F.sum(c).cast(before.schema[c].dataType).alias(c) for c in ("total_orders", *SUMS)])
        days.replace(sums.where("total_orders > 0"), touched, batch_id)
    finally:
        for table in held:
            table.unpersist()


def start_daily_sales(stream: DataFrame, root: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Start the query that keeps daily sales current from both topics."""
    records = stream.filter(F.col("topic").isin(ORDERS_TOPIC, ITEMS_TOPIC))

    def each(batch: DataFrame, batch_id: int) -> None:
        daily_batch(batch, batch_id, root)

    return start(foreach_batch(records, each), checkpoint, once=once)


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """The current daily summary the stream maintains; days without sales have no row."""
    days = state_tables(root)[2].read(spark).withColumn("date", F.date_from_unix_date(F.col("day").cast("int"))).drop("day")
    return sales_ops.finish_sales(days).select(*sales_ops.SALES_COLUMNS)
