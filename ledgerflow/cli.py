"""Command-line entry points for schedulers and long-running stream hosts.

    python -m ledgerflow.cli refresh --tables DIR --summary DIR [--as-of YYYY-MM-DD]
    python -m ledgerflow.cli ingest --source PATH [--format kafka] --root DIR [--once]
    python -m ledgerflow.cli dedup-ingest --source PATH --table DIR --dead-letters DIR --checkpoint DIR
    python -m ledgerflow.cli hourly --source PATH --grouping order|shop|product [--first-only]
                                    --table DIR --checkpoint DIR
    python -m ledgerflow.cli stalled-orders --source PATH --table DIR --checkpoint DIR [--hours N]
    python -m ledgerflow.cli sales-facts --tables DIR --out DIR
    python -m ledgerflow.cli store-state --tables DIR --state DIR
    python -m ledgerflow.cli delete --tables DIR --state DIR
    python -m ledgerflow.cli store-sales-tables --tables DIR [--database NAME]
    python -m ledgerflow.cli prune --tables DIR --out DIR [--keep-days N]
    python -m ledgerflow.cli add-migrations --table PATH --names NAME...
    python -m ledgerflow.cli add-products --tables DIR --table PATH
    python -m ledgerflow.cli upsert-items --source PATH --state DIR --checkpoint DIR
    python -m ledgerflow.cli daily-stream --source PATH --state DIR --checkpoint DIR
    python -m ledgerflow.cli job NAME --tables DIR --out DIR

``--source`` is a landed topic folder or file, or the bootstrap servers with
``--format kafka``; with ``--first-only`` it is the table that ``dedup-ingest``
fills. ``sales-facts`` replaces what an earlier run stored. ``delete`` applies the
table ``delete_requests`` to the orders, items and products that ``store-state`` stored.
``add-migrations`` and ``add-products`` append only what is not there yet. Without ``--once`` a stream runs until stopped; a restart
with the same checkpoint resumes where it left off.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import functions as F

from ledgerflow.session import build_session
from ledgerflow.sources.topics import read_topic_stream
from ledgerflow.schemas import ITEMS_TOPIC, ORDERS_TOPIC, PRODUCTS_TOPIC

JOB_MODULES = ["sales", "versions", "rules", "topics", "capture", "maintenance", "avro", "streams"]


def _stream(spark, args):
    topics = [PRODUCTS_TOPIC, ORDERS_TOPIC, ITEMS_TOPIC] if args.format == "kafka" else None
    return read_topic_stream(spark, args.source, fmt=args.format, topics=topics,
                             backlog=args.command != "hourly")


def _wait(queries, once):
    for q in queries:
        q.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job or start one stream."""
    parser = argparse.ArgumentParser(prog="ledgerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("--tables", required=True)
    r.add_argument("--summary", required=True)
    r.add_argument("--as-of")
    for name in ("ingest", "dedup-ingest", "hourly", "stalled-orders", "missing-orders", "upsert-items", "daily-stream"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True)
        p.add_argument("--format", default="parquet")
        p.add_argument("--once", action="store_true")
        p.add_argument("--checkpoint")
        p.add_argument("--root")
        p.add_argument("--table")
        p.add_argument("--dead-letters")
        p.add_argument("--state")
        p.add_argument("--grouping", default="order")
        p.add_argument("--first-only", action="store_true")
        p.add_argument("--hours", type=int, default=24)
        p.add_argument("--minutes", type=int, default=60)
        p.add_argument("--dropped", help="table that counts the late rows of each batch")
    f = sub.add_parser("sales-facts")
    f.add_argument("--tables", required=True)
    f.add_argument("--out", required=True)
    for name in ("store-state", "delete"):
        d = sub.add_parser(name)
        d.add_argument("--tables", required=True)
        d.add_argument("--state", required=True)
    b = sub.add_parser("store-sales-tables")
    b.add_argument("--tables", required=True)
    b.add_argument("--database", default="shop")
    k = sub.add_parser("prune")
    k.add_argument("--tables", required=True)
    k.add_argument("--out", required=True)
    k.add_argument("--keep-days", type=int, default=30)
    m = sub.add_parser("add-migrations")
    m.add_argument("--table", required=True)
    m.add_argument("--names", nargs="+", required=True)
    a = sub.add_parser("add-products")
    a.add_argument("--tables", required=True)
    a.add_argument("--table", required=True)
    j = sub.add_parser("job")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = build_session(f"ledgerflow-{args.command}")

    if args.command == "refresh":
        from ledgerflow.sinks.summary import refresh_daily_sales
        refresh_daily_sales(spark, args.tables, args.summary, as_of=args.as_of)
        return
    if args.command == "sales-facts":
        from ledgerflow.sinks.summary import refresh_sales_facts
        refresh_sales_facts(spark, args.tables, args.out)
        return
    if args.command in ("store-state", "delete"):
        from ledgerflow.sinks import deletes
        from ledgerflow.sources.tables import read_table
        state = deletes.shop_state(args.state)
        if args.command == "store-state":
            deletes.store_state(spark, args.tables, state)
        else:
            deletes.delete_requested(spark, read_table(spark, args.tables, "delete_requests"), state)
        return
    if args.command == "store-sales-tables":
        from ledgerflow.sinks.tables_ddl import store_sales_tables
        store_sales_tables(spark, args.tables, args.database)
        return
    if args.command == "prune":
        from ledgerflow.sinks.prune import prune_versions
        prune_versions(spark, args.tables, args.out, args.keep_days)
        return
    if args.command == "add-migrations":
        from ledgerflow.sinks.appends import append_migrations
        append_migrations(spark, args.table, args.names)
        return
    if args.command == "add-products":
        from ledgerflow.plans.topics import insert_if_absent_products
        from ledgerflow.sinks.appends import append_absent
        rows = insert_if_absent_products(spark, args.tables).withColumn("kafka_timestamp", F.current_timestamp())
        append_absent(spark, rows, args.table)
        return
    if args.command == "job":
        for mod in JOB_MODULES:
            m = importlib.import_module(f"ledgerflow.plans.{mod}")
            fn = getattr(m, args.name, None)
            if callable(fn):
                fn(spark, args.tables).write.mode("errorifexists").parquet(args.out)
                return
        raise SystemExit(f"unknown job {args.name}")

    if args.dropped:
        from ledgerflow.streaming.dropped import DroppedRows
        spark.streams.addListener(DroppedRows(spark, args.dropped))
    stream = None if args.first_only else _stream(spark, args)
    if args.command == "ingest":
        from ledgerflow.streaming.pipelines import start_cdc_ingest
        queries = start_cdc_ingest(stream, args.root, once=args.once)
    elif args.command == "dedup-ingest":
        from ledgerflow.streaming.pipelines import start_dedup_ingest
        queries = start_dedup_ingest(stream, args.table, args.dead_letters, args.checkpoint, once=args.once)
    elif args.command == "hourly":
        from ledgerflow.streaming import dedup, pipelines, windows
        records = (dedup.kept_stream(spark, args.source) if args.first_only
                   else windows.counted_records(pipelines.item_records(stream)))
        queries = [pipelines.start_hourly(records, args.grouping, args.table, args.checkpoint, once=args.once)]
    elif args.command == "stalled-orders":
        from ledgerflow.streaming.stalled import start_stalled_orders
        queries = [start_stalled_orders(stream, args.table, args.checkpoint, args.hours, once=args.once)]
    elif args.command == "missing-orders":
        from ledgerflow.streaming.missing_orders import start_missing_orders
        queries = [start_missing_orders(stream, args.table, args.checkpoint, args.minutes, once=args.once)]
    elif args.command == "upsert-items":
        from ledgerflow.operators import changes as ch
        from ledgerflow.streaming import state
        from ledgerflow.streaming.runner import start

        def each(batch, batch_id):
            state.upsert_batch(batch, batch_id, "order_items", args.state)

        queries = [start(ch.topic_records(stream, "order_items").writeStream.foreachBatch(each),
                         args.checkpoint, once=args.once)]
    else:
        from ledgerflow.streaming.daily import start_daily_sales
        queries = [start_daily_sales(stream, args.state, args.checkpoint, once=args.once)]
    _wait(queries, args.once)


if __name__ == "__main__":
    main()
