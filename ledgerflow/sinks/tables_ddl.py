"""Creating the namespaces and typed tables of the analytical store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import sales as sales_ops
from ledgerflow.operators.versions import latest_items, latest_orders
from ledgerflow.schemas import TABLE_SCHEMAS
from ledgerflow.sources.tables import read_table


def create_tables(spark: SparkSession, database: str = "shop", location: str | None = None,
                  reset: bool = False) -> list[str]:
    """Create (or, with ``reset``, recreate) the stored tables as Parquet tables."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    made = []
    for name, schema in TABLE_SCHEMAS.items():
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet")
        made.append(f"{database}.{name}")
    return made


def append_sorted(df, table: str, key: str = "id") -> None:
    """Append rows in key order within each file, keeping every version of a key."""
    df.sortWithinPartitions(key).write.mode("append").insertInto(table)


def store_sales_tables(spark: SparkSession, tables_dir: str, database: str = "shop", buckets: int = 200) -> None:
    """Store current orders and items in equal buckets of the order id, sorted by it, in place of earlier ones.

    Reports that join the two then read matching buckets side by side and
    shuffle neither table. ``buckets`` should give files of a few hundred MB.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, key, rows in (("current_orders", "id", latest_orders(read_table(spark, tables_dir, "order_versions"))),
                            ("current_items", "order_id", latest_items(read_table(spark, tables_dir, "item_versions")))):
        rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).mode("overwrite").saveAsTable(f"{database}.{name}")


def stored_daily_sales(spark: SparkSession, database: str = "shop") -> DataFrame:
    """Daily sales over all history from the tables of ``store_sales_tables``."""
    return sales_ops.daily_sales(spark.table(f"{database}.current_orders"), spark.table(f"{database}.current_items"), None, None)
