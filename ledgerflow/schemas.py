"""Declared schemas of the stored tables, the change topic and job outputs.

Tables are always read with these schemas, never inferred. Money is
DECIMAL(15,2), keys and counters are BIGINT and instants are TIMESTAMP (UTC).
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

PRODUCT_FIELDS = ["id", "name", "description", "price", "cost_price", "created_at", "updated_at"]
ORDER_FIELDS = ["id", "customer_name", "status", "total_amount", "created_at", "updated_at"]
ITEM_FIELDS = ["id", "order_id", "product_id", "quantity", "price", "cost_price",
               "created_at", "updated_at"]


PRODUCT_VERSIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("cost_price", MONEY),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
])

ORDER_VERSIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
])

ITEM_VERSIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", MONEY),
    T.StructField("cost_price", MONEY),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
])

DAILY_SALES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_items_sold", T.LongType()),
    T.StructField("total_revenue", MONEY),
    T.StructField("total_cost", MONEY),
    T.StructField("total_profit", MONEY),
    T.StructField("average_order_value", MONEY),
])

DELETE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

MIGRATION_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("migration_name", T.StringType()),
    T.StructField("applied_at", T.TimestampType()),
])

# A landed change topic: one row per record as the broker delivered it.
CDC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

SCHEMA_HISTORY = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# A landed topic whose keys and values are registry-framed Avro, and the registry.
AVRO_MESSAGES = T.StructType([
    *CDC_MESSAGES.fields[:4],
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
])

AVRO_SCHEMAS = T.StructType([
    T.StructField("schema_id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("schema", T.StringType()),
])

DEAD_LETTERS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])

TABLE_SCHEMAS = {
    "product_versions": PRODUCT_VERSIONS,
    "order_versions": ORDER_VERSIONS,
    "item_versions": ITEM_VERSIONS,
    "daily_sales_stats": DAILY_SALES,
    "delete_requests": DELETE_REQUESTS,
    "migration_history": MIGRATION_HISTORY,
    "cdc_messages": CDC_MESSAGES,
    "schema_history": SCHEMA_HISTORY,
    "avro_messages": AVRO_MESSAGES,
    "avro_schemas": AVRO_SCHEMAS,
}

# Change topics of the shop database, one per captured table.
PRODUCTS_TOPIC = "shop.sales.products"
ORDERS_TOPIC = "shop.sales.orders"
ITEMS_TOPIC = "shop.sales.order_items"
