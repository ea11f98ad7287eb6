"""Decoding change records of the shop topics into typed rows.

A landed record is ``topic, kafka_partition, kafka_offset, kafka_ts, msg_key,
payload``. The payload is either a change envelope (``before``, ``after``,
``source``, ``op``, ``ts_ms``) or a flat row already unwrapped (a delete then
carries ``"__deleted": "true"``). Decoding:

* null payloads and ``{}`` are skipped silently;
* the row image is ``after`` of an envelope, ``before`` when ``op`` is ``d``,
  or the flat object itself;
* a record is rejected, with the first failing reason, when the payload is not
  a JSON object (``malformed_json``), when the image has no integer id
  (``bad_id``), or when ``created_at`` / ``updated_at`` is absent or in no
  accepted shape (``bad_timestamp``);
* other fields get defaults: integers 0, money 0 (base64 in envelopes),
  text ''.

All of it is Column expressions over one variant parse per record, so the
same code serves batch reads and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json_fields as J
from ledgerflow.functions.once import computed_once
from ledgerflow.functions.times import parse_change_time
from ledgerflow.schemas import (ITEM_FIELDS, ITEMS_TOPIC, ORDER_FIELDS, ORDERS_TOPIC,
                                PRODUCT_FIELDS, PRODUCTS_TOPIC)

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

# How each row field decodes.
FIELD_KINDS = {
    "id": "key", "order_id": "count", "product_id": "count", "quantity": "count",
    "price": "money", "cost_price": "money", "total_amount": "money",
    "name": "text", "description": "text", "customer_name": "text", "status": "text",
    "created_at": "time", "updated_at": "time",
}

ENTITY_FIELDS = {"products": PRODUCT_FIELDS, "orders": ORDER_FIELDS, "order_items": ITEM_FIELDS}
ENTITY_TOPICS = {"products": PRODUCTS_TOPIC, "orders": ORDERS_TOPIC, "order_items": ITEMS_TOPIC}

REASONS = ["malformed_json", "bad_id", "bad_timestamp"]
EMPTY = "empty"
EMPTY_OBJECT = r"^\s*\{\s*\}\s*$"
OBJECT_START = r"^\s*\{"


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record identity.

    Landed rows that agree on (topic, partition, offset) are exact copies, so a
    whole-row ``distinct`` removes them; it plans as a hash aggregation, where
    keeping one arbitrary row per key would need a sort-based one.
    """
    return messages.distinct()


def topic_records(messages: DataFrame, entity: str) -> DataFrame:
    """Records of one table's topic (the filter reaches the Parquet scan)."""
    return messages.filter(F.col("topic") == F.lit(ENTITY_TOPICS[entity]))


def is_empty(payload: Column) -> Column:
    """Whether a payload is null or ``{}`` and so carries no row."""
    return payload.isNull() | payload.rlike(EMPTY_OBJECT)


def with_image(messages: DataFrame) -> DataFrame:
    """Parse each payload once and locate its row image and change kind.

    Adds ``_v`` (payload variant), ``_env`` (is an envelope), ``op``, ``_img``
    (row image variant), ``_skip`` (null or ``{}``) and ``_object`` (payload is
    a JSON object).
    """
    payload = F.col("payload")
    df = J.with_parsed(messages, "payload", "_v")
    v = F.col("_v")
    env = J.node(v, "$.op").isNotNull()
    env_op = J.text(v, "$.op")
    deleted_flag = F.coalesce(J.text(v, "$.__deleted") == F.lit("true"), F.lit(False))
    image = F.when(env, F.when(env_op == F.lit("d"), J.node(v, "$.before"))
                   .otherwise(J.node(v, "$.after"))).otherwise(v)
    return computed_once(df, {
        "_env": env,
        "op": F.when(env, env_op).when(deleted_flag, F.lit("d")),
        "_img": image,
        "_skip": is_empty(payload),
        "_object": v.isNotNull() & payload.rlike(OBJECT_START),
    })


NEEDS_KIND = {"key", "count", "money"}


def field_parts(fields: list[str], img: Column, presence: bool = False) -> list[Column]:
    """Per field, the value's type name and text, read once from the row image.

    Later projections type these columns; keeping the variant reads in their
    own projection means each is evaluated once per record and the generated
    code for the typing step stays small.
    """
    parts = []
    for f in fields:
        path = f"$.{f}"
        if FIELD_KINDS[f] in NEEDS_KIND:
            parts.append(J.kind(img, path).alias(f"_k_{f}"))
        parts.append(J.text(img, path).alias(f"_s_{f}"))
        if presence:
            parts.append(J.node(img, path).isNotNull().alias(f"_p_{f}"))
            parts.append(F.is_variant_null(J.node(img, path)).alias(f"_n_{f}"))
    return parts


def field_value(field: str, env: Column) -> Column:
    """The typed value of ``field`` from its extracted parts."""
    k = FIELD_KINDS[field]
    t = F.col(f"_s_{field}")
    if k == "key":
        return J.integer_from(F.col(f"_k_{field}"), t)
    if k == "count":
        return J.count_from(F.col(f"_k_{field}"), t)
    if k == "money":
        return J.money_from(F.col(f"_k_{field}"), t, env)
    if k == "text":
        return F.coalesce(t, F.lit(""))
    return parse_change_time(t)


def reject_reason(obj: Column, rid: Column, created: Column, updated: Column) -> Column:
    """First failing rule, or NULL for an accepted record."""
    return (F.when(~obj, F.lit("malformed_json"))
            .when(rid.isNull(), F.lit("bad_id"))
            .when(created.isNull() | updated.isNull(), F.lit("bad_timestamp")))


def decode(messages: DataFrame, entity: str, item_defaults: Column | None = None,
           keep_empty: bool = False) -> DataFrame:
    """Decode records of ``entity`` ('products', 'orders' or 'order_items').

    Returns every non-skipped record with its typed row fields, ``op``, record
    identity, ``kafka_ts``, ``payload`` and ``reason`` (NULL when accepted).
    With ``item_defaults`` (a timestamp), the operational table defaults apply
    instead: an absent quantity is 1 (JSON null stays NULL) and absent times
    take that timestamp. With ``keep_empty``, skipped records stay, with the
    reason ``EMPTY``.
    """
    fields = ENTITY_FIELDS[entity]
    df = with_image(messages)
    df = df if keep_empty else df.filter(~F.col("_skip"))
    staged = df.select(*messages.columns, "op", "_env", "_object", "_skip",
                       *field_parts(fields, F.col("_img"), presence=item_defaults is not None))
    env = F.col("_env")
    values = {f: field_value(f, env) for f in fields}
    if item_defaults is not None:
        for t in ("created_at", "updated_at"):
            values[t] = F.when(~F.col(f"_p_{t}"), item_defaults).otherwise(values[t])
        if "quantity" in values:
            values["quantity"] = (F.when(~F.col("_p_quantity"), F.lit(1).cast("long"))
                                  .when(F.col("_n_quantity"), F.lit(None).cast("long"))
                                  .otherwise(values["quantity"]))
    typed = computed_once(staged, values)
    reason = reject_reason(F.col("_object"), F.col("id"), F.col("created_at"), F.col("updated_at"))
    if keep_empty:
        reason = F.when(F.col("_skip"), F.lit(EMPTY)).otherwise(reason)
    return typed.select(*messages.columns, "op", *fields, reason.alias("reason"))


def accepted(decoded: DataFrame) -> DataFrame:
    """Decoded records that no rule rejected, without the reason column."""
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected records as dead letters: identity, payload and reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "payload", "reason")


def dead_letters(messages: DataFrame) -> DataFrame:
    """Rejected records of all three topics with the reason, one per record.

    Only the id and the two times decide rejection, so the other fields are
    never decoded here. Copies are removed after the filter, so only the few
    rejected records cross the shuffle, not the whole topic.
    """
    checked = ["id", "created_at", "updated_at"]
    df = with_image(messages).filter(~F.col("_skip"))
    staged = df.select("topic", "kafka_partition", "kafka_offset", "payload", "_object",
                       *field_parts(checked, F.col("_img")))
    env = F.lit(False)
    out = staged.select("topic", "kafka_partition", "kafka_offset", "payload",
                        reject_reason(F.col("_object"), field_value("id", env),
                                      field_value("created_at", env),
                                      field_value("updated_at", env)).alias("reason"))
    return out.filter(F.col("reason").isNotNull()).distinct()


def latest_changes(decoded_ok: DataFrame, fields: list[str]) -> DataFrame:
    """Per id, the accepted record with the highest offset; deleted ids removed.

    Copies of one record carry the same change, so no de-duplication is needed
    before the per-id maximum.
    """
    rest = [f for f in fields if f != "id"]
    best = decoded_ok.groupBy("id").agg(F.max_by(
        F.struct("op", *rest, "kafka_partition", "kafka_offset"), "kafka_offset").alias("_b"))
    kept = best.filter(~F.coalesce(F.col("_b.op") == F.lit("d"), F.lit(False)))
    return kept.select("id", *[F.col(f"_b.{c}").alias(c) for c in rest],
                       F.col("_b.kafka_partition").alias("kafka_partition"),
                       F.col("_b.kafka_offset").alias("kafka_offset"))


def first_changes(decoded_ok: DataFrame, fields: list[str]) -> DataFrame:
    """Per id, the accepted record with the lowest offset."""
    rest = [f for f in fields if f != "id"]
    best = decoded_ok.groupBy("id").agg(F.min_by(
        F.struct("op", *rest, "kafka_partition", "kafka_offset", "kafka_ts"),
        "kafka_offset").alias("_b"))
    return best.select("id", *[F.col(f"_b.{c}").alias(c) for c in
                               ["op", *rest, "kafka_partition", "kafka_offset", "kafka_ts"]])


def change_times(messages: DataFrame) -> DataFrame:
    """Per distinct record with a row image and per time field present in it:
    the raw text and the UTC instant it denotes (NULL when unreadable).

    Copies of a record give identical rows, so they are removed from the small
    output rows rather than from the landed records.
    """
    df = with_image(messages).filter(
        ~F.col("_skip") & F.col("_object") & F.col("_img").isNotNull()
        & ~F.is_variant_null(F.col("_img")))
    fields = F.array(*[F.struct(F.lit(f).alias("field"), J.text(F.col("_img"), f"$.{f}").alias("raw"),
                                J.node(F.col("_img"), f"$.{f}").isNotNull().alias("has"))
                       for f in ("created_at", "updated_at")])
    exploded = df.select("topic", "kafka_partition", "kafka_offset", F.explode(fields).alias("t"))
    return exploded.filter(F.col("t.has")).select(
        "topic", "kafka_partition", "kafka_offset", F.col("t.field").alias("field"),
        F.col("t.raw").alias("raw"), parse_change_time(F.col("t.raw")).alias("parsed")).distinct()


def dead_letter_counts(rejected_records: DataFrame) -> DataFrame:
    """Rejected records per topic, reason and UTC arrival day."""
    from ledgerflow.functions.dates import utc_date
    return (rejected_records.groupBy("topic", "reason", utc_date(F.col("kafka_ts")).alias("date"))
            .agg(F.count(F.lit(1)).alias("records")))


def dead_letters_with_arrival(messages: DataFrame) -> DataFrame:
    """Like ``dead_letters`` but keeping each record's arrival time instead of
    its payload."""
    checked = ["id", "created_at", "updated_at"]
    df = with_image(messages).filter(~F.col("_skip"))
    staged = df.select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "_object",
                       *field_parts(checked, F.col("_img")))
    env = F.lit(False)
    out = staged.select("topic", "kafka_partition", "kafka_offset", "kafka_ts",
                        reject_reason(F.col("_object"), field_value("id", env),
                                      field_value("created_at", env),
                                      field_value("updated_at", env)).alias("reason"))
    return out.filter(F.col("reason").isNotNull()).distinct()
