"""A plain-Python statement of how change records decode, for checking the Spark jobs.

It reads the landed topic with pyarrow and applies the decoding rules record
by record with the json module; nothing here uses Spark.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import re
from decimal import ROUND_DOWN, Decimal

import pyarrow.parquet as pq

UTC = dt.timezone.utc
ENTITY_FIELDS = {
    "shop.sales.products": ["id", "name", "description", "price", "cost_price", "created_at", "updated_at"],
    "shop.sales.orders": ["id", "customer_name", "status", "total_amount", "created_at", "updated_at"],
    "shop.sales.order_items": ["id", "order_id", "product_id", "quantity", "price", "cost_price",
                               "created_at", "updated_at"],
}
MONEY = {"price", "cost_price", "total_amount"}
TEXT = {"name", "description", "customer_name", "status"}
COUNT = {"order_id", "product_id", "quantity"}
MONTHS = {m: i + 1 for i, m in enumerate(
    ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])}


def load(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def distinct(records: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in records:
        k = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def is_int(v) -> bool:
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    return isinstance(v, str) and re.fullmatch(r"[0-9]+", v) is not None


def parse_time(raw):
    if raw is None:
        return None
    if isinstance(raw, bool):
        return None
    s = (str(raw) if not isinstance(raw, str) else raw).strip()
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})", s):
            base, frac_zone = s[:19], s[19:]
            zone = "+00:00" if frac_zone.endswith("Z") else frac_zone[-6:]
            t = dt.datetime.fromisoformat(base + zone)
        elif re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
            t = dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
        elif re.fullmatch(r"\d{14}", s):
            t = dt.datetime.strptime(s, "%Y%m%d%H%M%S").replace(tzinfo=UTC)
        elif re.fullmatch(r"\d{1,10}", s):
            t = dt.datetime.fromtimestamp(int(s), UTC)
        elif re.fullmatch(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", s):
            t = dt.datetime.strptime(s, "%d/%m/%Y %H:%M:%S").replace(tzinfo=UTC)
        elif re.fullmatch(r"[A-Z][a-z]{2}, \d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT", s):
            day, mon, year, hms = s[5:7], s[8:11], s[12:16], s[17:25]
            if mon not in MONTHS:
                return None
            h, m, sec = (int(x) for x in hms.split(":"))
            t = dt.datetime(int(year), MONTHS[mon], int(day), h, m, sec, tzinfo=UTC)
        else:
            return None
    except (ValueError, OverflowError, OSError):
        return None
    return t.astimezone(UTC).replace(microsecond=0, tzinfo=None)


def cut(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_DOWN)


def money(v, envelope: bool) -> Decimal:
    if v is None or isinstance(v, bool):
        return Decimal("0.00")
    if isinstance(v, (int, Decimal)):
        return cut(Decimal(v))
    if isinstance(v, float):
        return cut(Decimal(repr(v)))
    if isinstance(v, str):
        if envelope and re.fullmatch(r"[A-Za-z0-9+/]+={0,2}", v):
            try:
                raw = base64.b64decode(v, validate=True)
                if raw:
                    return Decimal(int.from_bytes(raw, "big", signed=True)) / 100
            except ValueError:
                pass
        try:
            return cut(Decimal(v.strip()))
        except Exception:
            return Decimal("0.00")
    return Decimal("0.00")


def text(v) -> str:
    if v is None:
        return ""
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def decode(record: dict, defaults_now: dt.datetime | None = None) -> dict | None:
    """Decoded record: fields, op and reason; None for skipped (null or {})."""
    payload = record["payload"]
    if payload is None:
        return None
    try:
        obj = json.loads(payload, parse_float=Decimal)
    except ValueError:
        obj = None
    if isinstance(obj, dict) and not obj:
        return None
    out = {"topic": record["topic"], "kafka_partition": record["kafka_partition"],
           "kafka_offset": record["kafka_offset"], "kafka_ts": record["kafka_ts"],
           "payload": payload, "reason": None, "op": None}
    if not isinstance(obj, dict):
        out["reason"] = "malformed_json"
        return out
    envelope = "op" in obj
    if envelope:
        out["op"] = obj.get("op")
        img = obj.get("before") if obj.get("op") == "d" else obj.get("after")
    else:
        img = obj
        out["op"] = "d" if obj.get("__deleted") == "true" else None
    if not isinstance(img, dict) or not is_int(img.get("id")) or int(img["id"]) >= 2 ** 63:
        out["reason"] = "bad_id"
        return out
    fields = ENTITY_FIELDS[record["topic"]]
    for f in fields:
        v = img.get(f)
        if f == "id":
            out[f] = int(v)
        elif f in COUNT:
            n = int(v) if is_int(v) or (isinstance(v, int) and not isinstance(v, bool)) else 0
            out[f] = n if n >= 0 else 0
            if defaults_now is not None and f == "quantity":
                out[f] = 1 if f not in img else (None if v is None else out[f])
        elif f in MONEY:
            out[f] = money(v, envelope)
        elif f in TEXT:
            out[f] = text(v)
        else:
            if defaults_now is not None and f not in img:
                out[f] = defaults_now
            else:
                out[f] = parse_time(v)
    if out["created_at"] is None or out["updated_at"] is None:
        out["reason"] = "bad_timestamp"
    return out


def decoded(records: list[dict], topic: str | None = None, **kw) -> list[dict]:
    rows = []
    for r in distinct(records):
        if topic and r["topic"] != topic:
            continue
        d = decode(r, **kw)
        if d is not None:
            rows.append(d)
    return rows


def latest(accepted: list[dict]) -> dict[int, dict]:
    best: dict[int, dict] = {}
    for r in accepted:
        cur = best.get(r["id"])
        if cur is None or r["kafka_offset"] > cur["kafka_offset"]:
            best[r["id"]] = r
    return {k: v for k, v in best.items() if v["op"] != "d"}
