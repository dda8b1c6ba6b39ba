"""Decode and validate landed topic records with explicit value schemas.

Values are JSON.  Each decoder parses a value once into a ``VARIANT``
(``try_parse_json``), which keeps the JSON type of every field, so the
rules below are checked exactly and without schema inference:

* an *integer* is a JSON number written without fraction or exponent
  that fits in 64 bits (``123``; not ``123.0``, ``1e2`` or ``"123"``),
* a *number* is any JSON number, never a quoted one,
* field names are case-sensitive; extra fields, their order and spacing
  are ignored.

Every decoder returns the record columns plus typed fields and a
``reason`` column: null for a valid record, else the first rule it breaks.
``valid_*`` and ``rejects`` split on it, so every record lands in
exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.geo import location_id
from vigil.functions.money import AMOUNT_TYPE
from vigil.functions.time import ms_to_timestamp

_INTEGER = "BIGINT"
_NUMBER_PREFIXES = ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")

#: Largest order amount magnitude (exclusive).
MAX_AMOUNT = 10 ** 14
#: Most decimals an order amount may carry.
AMOUNT_SCALE = 4

#: Mark that closes a record while it is parsed.
_END = "end of record"

# Reasons, in the order they are tried.
VISIT_REASONS = ["null_key", "null_value", "not_object", "bad_person", "bad_location",
                 "bad_timestamp"]
ORDER_REASONS = ["null_value", "not_object", "bad_customer", "bad_amount"]
WATCHLIST_REASONS = ["null_key", "not_object", "bad_coordinates"]

VISIT_COLUMNS = ["kafka_partition", "kafka_offset", "log_time", "record_key", "person_id",
                 "location_id", "ts_ms", "event_time"]
ORDER_COLUMNS = ["kafka_partition", "kafka_offset", "log_time", "record_key", "order_id",
                 "customer_id", "order_sum"]
WATCHLIST_COLUMNS = ["kafka_partition", "kafka_offset", "log_time", "location_key", "deleted",
                     "location_id", "name", "longitude", "latitude"]

# Typed coordinate values; JSON types are checked on the variant, this parse
# keeps the exact doubles (including -0.0, which a variant stores as 0).
_COORDINATES = "longitude double, latitude double"


def _field_type(field: str) -> Column:
    """JSON type of a top-level field of ``_v`` (null when absent)."""
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{field}'))")


def _is_object() -> Column:
    return F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))


def _is_integer(field: str) -> Column:
    return F.coalesce(_field_type(field) == F.lit(_INTEGER), F.lit(False))


def _is_string(field: str) -> Column:
    return F.coalesce(_field_type(field) == F.lit("STRING"), F.lit(False))


def _is_number(field: str) -> Column:
    t = _field_type(field)
    cond = F.lit(False)
    for prefix in _NUMBER_PREFIXES:
        cond = cond | t.startswith(prefix)
    return F.coalesce(cond, F.lit(False))


def _get(field: str, type_: str) -> Column:
    return F.expr(f"try_variant_get(_v, '$.{field}', '{type_}')")


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _parsed(records: DataFrame, coordinates: bool = False) -> DataFrame:
    """Add ``_v``, the value parsed once (and ``_c``, typed coordinates).

    The parse is produced by a one-element generator.  A filter on decoded
    fields cannot be pushed below a generator, so every value is parsed once
    instead of once per validation rule.

    The parser stops at the end of the first value, so the record is parsed as
    the first element of an array with a closing mark: text after the value
    then breaks the array or moves the mark.
    """
    closed = F.expr(f"try_parse_json(concat('[', record_value, ',\"{_END}\"]'))")
    parsed = [closed.alias("v")]
    if coordinates:
        parsed.append(F.from_json("record_value", _COORDINATES).alias("c"))
    out = records.select("*", F.explode(F.array(F.struct(*parsed))).alias("_p"))
    out = out.withColumn("_v", F.when(F.try_variant_get("_p.v", "$[1]", "string") == _END,
                                      F.try_variant_get("_p.v", "$[0]", "variant")))
    if coordinates:
        out = out.withColumn("_c", F.col("_p.c"))
    return out.drop("_p")


def parse_visits(records: DataFrame, require_key: bool = True) -> DataFrame:
    """Visit records with typed fields and a ``reason`` (null when valid).

    Valid: non-null key; the value a JSON object with string ``personId``
    and ``locationId`` and an integer ``timestamp >= 0`` (epoch ms).  With
    ``require_key`` off, a null key is not a reason.
    """
    v = _parsed(records)
    ts = _get("timestamp", "bigint")
    reason = _first_reason([
        ("null_key", F.col("record_key").isNull() & F.lit(require_key)),
        ("null_value", F.col("record_value").isNull()),
        ("not_object", ~_is_object()),
        ("bad_person", ~_is_string("personId")),
        ("bad_location", ~_is_string("locationId")),
        ("bad_timestamp", ~(_is_integer("timestamp") & (ts >= 0))),
    ])
    return v.select(
        *[F.col(c) for c in ("kafka_partition", "kafka_offset", "log_time", "record_key",
                             "record_value")],
        _get("personId", "string").alias("person_id"),
        _get("locationId", "string").alias("location_id"),
        ts.alias("ts_ms"),
        reason.alias("reason"),
    ).withColumn("event_time", ms_to_timestamp(F.col("ts_ms")))


def valid_visits(records: DataFrame) -> DataFrame:
    """Typed visits, one row per valid record (copies not removed)."""
    return parse_visits(records).where(F.col("reason").isNull()).select(*VISIT_COLUMNS)


def _amount_text() -> Column:
    """The number ``orderSum`` as written.

    A variant keeps plain numbers exactly, but those with an exponent as doubles;
    their text is the one in the record that reads as the same double.
    """
    written = F.expr(r"""filter(
        regexp_extract_all(record_value, '"orderSum"\\s*:\\s*(-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?)', 1),
        x -> try_cast(x AS double) = try_variant_get(_v, '$.orderSum', 'double'))[0]""")
    return F.when(_field_type("orderSum").isin("DOUBLE", "FLOAT"), written).otherwise(_get("orderSum", "string"))


def _amount_by_digits(text: Column) -> Column:
    """The number in ``text``, judged on its digits."""
    part = lambda pattern: F.regexp_extract(text, pattern, 1)
    exponent = F.when(part("[eE](.+)$") == "", F.lit(0)).otherwise(part("[eE](.+)$").try_cast("int")).cast("long")
    digits = F.concat(part("^-?([0-9]+)"), part("[.]([0-9]+)"))
    decimals = F.length(part("[.]([0-9]+)")) - exponent
    used = F.length(F.rtrim(digits, F.lit("0")))
    small = F.length(F.ltrim(digits, F.lit("0"))) - decimals <= len(str(MAX_AMOUNT)) - 1
    fits = (used == 0) | ((decimals - F.length(digits) + used <= AMOUNT_SCALE) & small)
    return F.when(fits, F.when(used == 0, F.lit(0).cast(AMOUNT_TYPE)).otherwise(text.try_cast(AMOUNT_TYPE)))


def _exact_amount(text: str) -> Column:
    """The number in column ``text``, or null if it has more decimals or digits than an amount may.

    Judged on the digits, so nothing is rounded: 1.234E1 gives 12.34 and 12.50000
    gives 12.5, but 12.34000000000000000000001 is no amount.  Nearly all amounts are
    short plain numbers, which fit as they stand.  The rule for the others is a
    function of its own, which keeps the code compiled for each record small.
    """
    plain = F.col(text).rlike(f"^-?[0-9]{{1,{len(str(MAX_AMOUNT)) - 1}}}([.][0-9]{{1,{AMOUNT_SCALE}}})?$")
    return F.when(plain, F.col(text).try_cast(AMOUNT_TYPE)).otherwise(F.transform(F.array(text), _amount_by_digits)[0])


def parse_orders(records: DataFrame) -> DataFrame:
    """Order records with typed fields and a ``reason`` (null when valid).

    Valid: the value a JSON object with integer ``customerId`` and a number
    ``orderSum`` with at most 4 decimals (exact value) and magnitude below
    10^14.  ``orderId`` is kept when it is an integer, else null.  The key
    may be null.
    """
    # generators again, so that neither text nor amount is worked out again for each use
    v = _parsed(records).select("*", F.explode(F.array(F.when(_is_number("orderSum"), _amount_text()))).alias("_text"))
    v = v.select("*", F.explode(F.array(_exact_amount("_text"))).alias("_amount"))
    reason = _first_reason([
        ("null_value", F.col("record_value").isNull()),
        ("not_object", ~_is_object()),
        ("bad_customer", ~_is_integer("customerId")),
        ("bad_amount", F.col("_amount").isNull()),
    ])
    return v.select(
        *[F.col(c) for c in ("kafka_partition", "kafka_offset", "log_time", "record_key",
                             "record_value")],
        F.when(_is_integer("orderId"), _get("orderId", "bigint")).alias("order_id"),
        _get("customerId", "bigint").alias("customer_id"),
        F.col("_amount").alias("order_sum"),
        reason.alias("reason"),
    )


def valid_orders(records: DataFrame) -> DataFrame:
    """Typed orders, one row per valid record (copies not removed)."""
    return parse_orders(records).where(F.col("reason").isNull()).select(*ORDER_COLUMNS)


def parse_watchlist(records: DataFrame, require_key: bool = True) -> DataFrame:
    """Watchlist changes with typed fields and a ``reason`` (null when valid).

    Valid: non-null key, and either a null value (a delete) or a JSON object
    with number ``longitude`` and ``latitude``.  ``name`` is kept when it is
    a string.  ``locationId`` in the value is ignored; the id is derived
    from the coordinates.  With ``require_key`` off, a null key is not a
    reason.
    """
    v = _parsed(records, coordinates=True)
    deleted = F.col("record_value").isNull()
    coords_ok = _is_number("longitude") & _is_number("latitude")
    reason = _first_reason([
        ("null_key", F.col("record_key").isNull() & F.lit(require_key)),
        ("not_object", ~deleted & ~_is_object()),
        ("bad_coordinates", ~deleted & ~coords_ok),
    ])
    lon = F.when(~deleted, F.col("_c.longitude"))
    lat = F.when(~deleted, F.col("_c.latitude"))
    return v.select(
        *[F.col(c) for c in ("kafka_partition", "kafka_offset", "log_time", "record_key",
                             "record_value")],
        F.col("record_key").alias("location_key"),
        deleted.alias("deleted"),
        location_id(lon, lat).alias("location_id"),
        F.when(~deleted & _is_string("name"), _get("name", "string")).alias("name"),
        lon.alias("longitude"),
        lat.alias("latitude"),
        reason.alias("reason"),
    )


def valid_watchlist_changes(records: DataFrame) -> DataFrame:
    """Typed watchlist changes (upserts and deletes), one row per valid record."""
    return parse_watchlist(records).where(F.col("reason").isNull()).select(*WATCHLIST_COLUMNS)


REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "log_time", "record_key",
                  "record_value", "reason"]


def rejects(parsed: DataFrame, topic: str) -> DataFrame:
    """Records that failed validation, with the topic and first reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .withColumn("topic", F.lit(topic))
            .select(*REJECT_COLUMNS))
