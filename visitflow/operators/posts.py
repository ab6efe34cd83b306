"""Validation of posted JSON records (sessions and pageviews).

A body is parsed once into a Variant, which keeps each value's JSON type:
a text field must hold a JSON string, while integers, booleans and amounts
are coerced leniently. One expression validates a record and builds the
typed row, so batch backfills and streaming micro-batches share it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.json_fields import strict_json
from visitflow.functions.times import epoch_to_wall, parse_clock_text
from visitflow.schemas import PAGEVIEW_COLUMNS, SESSION_COLUMNS


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "string", "int", "epoch" (seconds that a timestamp can hold), "bool" or "number"
    required: bool


def _fields(required: list[tuple[str, str]], optional: list[tuple[str, str]]) -> list[Field]:
    return [Field(n, k, True) for n, k in required] + [Field(n, k, False) for n, k in optional]


# The session event contract: required fields in check order, then optional ones.
SESSION_CONTRACT = _fields(
    [
        ("session_marketing_channel", "string"),
        ("session_date", "string"),
        ("user_id", "string"),
        ("session_id", "string"),
        ("session_sequence_number", "int"),
        ("session_start_time", "epoch"),
        ("session_browser", "string"),
        ("session_os", "string"),
        ("session_is_mobile", "bool"),
        ("session_device_category", "string"),
        ("session_country", "string"),
        ("session_city", "string"),
        ("session_region", "string"),
        ("session_source", "string"),
        ("session_medium", "string"),
        ("session_is_first_visit", "bool"),
        ("session_landing_screen", "string"),
        ("session_exit_screen", "string"),
        ("session_month", "string"),
    ],
    [
        ("session_revenue", "number"),
        ("session_total_revenue", "number"),
        ("session_order_cnt", "int"),
        ("session_pageview_cnt", "int"),
        ("session_duration", "int"),
    ],
)

# The pageview event contract.
PAGEVIEW_CONTRACT = _fields(
    [
        ("user_id", "string"),
        ("session_id", "string"),
        ("session_start_time", "epoch"),
        ("pageview_timestamp", "string"),
        ("hostname", "string"),
        ("page_path", "string"),
        ("page_title", "string"),
        ("page_path_level1", "string"),
        ("pageview_id", "string"),
        ("pageview_month", "string"),
    ],
    [
        ("page_path_level2", "string"),
        ("page_path_level3", "string"),
        ("page_path_level4", "string"),
        ("total_product_impressions", "int"),
    ],
)

# Texts accepted as booleans, compared case-insensitively.
TRUE_TEXTS = ["true", "1", "yes"]
FALSE_TEXTS = ["false", "0", "no"]

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _typed(v: Column, f: Field) -> tuple[Column, Column, Column]:
    """(present, well typed, typed value) of one field of a parsed body."""
    sub = F.try_variant_get(v, f"$.{f.name}", "variant")
    vtype = F.schema_of_variant(sub)
    present = sub.isNotNull() & (vtype != "VOID")
    is_int = vtype.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    is_dec = vtype.startswith("DECIMAL") | vtype.isin("DOUBLE", "FLOAT")
    is_str = vtype == "STRING"
    text = F.try_variant_get(sub, "$", "string")
    if f.kind == "string":
        return present, is_str, F.when(is_str, text)
    if f.kind in ("int", "epoch"):
        dbl = F.try_variant_get(sub, "$", "double")
        whole = is_dec & (dbl == F.floor(dbl)) & F.try_variant_get(sub, "$", "long").isNotNull()
        text_int = is_str & text.rlike(_INTEGER_TEXT)
        value = (
            F.when(is_int | whole, F.try_variant_get(sub, "$", "long"))
            .when(text_int, F.trim(text).try_cast("long"))
        )
        if f.kind == "epoch":
            value = F.when(epoch_to_wall(value).isNotNull(), value)
        return present, value.isNotNull(), value
    if f.kind == "bool":
        low = F.lower(F.trim(text))
        value = (
            F.when(vtype == "BOOLEAN", F.try_variant_get(sub, "$", "boolean"))
            .when(is_str & low.isin(*TRUE_TEXTS), F.lit(True))
            .when(is_str & low.isin(*FALSE_TEXTS), F.lit(False))
        )
        return present, value.isNotNull(), value
    if f.kind == "number":
        value = F.when(is_int | is_dec, F.try_variant_get(sub, "$", "double")).when(
            is_str & text.rlike(_NUMBER_TEXT), F.trim(text).try_cast("double")
        )
        return present, value.isNotNull(), value
    raise ValueError(f"unknown field kind {f.kind!r}")


def validate(posts: DataFrame, contract: list[Field]) -> DataFrame:
    """Each post with ``valid``, ``reason`` (first failure) and the typed fields.

    Typed fields are NULL where absent, null or badly typed; a text field is
    taken only from a JSON string.
    """
    v = strict_json(F.col("body"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    typed = {}
    reason = None
    valid = is_object
    for f in reversed(contract):
        present, ok, value = _typed(v, f)
        typed[f.name] = value
        if f.required:
            bad = ~present | ~ok
            why = F.when(~present, F.lit(f"{f.name}: missing or null")).otherwise(F.lit(f"{f.name}: wrong type"))
        else:
            bad = present & ~ok
            why = F.lit(f"{f.name}: wrong type")
        field_reason = F.when(bad, why)
        reason = field_reason if reason is None else F.coalesce(field_reason, reason)
        valid = valid & ~bad
    reason = F.when(~is_object, F.lit("body is not a JSON object")).otherwise(reason)
    cols = [F.col(c) for c in posts.columns]
    return posts.select(
        *cols,
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(~F.coalesce(valid, F.lit(False)), reason).alias("reason"),
        *[typed[f.name].alias(f"_f_{f.name}") for f in contract],
    )


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id: rows equal in post_id are one delivery."""
    return posts.dropDuplicates(["post_id"])


def validate_sessions(posts: DataFrame) -> DataFrame:
    """Validated session posts with the stored session columns for valid ones."""
    checked = validate(posts, SESSION_CONTRACT)
    record = [
        epoch_to_wall(F.col("_f_session_start_time")).alias(c) if c == "session_start_time" else F.col(f"_f_{c}").alias(c)
        for c in SESSION_COLUMNS
    ]
    return checked.select("post_id", "received_at", "body", "valid", "reason", *record)


def validate_pageviews(posts: DataFrame) -> DataFrame:
    """Validated pageview posts with ``time_ok`` and the stored pageview columns."""
    checked = validate(posts, PAGEVIEW_CONTRACT)
    ts = parse_clock_text(F.col("_f_pageview_timestamp"))
    record = []
    for c in PAGEVIEW_COLUMNS:
        if c == "session_start_time":
            record.append(epoch_to_wall(F.col("_f_session_start_time")).alias(c))
        elif c == "pageview_timestamp":
            record.append(ts.alias(c))
        else:
            record.append(F.col(f"_f_{c}").alias(c))
    time_ok = F.when(F.col("valid"), ts.isNotNull())
    reason = F.when(F.col("valid") & ~ts.isNotNull(), F.lit("pageview_timestamp: not a valid time")).otherwise(F.col("reason"))
    return checked.select(
        "post_id", "received_at", "body", "valid", time_ok.alias("time_ok"), reason.alias("reason"), *record
    )


def status_of(valid: Column, time_ok: Column | None = None) -> Column:
    """Reply status: 422 for a contract failure, 500 for a processing error, else 200."""
    status = F.when(~valid, F.lit(422))
    if time_ok is not None:
        status = status.when(~time_ok, F.lit(500))
    return status.otherwise(F.lit(200)).cast("long")


def arrival_order() -> Column:
    return F.struct(F.col("received_at"), F.col("post_id"))


def latest_per_key(records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, the record that arrived last (received_at, then post_id)."""
    best = records.groupBy(key).agg(F.max_by(F.struct(*columns, "received_at", "post_id"), arrival_order()).alias("r"))
    return best.select("r.*")


def session_change_log(valid_sessions: DataFrame, stored: DataFrame) -> DataFrame:
    """For each accepted session record in arrival order: insert or update, and
    whether the replaced row differed.

    The row a record replaces is the previous accepted record of its
    session_id, or the stored row when there is none. The window sorts only
    one session's records, which stay few even for heavy users.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("session_id").orderBy("received_at", "post_id")
    business = [c for c in SESSION_COLUMNS]
    rec = F.struct(*[F.col(c) for c in business])
    with_prev = valid_sessions.select("post_id", "received_at", *business).withColumn("_prev", F.lag(rec).over(w))
    old = stored.select("session_id", F.struct(*[F.col(c) for c in business]).alias("_stored"))
    joined = with_prev.join(old, "session_id", "left")
    before = F.coalesce(F.col("_prev"), F.col("_stored"))
    return joined.select(
        "post_id",
        "session_id",
        "received_at",
        F.when(before.isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        (before.isNull() | ~before.eqNullSafe(rec)).alias("changed"),
    )


def session_post_lag(valid_sessions: DataFrame, late_seconds: int = 86400) -> DataFrame:
    micros = F.timestamp_diff("MICROSECOND", F.col("session_start_time"), F.col("received_at"))
    lag = F.floor(micros / F.lit(1_000_000)).cast("long")
    return valid_sessions.select(
        "post_id",
        "session_id",
        "session_start_time",
        "received_at",
        lag.alias("lag_seconds"),
        (lag > late_seconds).alias("late"),
    )
