"""Flattening the raw visit export into sessions and pageviews.

Input: one row per visit with every column as text (see
``visitflow.schemas.EXPORT_COLUMNS``). The four JSON object columns are
parsed once each; the hit list is decoded once by
``visitflow.functions.literal``. Everything else is built-in expressions,
so each job is a single pass with no shuffle, except the per-visit views
that count a repeated export row once (one partial-aggregated shuffle on
the narrow parsed columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions import json_fields as J
from visitflow.functions.literal import decode_hits
from visitflow.functions.times import (
    clock_on_date,
    compact_date,
    compact_date_text,
    epoch_to_wall,
)
from visitflow.schemas import EXPORT_COLUMNS, SESSION_BATCH_COLUMNS

VISIT_KEY = ["fullVisitorId", "visitId"]
# Order in which the object columns are checked; the first failure names the reject.
CHECK_ORDER = ["device", "geoNetwork", "trafficSource", "totals", "hits"]
# Row reference column added by the export reader (file and row index).
ROW_REF = "_row_ref"


def spread_for_decoding(raw: DataFrame) -> DataFrame:
    """Spread the export over at least as many partitions as there are cores.

    Decoding hit lists is the one Python step; an export that arrives as a
    few large files would otherwise decode in a few tasks. Large exports
    already have more input splits than cores and are left as they are.
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


def parse_export(raw: DataFrame, *, with_hits: bool = True) -> DataFrame:
    """Add the parsed object columns ``_device``, ``_geo``, ``_traffic``,
    ``_totals`` and, if asked, the decoded ``_hits``."""
    if with_hits:
        raw = spread_for_decoding(raw)
    out = raw.withColumns(
        {
            "_device": J.json_map(F.col("device")),
            "_geo": J.json_map(F.col("geoNetwork")),
            "_traffic": J.json_map(F.col("trafficSource")),
            "_totals": J.json_map(F.col("totals")),
        }
    )
    if with_hits:
        out = out.withColumn("_hits", decode_hits(F.col("hits")))
    return out


def _object_checks() -> dict[str, Column]:
    return {
        "device": J.holds_keys(F.col("_device"), J.REQUIRED_KEYS["device"]),
        "geoNetwork": J.holds_keys(F.col("_geo"), J.REQUIRED_KEYS["geoNetwork"]),
        "trafficSource": J.holds_keys(F.col("_traffic"), J.REQUIRED_KEYS["trafficSource"]),
        "totals": J.holds_keys(F.col("_totals"), J.REQUIRED_KEYS["totals"]),
        "hits": F.col("_hits").isNotNull(),
    }


def reject_field() -> Column:
    """Name of the first object column that fails its check; NULL when the row is accepted."""
    checks = _object_checks()
    expr = None
    for name in reversed(CHECK_ORDER):
        expr = F.when(~checks[name], F.lit(name)) if expr is None else F.when(~checks[name], F.lit(name)).otherwise(expr)
    return expr


def _first_screen(flag: str, value: str) -> Column:
    picked = F.filter(F.col("_hits"), lambda h: h[flag])
    return F.get(picked, 0)[value]


def session_columns() -> list[Column]:
    """The 23 batch session columns from a parsed export row."""
    dev, geo, trf, tot = F.col("_device"), F.col("_geo"), F.col("_traffic"), F.col("_totals")
    cols = {
        "session_id": F.col("visitId"),
        "session_marketing_channel": F.col("channelGrouping"),
        "session_date": compact_date_text(F.col("date")),
        "user_id": F.col("fullVisitorId"),
        "session_sequence_number": F.col("visitNumber").try_cast("long"),
        "session_start_time": epoch_to_wall(F.col("visitStartTime").try_cast("long")),
        "session_browser": J.field(dev, "browser"),
        "session_os": J.field(dev, "operatingSystem"),
        "session_is_mobile": J.field(dev, "isMobile").try_cast("boolean"),
        "session_device_category": J.field(dev, "deviceCategory"),
        "session_country": J.field(geo, "country"),
        "session_city": J.geo_clean(J.field(geo, "city")),
        "session_region": J.geo_clean(J.field(geo, "region")),
        "session_source": J.source_clean(J.field(trf, "source")),
        "session_medium": J.medium_clean(J.field(trf, "medium")),
        "session_revenue": J.micro_units(tot, "transactionRevenue"),
        "session_total_revenue": J.micro_units(tot, "totalTransactionRevenue"),
        "session_order_cnt": J.count_field(tot, "transactions"),
        "session_pageview_cnt": J.count_field(tot, "pageviews"),
        "session_duration": J.count_field(tot, "timeOnSite"),
        "session_is_first_visit": J.first_visit_flag(tot),
        "session_landing_screen": _first_screen("has_landing", "landing_screen"),
        "session_exit_screen": _first_screen("has_exit", "exit_screen"),
    }
    return [cols[c].alias(c) for c in SESSION_BATCH_COLUMNS]


def flatten_with_rejects(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed rows with ``_reject`` (NULL when accepted) and the session columns.

    Persist the result when both the accepted and the rejected rows are used.
    """
    keep = keep or []
    parsed = parse_export(raw).withColumn("_reject", reject_field())
    # The raw text travels on only for rejected rows, for repair and replay.
    raw_text = F.when(F.col("_reject").isNotNull(), F.struct(*[F.col(c) for c in EXPORT_COLUMNS]))
    return parsed.select(
        *keep, *VISIT_KEY, "_reject", raw_text.alias("_raw"), *session_columns(), "_hits", "date", "visitStartTime"
    )


def content_key(columns: list[str]) -> Column:
    """A hash of a row's text, with missing values apart from empty ones."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def number_copies(rows: DataFrame, content: str, copy: str) -> DataFrame:
    """Number rows of equal ``content`` from 0 in the column ``copy``.

    Equal rows are interchangeable, so each content is kept once and repeated as
    often as it was counted. No sort is needed, the numbers do not depend on how
    the input is split, and a row with very many copies fills no task.
    """
    repeated = rows.groupBy(content).agg(F.count("*").alias("_copies")).where(F.col("_copies") > 1)
    single = rows.join(repeated, content, "left_anti").withColumn(copy, F.lit(0).cast("long"))
    numbers = F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)
    again = rows.join(repeated, content, "left_semi").dropDuplicates([content]).join(repeated, content)
    return single.unionByName(again.withColumn(copy, F.explode(numbers)).drop("_copies"))


def accepted_sessions(flat: DataFrame) -> DataFrame:
    """The 23 session columns of the accepted rows of :func:`flatten_with_rejects`."""
    return flat.where(F.col("_reject").isNull()).select(*SESSION_BATCH_COLUMNS)


def rejected_rows(flat: DataFrame) -> DataFrame:
    """The raw text of the rejected rows of :func:`flatten_with_rejects`, with the failing field."""
    return flat.where(F.col("_reject").isNotNull()).select("_raw.*", F.col("_reject").alias("field"))


def _per_visit(df: DataFrame) -> DataFrame:
    """One row per visit key; repeated export rows are copies, so any one will do."""
    return df.dropDuplicates(VISIT_KEY)


def device_fields(raw: DataFrame) -> DataFrame:
    dev = J.json_map(F.col("device"))
    out = raw.select(
        *VISIT_KEY,
        J.field(dev, "browser").alias("browser"),
        J.field(dev, "operatingSystem").alias("operating_system"),
        J.field(dev, "isMobile").try_cast("boolean").alias("is_mobile"),
        J.field(dev, "deviceCategory").alias("device_category"),
        J.holds_keys(dev, J.REQUIRED_KEYS["device"]).alias("device_ok"),
    )
    return _per_visit(out)


def geo_fields(raw: DataFrame) -> DataFrame:
    geo = J.json_map(F.col("geoNetwork"))
    out = raw.select(
        *VISIT_KEY,
        J.field(geo, "country").alias("country"),
        J.geo_clean(J.field(geo, "region")).alias("region"),
        J.geo_clean(J.field(geo, "city")).alias("city"),
        J.holds_keys(geo, J.REQUIRED_KEYS["geoNetwork"]).alias("geo_ok"),
    )
    return _per_visit(out)


def traffic_fields(raw: DataFrame) -> DataFrame:
    trf = J.json_map(F.col("trafficSource"))
    out = raw.select(
        *VISIT_KEY,
        J.source_clean(J.field(trf, "source")).alias("source"),
        J.medium_clean(J.field(trf, "medium")).alias("medium"),
        J.holds_keys(trf, J.REQUIRED_KEYS["trafficSource"]).alias("traffic_ok"),
    )
    return _per_visit(out)


def totals_fields(raw: DataFrame) -> DataFrame:
    tot = J.json_map(F.col("totals"))
    out = raw.where(tot.isNotNull()).select(
        *VISIT_KEY,
        J.micro_units(tot, "transactionRevenue").alias("revenue"),
        J.micro_units(tot, "totalTransactionRevenue").alias("total_revenue"),
        J.count_field(tot, "transactions").alias("order_cnt"),
        J.count_field(tot, "pageviews").alias("pageview_cnt"),
        J.count_field(tot, "hits").alias("hit_cnt"),
        J.count_field(tot, "timeOnSite").alias("duration"),
        J.first_visit_flag(tot).alias("is_first_visit"),
    )
    return _per_visit(out)


def session_date_fields(raw: DataFrame) -> DataFrame:
    start = epoch_to_wall(F.col("visitStartTime").try_cast("long"))
    out = raw.select(
        *VISIT_KEY,
        compact_date_text(F.col("date")).alias("session_date"),
        F.trunc(compact_date(F.col("date")), "month").alias("month_start"),
        start.alias("session_start_time"),
        F.hour(start).cast("long").alias("start_hour"),
        F.to_date(start).alias("utc_date"),
    )
    return _per_visit(out)


def malformed_export_rows(raw: DataFrame) -> DataFrame:
    """Visits the flatten step rejects, the first broken field and the number of copies."""
    parsed = parse_export(raw)
    return (
        parsed.select(*VISIT_KEY, reject_field().alias("field"))
        .where(F.col("field").isNotNull())
        .groupBy(*VISIT_KEY)
        .agg(F.first("field").alias("field"), F.count(F.lit(1)).alias("copies"))
    )


def landing_exit_screens(raw: DataFrame) -> DataFrame:
    hits = decode_hits(F.col("hits"))
    out = (
        spread_for_decoding(raw).select(*VISIT_KEY, hits.alias("_hits"))
        .where(F.col("_hits").isNotNull())
        .select(
            *VISIT_KEY,
            _first_screen("has_landing", "landing_screen").alias("landing_screen"),
            _first_screen("has_exit", "exit_screen").alias("exit_screen"),
            F.size("_hits").cast("long").alias("hits"),
            F.size(F.filter("_hits", lambda h: h["has_app_info"])).cast("long").alias("hits_with_app_info"),
        )
    )
    return _per_visit(out)


def hit_rows(raw: DataFrame) -> DataFrame:
    """One row per decoded hit of each distinct visit, in list order."""
    day = compact_date(F.col("date"))
    exploded = spread_for_decoding(raw).select(
        *VISIT_KEY, day.alias("_day"), F.posexplode(decode_hits(F.col("hits"))).alias("position", "h")
    )
    out = exploded.select(
        *VISIT_KEY,
        F.col("position").cast("long").alias("position"),
        F.col("h.hit_type").alias("hit_type"),
        clock_on_date(F.col("_day"), F.col("h.hour").try_cast("long"), F.col("h.minute").try_cast("long")).alias("hit_clock"),
        F.col("h.hostname").alias("hostname"),
        F.col("h.page_path").alias("page_path"),
        F.col("h.page_title").alias("page_title"),
        F.col("h.landing_screen").alias("landing_screen"),
        F.col("h.exit_screen").alias("exit_screen"),
        F.col("h.product_count").alias("product_count"),
    )
    return out.dropDuplicates([*VISIT_KEY, "position"])


# Re-timed hits are 1 to 29 minutes apart.
STEP_CYCLE = 29


def minute_offset(position: Column, seed: int) -> Column:
    """Minutes from a visit's first hit to the hit at ``position`` (0-based).

    The step before hit ``i`` (i >= 1) is ``1 + (a + b*i) mod 29``, with ``a``
    and ``b`` (1 to 28, so coprime with 29) from a seeded hash of the visit:
    deterministic, 1 to 29 minutes, and varying along the visit. Any 29
    consecutive steps cover every residue once and sum to 29 + 406 minutes,
    so an offset needs at most 28 terms whatever the length of the visit: no
    running sum, window or shuffle.
    """
    visit = [F.lit(seed), F.col("fullVisitorId"), F.col("visitId"), F.col("visitStartTime")]
    a = F.pmod(F.xxhash64(*visit), F.lit(STEP_CYCLE))
    b = 1 + F.pmod(F.xxhash64(*visit, F.lit("step")), F.lit(STEP_CYCLE - 1))
    k = position.cast("long")
    full_cycles = F.floor(k / STEP_CYCLE)
    rest = F.pmod(k, F.lit(STEP_CYCLE))
    partial = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(rest, F.lit(1).cast("long"))),
        F.lit(0).cast("long"),
        lambda acc, j: acc + F.pmod(a + b * j, F.lit(STEP_CYCLE)),
    )
    cycle_total = STEP_CYCLE * (STEP_CYCLE - 1) // 2
    return k + full_cycles * cycle_total + F.when(rest > 0, partial).otherwise(F.lit(0).cast("long"))


def explode_pageviews(
    flat: DataFrame,
    *,
    seed: int = 0,
    retime: bool = True,
    row_ref: str | None = ROW_REF,
    keep: list[str] | None = None,
) -> DataFrame:
    """One pageview row per hit of each accepted export row (repeats repeat).

    ``flat`` is the output of :func:`flatten_with_rejects` (accepted rows are
    taken here). Times: the first hit keeps its clock on the visit's date;
    with ``retime`` each later hit is 1 to 29 minutes after the previous one,
    otherwise each hit keeps its own clock. ``pageview_id`` is the md5 of the
    row reference (distinct for repeated rows) or the visit key, and the
    position.
    """
    accepted = flat.where(F.col("_reject").isNull() & (F.size("_hits") > 0))
    day = compact_date(F.col("date"))
    first = F.get(F.col("_hits"), 0)
    first_clock = clock_on_date(day, first["hour"].try_cast("long"), first["minute"].try_cast("long"))
    with_offsets = accepted.withColumn("_first_clock", first_clock)
    ref_parts = [F.col(row_ref)] if row_ref and row_ref in flat.columns else [F.col("fullVisitorId"), F.col("visitId"), F.col("visitStartTime")]
    exploded = with_offsets.select(
        "*", F.posexplode("_hits").alias("_pos", "_h")
    )
    if retime:
        ts = F.timestamp_add("MINUTE", minute_offset(F.col("_pos"), seed), F.col("_first_clock"))
    else:
        ts = clock_on_date(day, F.col("_h.hour").try_cast("long"), F.col("_h.minute").try_cast("long"))
    return exploded.select(
        F.md5(F.concat_ws("|", *ref_parts, F.col("_pos").cast("string"))).alias("pageview_id"),
        F.col("user_id"),
        F.col("session_id"),
        F.col("session_start_time"),
        ts.alias("pageview_timestamp"),
        F.col("_h.hostname").alias("hostname"),
        F.col("_h.page_path").alias("page_path"),
        F.col("_h.page_title").alias("page_title"),
        F.col("_h.page_path_level1").alias("page_path_level1"),
        F.col("_h.page_path_level2").alias("page_path_level2"),
        F.col("_h.page_path_level3").alias("page_path_level3"),
        F.col("_h.page_path_level4").alias("page_path_level4"),
        F.col("_h.product_count").alias("total_product_impressions"),
        *[F.col(c) for c in keep or []],
    )
