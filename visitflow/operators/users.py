"""Per-user models over the sessions fact.

All models group by ``user_id``. Features and trailing revenue share one
aggregation (partial then final, one shuffle); the six preferences share a
second one over an unpivoted copy of the six attribute columns. The
dimension left-joins the two aggregates, which are already partitioned by
``user_id``, so the join adds no exchange of its own.

``unique_sessions=True`` states that ``session_id`` is a key of the input
(true for the stored table), which turns distinct counts into plain counts
and saves a shuffle stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.times import midnight_before, wall_literal
from visitflow.schemas import USERS_DIM_COLUMNS

# Attribute name -> sessions column, in the dimension's column order.
PREFERENCE_ATTRIBUTES: dict[str, str] = {
    "browser": "session_browser",
    "os": "session_os",
    "device_category": "session_device_category",
    "marketing_channel": "session_marketing_channel",
    "city": "session_city",
    "country": "session_country",
}

# Trailing windows of the revenue model, in days, with their column labels.
REVENUE_WINDOWS: dict[int, str] = {1: "24h", 7: "7d", 30: "30d"}

FEATURE_COLUMNS = [
    "user_id",
    "user_total_sessions",
    "user_first_conversion_session_number",
    "user_median_session_hour",
    "user_avg_session_duration",
    "user_mobile_sessions",
    "user_non_mobile_sessions",
    "user_first_marketing_channel",
]

REVENUE_COLUMNS = [
    "user_id",
    "user_total_revenue",
    "user_24h_revenue",
    "user_7d_revenue",
    "user_30d_revenue",
    "user_total_orders",
    "user_24h_orders",
    "user_7d_orders",
    "user_30d_orders",
]


def conversion_flags(sessions: DataFrame) -> DataFrame:
    """Sessions with ``is_conversion`` = 1 when revenue is positive, else 0 (NULL included)."""
    return sessions.select(
        "session_id",
        "user_id",
        "session_sequence_number",
        "session_start_time",
        "session_revenue",
        F.when(F.col("session_revenue") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("is_conversion"),
    )


def _session_count(unique_sessions: bool) -> Column:
    if unique_sessions:
        return F.count("session_id")
    return F.count_distinct("session_id")


def _feature_aggs(unique_sessions: bool) -> list[Column]:
    hour = F.hour("session_start_time")
    aggs = [
        _session_count(unique_sessions).alias("user_total_sessions"),
        F.min(F.when(F.col("session_revenue") > 0, F.col("session_sequence_number"))).alias(
            "user_first_conversion_session_number"
        ),
        F.avg("session_duration").alias("user_avg_session_duration"),
        F.count_if(F.col("session_is_mobile")).alias("user_mobile_sessions"),
        F.count_if(~F.col("session_is_mobile")).alias("user_non_mobile_sessions"),
        F.min(F.when(F.col("session_is_first_visit"), F.col("session_marketing_channel"))).alias(
            "user_first_marketing_channel"
        ),
    ]
    # A 24-bucket histogram of start hours gives the exact lower median
    # without collecting a user's rows into one place.
    aggs += [F.count_if(hour == h).alias(f"_hour_{h}") for h in range(24)]
    return aggs


def _lower_median_from_histogram() -> Column:
    counts = [F.col(f"_hour_{h}") for h in range(24)]
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    picks = []
    running = None
    for h, c in enumerate(counts):
        running = c if running is None else running + c
        picks.append(F.when(running * 2 >= total, F.lit(h)))
    return F.when(total > 0, F.coalesce(*picks)).cast("long")


def _revenue_aggs(as_of: dt.date) -> list[Column]:
    ts = F.col("session_start_time")
    aggs = [
        F.sum("session_revenue").alias("user_total_revenue"),
        F.sum("session_order_cnt").alias("user_total_orders"),
    ]
    for days, label in REVENUE_WINDOWS.items():
        inside = ts >= wall_literal(midnight_before(as_of, days))
        aggs.append(F.sum(F.when(inside, F.col("session_revenue")).otherwise(F.lit(0.0))).alias(f"user_{label}_revenue"))
        aggs.append(F.sum(F.when(inside, F.col("session_order_cnt")).otherwise(F.lit(0))).alias(f"user_{label}_orders"))
    return aggs


def user_aggregates(sessions: DataFrame, as_of: dt.date, *, unique_sessions: bool = False) -> DataFrame:
    """One row per user with the features and the trailing revenue columns."""
    agg = sessions.groupBy("user_id").agg(*_feature_aggs(unique_sessions), *_revenue_aggs(as_of))
    agg = agg.withColumn("user_median_session_hour", _lower_median_from_histogram())
    return agg.drop(*[f"_hour_{h}" for h in range(24)])


def user_session_features(sessions: DataFrame, *, unique_sessions: bool = False) -> DataFrame:
    """Session count, first conversion, lower median start hour, mean duration,
    mobile split and first-visit channel per user."""
    agg = sessions.groupBy("user_id").agg(*_feature_aggs(unique_sessions))
    agg = agg.withColumn("user_median_session_hour", _lower_median_from_histogram())
    return agg.select(*FEATURE_COLUMNS)


def user_revenue_windows(sessions: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue and orders since midnight 1, 7 and 30 days before ``as_of`` (no
    upper bound), and over all time, per user."""
    return sessions.groupBy("user_id").agg(*_revenue_aggs(as_of)).select(*REVENUE_COLUMNS)


def approx_median_session_hour(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median start hour per user with Spark's ``percentile_approx``."""
    return sessions.groupBy("user_id").agg(
        F.percentile_approx(F.hour("session_start_time"), 0.5, accuracy).cast("long").alias("median_hour"),
        F.count(F.lit(1)).alias("sessions"),
    )


def user_revenue_daily_snapshots(sessions: DataFrame, as_of_dates: Sequence[dt.date]) -> DataFrame:
    """Trailing revenue and orders for many as-of dates in one pass.

    Rows are first reduced to one per user and day. Days before the earliest
    cutoff can only ever count as outside a window, and days after the last
    as-of date always count as inside, so both ends collapse into one bucket
    each. The reduced rows then fan out once per as-of date.
    """
    dates = sorted(set(as_of_dates))
    first_cutoff = dates[0] - dt.timedelta(days=max(REVENUE_WINDOWS))
    before = first_cutoff - dt.timedelta(days=1)
    after = dates[-1]
    day = F.to_date("session_start_time")
    bucket = F.when(day.isNull() | (day < F.lit(before)), F.lit(before)).when(day > F.lit(after), F.lit(after)).otherwise(day)
    daily = (
        sessions.select("user_id", bucket.alias("bucket"), "session_revenue", "session_order_cnt")
        .groupBy("user_id", "bucket")
        .agg(
            F.sum("session_revenue").alias("rev"),
            F.sum("session_order_cnt").alias("ord"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    fanned = daily.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in dates])))
    aggs = [
        F.sum("rev").alias("user_total_revenue"),
        F.sum("ord").alias("user_total_orders"),
        F.sum("n").alias("_n"),
    ]
    for days, label in REVENUE_WINDOWS.items():
        inside = F.col("bucket") >= F.date_sub("as_of", days)
        aggs += [
            F.sum(F.when(inside, F.col("rev"))).alias(f"_rev_{label}"),
            F.sum(F.when(inside, F.col("ord"))).alias(f"_ord_{label}"),
            F.sum(F.when(inside, F.col("n")).otherwise(F.lit(0))).alias(f"_n_{label}"),
        ]
    snap = fanned.groupBy("as_of", "user_id").agg(*aggs)
    cols = [F.col("as_of"), F.col("user_id"), F.col("user_total_revenue")]
    for label in REVENUE_WINDOWS.values():
        some_outside = F.col(f"_n_{label}") < F.col("_n")
        cols.append(
            F.when(some_outside, F.coalesce(F.col(f"_rev_{label}"), F.lit(0.0)))
            .otherwise(F.col(f"_rev_{label}"))
            .alias(f"user_{label}_revenue")
        )
    cols.append(F.col("user_total_orders"))
    for label in REVENUE_WINDOWS.values():
        some_outside = F.col(f"_n_{label}") < F.col("_n")
        cols.append(
            F.when(some_outside, F.coalesce(F.col(f"_ord_{label}"), F.lit(0)))
            .otherwise(F.col(f"_ord_{label}"))
            .alias(f"user_{label}_orders")
        )
    return snap.select(*cols)


def _unpivot_attributes(sessions: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return sessions.select(
        "user_id",
        "session_id",
        *[F.col(PREFERENCE_ATTRIBUTES[a]).alias(a) for a in attributes],
    ).unpivot(["user_id", "session_id"], list(attributes), "attribute", "value")


def user_value_counts(
    sessions: DataFrame, attributes: Sequence[str] | None = None, *, unique_sessions: bool = False
) -> DataFrame:
    """Distinct sessions per user, attribute and value (NULL is a value of its own)."""
    attrs = list(attributes or PREFERENCE_ATTRIBUTES)
    long = _unpivot_attributes(sessions, attrs)
    return long.groupBy("user_id", "attribute", "value").agg(_session_count(unique_sessions).alias("sessions"))


def _preference_pairs(counts: DataFrame, attrs: Sequence[str], semantics: str) -> DataFrame:
    """Wide per-user pairs from the long (user, attribute, value, sessions) counts."""
    aggs = []
    for a in attrs:
        here = (F.col("attribute") == a) & F.col("value").isNotNull()
        if semantics == "as_written":
            aggs.append(F.max(F.when(here, F.col("value"))).alias(f"most_used_{a}"))
            aggs.append(F.max(F.when(here, F.col("sessions"))).alias(f"most_used_{a}_count"))
        elif semantics == "mode":
            aggs.append(F.max(F.when(here, F.struct(F.col("sessions"), F.col("value")))).alias(f"_mode_{a}"))
        else:
            raise ValueError(f"unknown semantics {semantics!r}; use 'as_written' or 'mode'")
    wide = counts.groupBy("user_id").agg(*aggs)
    if semantics == "mode":
        cols = [F.col("user_id")]
        for a in attrs:
            cols += [F.col(f"_mode_{a}.value").alias(f"most_used_{a}"), F.col(f"_mode_{a}.sessions").alias(f"most_used_{a}_count")]
        wide = wide.select(*cols)
    return wide


def most_used(
    sessions: DataFrame, attribute: str, *, semantics: str = "as_written", unique_sessions: bool = False
) -> DataFrame:
    """One attribute's preference per user.

    ``as_written``: the greatest non-NULL value and, independently, the largest
    number of distinct sessions sharing one non-NULL value. ``mode``: the value
    with the most sessions, ties to the greatest value, and its count. Users
    whose values are all NULL have no row.
    """
    counts = user_value_counts(sessions, [attribute], unique_sessions=unique_sessions).where(F.col("value").isNotNull())
    return _preference_pairs(counts, [attribute], semantics)


def user_preferences(
    sessions: DataFrame, *, semantics: str = "as_written", unique_sessions: bool = False
) -> DataFrame:
    """The six preference pairs per user in one aggregation.

    Under ``as_written`` only users with a non-NULL browser have a row, since
    the combined model starts from the browser preference. Under ``mode`` every
    user with any non-NULL preference has a row and each pair stands alone.
    """
    attrs = list(PREFERENCE_ATTRIBUTES)
    counts = user_value_counts(sessions, attrs, unique_sessions=unique_sessions).where(F.col("value").isNotNull())
    wide = _preference_pairs(counts, attrs, semantics)
    if semantics == "as_written":
        wide = wide.where(F.col("most_used_browser").isNotNull())
    return wide


def preference_modes(sessions: DataFrame, *, unique_sessions: bool = False) -> DataFrame:
    """Per user and attribute, the value with the most distinct sessions (ties to the greatest)."""
    counts = user_value_counts(sessions, unique_sessions=unique_sessions).where(F.col("value").isNotNull())
    best = counts.groupBy("user_id", "attribute").agg(F.max(F.struct("sessions", "value")).alias("best"))
    return best.select("user_id", "attribute", F.col("best.value").alias("value"), F.col("best.sessions").alias("sessions"))


def users_dim(
    sessions: DataFrame,
    as_of: dt.date,
    *,
    semantics: str = "as_written",
    unique_sessions: bool = False,
) -> DataFrame:
    """The 28-column users dimension: features and revenue per user, left-joined
    to the preference pairs (all NULL for users without a preference row)."""
    base = user_aggregates(sessions, as_of, unique_sessions=unique_sessions)
    prefs = user_preferences(sessions, semantics=semantics, unique_sessions=unique_sessions)
    renamed = prefs.select(
        "user_id", *[F.col(c).alias(f"user_{c}") for c in prefs.columns if c != "user_id"]
    )
    return base.join(renamed, "user_id", "left").select(*USERS_DIM_COLUMNS)
