"""Column lists and types of the stored facts and of the posted records."""

from __future__ import annotations

from pyspark.sql import types as T

# Business columns of the sessions fact, in stored order, with their types.
SESSION_FIELDS: list[tuple[str, T.DataType]] = [
    ("session_id", T.StringType()),
    ("session_marketing_channel", T.StringType()),
    ("session_date", T.StringType()),
    ("user_id", T.StringType()),
    ("session_sequence_number", T.LongType()),
    ("session_start_time", T.TimestampNTZType()),
    ("session_browser", T.StringType()),
    ("session_os", T.StringType()),
    ("session_is_mobile", T.BooleanType()),
    ("session_device_category", T.StringType()),
    ("session_country", T.StringType()),
    ("session_city", T.StringType()),
    ("session_region", T.StringType()),
    ("session_source", T.StringType()),
    ("session_medium", T.StringType()),
    ("session_revenue", T.DoubleType()),
    ("session_total_revenue", T.DoubleType()),
    ("session_order_cnt", T.LongType()),
    ("session_pageview_cnt", T.LongType()),
    ("session_duration", T.LongType()),
    ("session_is_first_visit", T.BooleanType()),
    ("session_landing_screen", T.StringType()),
    ("session_exit_screen", T.StringType()),
    ("session_month", T.StringType()),
]
SESSION_COLUMNS = [name for name, _ in SESSION_FIELDS]
# The 23 columns written by the batch flatten step (no month column).
SESSION_BATCH_COLUMNS = SESSION_COLUMNS[:-1]

# Business columns of the pageviews fact, snake case, in stored order.
PAGEVIEW_FIELDS: list[tuple[str, T.DataType]] = [
    ("pageview_id", T.StringType()),
    ("user_id", T.StringType()),
    ("session_id", T.StringType()),
    ("session_start_time", T.TimestampNTZType()),
    ("pageview_timestamp", T.TimestampNTZType()),
    ("hostname", T.StringType()),
    ("page_path", T.StringType()),
    ("page_title", T.StringType()),
    ("page_path_level1", T.StringType()),
    ("page_path_level2", T.StringType()),
    ("page_path_level3", T.StringType()),
    ("page_path_level4", T.StringType()),
    ("total_product_impressions", T.LongType()),
    ("pageview_month", T.StringType()),
]
PAGEVIEW_COLUMNS = [name for name, _ in PAGEVIEW_FIELDS]

# Camel-case page columns of the flattened pageview files and their stored names.
PAGEVIEW_FILE_RENAMES = {
    "pagePath": "page_path",
    "pageTitle": "page_title",
    "pagePathLevel1": "page_path_level1",
    "pagePathLevel2": "page_path_level2",
    "pagePathLevel3": "page_path_level3",
    "pagePathLevel4": "page_path_level4",
}

# Lineage columns added to every written row: the load's id and a row hash.
LOAD_ID = "_load_id"
ROW_ID = "_row_id"
# Arrival order of the record that last wrote a row (posted records only).
ARRIVED_AT = "_arrived_at"
ARRIVED_POST = "_arrived_post"
# Day partition column of the stored facts.
DAY = "event_day"

# Raw export columns, all text, in export order.
EXPORT_COLUMNS = [
    "fullVisitorId",
    "channelGrouping",
    "date",
    "device",
    "geoNetwork",
    "socialEngagementType",
    "totals",
    "trafficSource",
    "visitId",
    "visitNumber",
    "visitStartTime",
    "customDimensions",
    "hits",
]

USERS_DIM_COLUMNS = [
    "user_id",
    "user_total_sessions",
    "user_most_used_browser",
    "user_most_used_browser_count",
    "user_most_used_os",
    "user_most_used_os_count",
    "user_most_used_device_category",
    "user_most_used_device_category_count",
    "user_most_used_marketing_channel",
    "user_most_used_marketing_channel_count",
    "user_most_used_city",
    "user_most_used_city_count",
    "user_most_used_country",
    "user_most_used_country_count",
    "user_first_conversion_session_number",
    "user_median_session_hour",
    "user_avg_session_duration",
    "user_mobile_sessions",
    "user_non_mobile_sessions",
    "user_first_marketing_channel",
    "user_total_revenue",
    "user_24h_revenue",
    "user_7d_revenue",
    "user_30d_revenue",
    "user_total_orders",
    "user_24h_orders",
    "user_7d_orders",
    "user_30d_orders",
]


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """StructType for a list of (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])
