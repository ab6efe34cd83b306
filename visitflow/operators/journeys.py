"""How visitors come, walk through the shop and buy.

Sessions have one row per ``session_id``; pageviews one per ``pageview_id``. A
pageview belongs to the session with its ``session_id`` and ``user_id``. One
user or session (a crawler, say) may hold much of the table, so steps in time
are taken within a day or an hour first, and then from one to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions import json_fields as J
from visitflow.functions.literal import decode_products
from visitflow.operators.export import VISIT_KEY, parse_export, reject_field, spread_for_decoding

SESSION = ["user_id", "session_id"]
BASKET_PAGE = "/basket.html"


def _paid():
    return F.when(F.col("session_revenue") > 0, F.col("session_revenue"))


def channel_attribution(sessions: DataFrame) -> DataFrame:
    """Revenue per marketing channel by first touch, last touch and equal shares.

    The path to a purchase is all sessions of the user up to and including the
    one that bought; earlier purchases stay in it. A purchase in the n-th
    session gives 1/n of its revenue to each of the first n. So a session earns
    the sum of these shares over the purchases from it onwards.
    """
    day = ["user_id", "day"]
    rows = sessions.select(
        "user_id", "session_id", "session_start_time", F.to_date("session_start_time").alias("day"), "session_marketing_channel", _paid().alias("paid")
    )
    forwards = Window.partitionBy(*day).orderBy("session_start_time", "session_id")
    backwards = Window.partitionBy(*day).orderBy(F.desc("session_start_time"), F.desc("session_id"))
    other_days = Window.partitionBy("user_id").rowsBetween(Window.unboundedPreceding, -1)

    before = rows.groupBy(*day).agg(F.count("*").alias("n"))
    before = before.select(*day, F.coalesce(F.sum("n").over(other_days.orderBy("day")), F.lit(0)).alias("before"))
    rows = rows.withColumn("place", F.row_number().over(forwards)).join(before, day)
    rows = rows.withColumn("share", F.col("paid") / (F.col("before") + F.col("place")))

    after = rows.groupBy(*day).agg(F.sum("share").alias("share"))
    after = after.select(*day, F.sum("share").over(other_days.orderBy(F.desc("day"))).alias("after"))
    earned = F.coalesce(F.sum("share").over(backwards.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0))
    touched = (
        rows.withColumn("earned", earned)
        .join(after, day)
        .groupBy("session_marketing_channel")
        .agg(
            F.count("paid").alias("conversions"),
            F.coalesce(F.sum("paid"), F.lit(0.0)).alias("last_touch_revenue"),
            F.sum(F.col("earned") + F.coalesce("after", F.lit(0.0))).alias("linear_revenue"),
        )
    )
    first = F.min_by("session_marketing_channel", F.struct("session_start_time", "session_id"))
    opened = sessions.groupBy("user_id").agg(first.alias("channel"), F.sum(_paid()).alias("paid"))
    opened = opened.groupBy("channel").agg(F.sum("paid").alias("first_touch_revenue"))
    return touched.join(opened, F.col("session_marketing_channel").eqNullSafe(F.col("channel")), "left").select(
        "session_marketing_channel",
        "conversions",
        F.coalesce("first_touch_revenue", F.lit(0.0)).alias("first_touch_revenue"),
        "last_touch_revenue",
        "linear_revenue",
    )


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """Moves from each page to the next within sessions, and in how many sessions they occur.

    Pageviews without a page are left out. Within an hour of a session the next
    page is the next row's; the last row of an hour finds it among the first
    rows of the later ones.
    """
    order = ["pageview_timestamp", "pageview_id"]
    rows = pageviews.where(F.col("page_path").isNotNull()).select(
        *SESSION, *order, "page_path", F.date_trunc("hour", "pageview_timestamp").alias("hour")
    )
    in_hour = Window.partitionBy(*SESSION, "hour").orderBy(*order)
    rows = rows.withColumns({"next": F.lead("page_path").over(in_hour), "first": F.row_number().over(in_hour) == 1})
    # First and last rows of the hours form one group per session, all others stay in their hour.
    edge = F.col("first") | F.col("next").isNull()
    edges = Window.partitionBy(*SESSION, "inside").orderBy(*order)
    rows = rows.withColumn("inside", F.when(~edge, F.col("hour"))).withColumn("later", F.lead("page_path").over(edges))
    moves = rows.select(*SESSION, F.col("page_path").alias("from_page"), F.coalesce("next", "later").alias("to_page"))
    per_session = moves.where(F.col("to_page").isNotNull()).groupBy("from_page", "to_page", *SESSION).agg(F.count("*").alias("n"))
    return per_session.groupBy("from_page", "to_page").agg(F.sum("n").alias("moves"), F.count("*").alias("sessions"))


def page_conversion(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Per page, the sessions that saw it, those of them that bought, and their revenue in full."""
    seen = pageviews.where(F.col("page_path").isNotNull()).select(*SESSION, "page_path").distinct()
    return (
        seen.join(sessions.select(*SESSION, _paid().alias("paid")), SESSION)
        .groupBy("page_path")
        .agg(
            F.count("*").alias("sessions"),
            F.count("paid").alias("conversions"),
            F.coalesce(F.sum("paid"), F.lit(0.0)).alias("revenue"),
        )
    )


def abandoned_baskets(sessions: DataFrame, pageviews: DataFrame, basket_page: str = BASKET_PAGE) -> DataFrame:
    """Users who opened the basket and have bought nothing in that session or since.

    One row per user with the last session that opened the basket and the last
    page seen in it.
    """
    walked = pageviews.groupBy(*SESSION).agg(
        F.max(F.coalesce(F.col("page_path") == basket_page, F.lit(False))).alias("basket"),
        F.max_by("page_path", F.when(F.col("page_path").isNotNull(), F.struct("pageview_timestamp", "pageview_id"))).alias("exit_page"),
    )
    at = F.struct("session_start_time", "session_id")
    shown = ["session_id", "session_start_time", "session_marketing_channel", "exit_page"]
    users = (
        sessions.join(walked.where("basket"), SESSION, "left")
        .groupBy("user_id")
        .agg(
            F.max(F.when(F.col("basket"), at)).alias("left"),
            F.max(F.when(F.col("session_revenue") > 0, at)).alias("bought"),
            F.max_by(F.struct(*shown), F.when(F.col("basket"), at)).alias("last"),
        )
    )
    open_still = F.col("left").isNotNull() & (F.col("bought").isNull() | (F.col("bought") < F.col("left")))
    return users.where(open_still).select("user_id", "last.*")


def product_reach(raw: DataFrame) -> DataFrame:
    """Per product of the export's hit lists: impressions, visits, users and visits that bought.

    Reads the raw export and takes the visits that the flattening accepts, each
    once. Products without an SKU are left out; one of a product's names is shown.
    """
    parsed = parse_export(spread_for_decoding(raw), with_hits=False).withColumn("_hits", decode_products(F.col("hits")))
    bought = J.micro_units(F.col("_totals"), "transactionRevenue") > 0
    seen = (
        parsed.where(reject_field().isNull())
        .select(*VISIT_KEY, bought.alias("bought"), F.inline("_hits"))
        .dropDuplicates([*VISIT_KEY, "product_sku"])
    )
    per_user = seen.groupBy("product_sku", VISIT_KEY[0]).agg(
        F.max("product_name").alias("product_name"),
        F.sum("impressions").alias("impressions"),
        F.count("*").alias("visits"),
        F.count_if("bought").alias("conversions"),
    )
    return per_user.groupBy("product_sku").agg(
        F.max("product_name").alias("product_name"),
        F.sum("impressions").alias("impressions"),
        F.sum("visits").alias("visits"),
        F.count("*").alias("users"),
        F.sum("conversions").alias("conversions"),
    )
