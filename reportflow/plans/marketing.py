"""Marketing campaign reports on spend, conversion and revenue attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode_outer,
    expr,
    get_json_object,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    to_date,
    trunc,
    try_divide,
    when,
)

from reportflow.operators.campaigns import attribute_purchases, compute_funnel
from reportflow.operators.joins import join_on, lookup_join
from reportflow.sources.tables import read_table

__all__ = [
    "campaign_attribution",
    "campaign_funnel",
    "channel_monthly_spend",
    "marketing_campaign_report",
]

_FUNNEL_STEPS = ["viewed", "clicked", "signed_up", "purchased"]

# Maps each event type to its count column in the report.
EVENT_COUNTS = {
    "view": "views",
    "click": "clicks",
    "signup": "signups",
    "purchase": "purchases",
    "error": "errors",
}


def marketing_campaign_report(
    spark: SparkSession, data_dir: str, *, campaign_path: str = "$.k"
) -> DataFrame:
    """Report each campaign's date range, reach, conversion funnel and revenue.

    The campaign is extracted from the event's JSON properties at ``campaign_path``; events without one are
    grouped under a null campaign. Duplicate events count once. Revenue is the exact sum of purchase values
    rounded to cents, and a rate is null if its denominator is 0. The funnel columns start at ``viewed``:
    they count users who completed the steps in order, not events.
    """
    events = read_table(spark, data_dir, "events").withColumn(
        "campaign", get_json_object("props", campaign_path)
    )
    is_purchase = col("event_type") == "purchase"
    count_columns = list(EVENT_COUNTS.values())
    # Pre-aggregate by user to compute reach and buyers without a distinct count over a whole campaign.
    user_metrics = (
        events.distinct()
        .groupBy("campaign", "user_id")
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            *[
                count_if(col("event_type") == event_type).alias(name)
                for event_type, name in EVENT_COUNTS.items()
            ],
            F.sum(when(is_purchase, col("value").try_cast("decimal(18,2)"))).alias(
                "revenue"
            ),
        )
    )
    campaigns = user_metrics.groupBy("campaign").agg(
        to_date(F.min("first_seen")).alias("first_day"),
        to_date(F.max("last_seen")).alias("last_day"),
        count("user_id").alias("users_reached"),
        count(when(col("purchases") > 0, col("user_id"))).alias("buyers"),
        *[F.sum(name).alias(name) for name in count_columns],
        coalesce(F.sum("revenue"), lit(0)).alias("revenue"),
    )
    revenue = col("revenue").cast("double")
    campaigns = campaigns.withColumns(
        {
            "conversion_rate": try_divide("buyers", "users_reached"),
            "average_order_value": try_divide(revenue, "purchases"),
            "revenue_per_user": try_divide(revenue, "users_reached"),
        }
    )
    funnel = compute_funnel(events.withColumnRenamed("ts", "at"))
    return join_on(campaigns, funnel, ["campaign"], "left", nulls_match=True).fillna(
        0, _FUNNEL_STEPS
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view, click, signup and purchase funnel and acquisition costs for each row of ``campaigns``.

    A user counts at a step only after completing the previous steps. Cost per signup and cost per buyer are
    the campaign's total spend divided by the users at that step, or null if there are none.
    """
    events = read_table(spark, data_dir, "campaign_events").dropna(subset="campaign_id")
    funnel = compute_funnel(
        events.withColumnsRenamed({"campaign_id": "campaign", "event_at": "at"})
    )
    campaigns = read_table(spark, data_dir, "campaigns").drop("start_date", "end_date")
    cost_columns = {
        "cents_per_signup": try_divide("spend_cents", "signed_up"),
        "cents_per_buyer": try_divide("spend_cents", "purchased"),
    }
    joined = campaigns.join(
        funnel.withColumnRenamed("campaign", "campaign_id"), "campaign_id", "left"
    )
    return joined.fillna(0, _FUNNEL_STEPS).withColumns(cost_columns)


def campaign_attribution(
    spark: SparkSession, data_dir: str, *, look_back_hours: int = 720
) -> DataFrame:
    """Attribute purchases to campaigns using first-click, last-click and linear attribution.

    The lookback window is inclusive at both ends, and click timestamp ties are broken by event ID. A purchase
    with no click in the window is attributed to a null campaign, so each model sums to total purchases and
    revenue. Duplicate events count once.
    """
    return attribute_purchases(
        read_table(spark, data_dir, "campaign_events"), timedelta(hours=look_back_hours)
    )


def channel_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend with revenue per channel and month, prorating each campaign's spend by day.

    Each purchase counts once, under its own campaign's channel and its purchase month. Campaigns without
    a valid date range and purchases without a timestamp are grouped under a null month.
    """
    campaigns = read_table(spark, data_dir, "campaigns")
    group_keys = ["channel", "month_start"]
    sales = (
        read_table(spark, data_dir, "campaign_events")
        .filter(col("event_type") == "purchase")
        .select(
            "event_id",
            "campaign_id",
            "event_at",
            col("revenue_cents").cast("decimal(38,0)"),
        )
        .distinct()
        .groupBy(
            "campaign_id", trunc(to_date("event_at"), "month").alias("month_start")
        )
        .agg(
            count("*").alias("purchases"), F.sum("revenue_cents").alias("revenue_cents")
        )
    )
    channel_sales = lookup_join(
        sales, campaigns.select("campaign_id", "channel"), ["campaign_id"], "inner"
    )
    metrics = ["campaign_count", "spend_cents", "purchases", "revenue_cents"]
    combined = _allocate_spend_by_month(campaigns).unionByName(
        channel_sales, allowMissingColumns=True
    )
    totals = combined.groupBy(*group_keys).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in metrics]
    )
    spend = col("spend_cents")
    return totals.withColumn(
        "return_on_spend", when(spend > 0, col("revenue_cents") / spend)
    )


def _allocate_spend_by_month(campaigns: DataFrame) -> DataFrame:
    """Prorate spend by month, summing campaigns of equal duration before dividing so refunds offset spend exactly."""
    start = col("start_date")
    end = col("end_date")
    month = col("month_start")
    months = when(
        start <= end, sequence(trunc(start, "month"), end, expr("INTERVAL 1 MONTH"))
    )
    duration_days = when(month.isNull(), 1).otherwise(datediff(end, start) + 1)
    overlap_days = datediff(least(end, last_day(month)), greatest(start, month)) + 1
    allocated_days = when(month.isNull(), 1).otherwise(overlap_days)
    spend = F.sum(col("spend_cents").cast("decimal(19,0)") * allocated_days).cast(
        "double"
    ) / col("days")
    return (
        campaigns.withColumn("month_start", explode_outer(months))
        .withColumn("days", duration_days)
        .groupBy("channel", "month_start", "days")
        .agg(count("*").alias("campaign_count"), spend.alias("spend_cents"))
    )
