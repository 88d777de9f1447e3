"""Campaign funnels and attribution. Events may be heavily skewed towards one user, such as a shared terminal."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from reportflow.operators.joins import lookup_join
from reportflow.operators.windows import RunningSum, with_window_columns
from reportflow.runtime.sizing import materialize_if_large

MODELS = ("first", "last", "linear")

# Tie-break order for equal timestamps: lookback start, then click, then purchase.
_LOOK_BACK, _CLICK, _PURCHASE = range(3)


def compute_funnel(events_df: DataFrame) -> DataFrame:
    """Compute user counts and conversion rates for each funnel step, per ``campaign``.

    ``events_df`` has ``campaign``, ``user_id``, ``event_type`` and ``at``; rows with a null user or timestamp
    are ignored. A step counts only if it occurs at or after the previous one. Each step's users are a subset
    of the previous step's, so rates are between 0 and 1, or null.
    """
    keys = ["campaign", "user_id"]
    event_time = col("at")
    valid_df = events_df.select(*keys, "event_type", "at").dropna(
        subset=["user_id", "at"]
    )

    def time_of(event_type: str, condition: Column | bool = True) -> Column:
        return when((col("event_type") == event_type) & condition, event_time)

    # A conversion path exists if and only if there is one from the first view to the last purchase.
    bounds_df = valid_df.groupBy(*keys).agg(
        F.min(time_of("view")).alias("began"), F.max(time_of("purchase")).alias("ended")
    )
    viewed_df = lookup_join(
        valid_df, bounds_df.dropna(subset="began"), keys, "inner", nulls_match=True
    )
    clicked_at = F.min(time_of("click", event_time >= col("began")))
    paths_df = viewed_df.groupBy(*keys).agg(
        clicked_at.isNotNull().alias("clicked"),
        (F.max(time_of("signup")) >= clicked_at).alias("signed_up"),
        (F.max(time_of("signup", event_time <= col("ended"))) >= clicked_at).alias(
            "purchased"
        ),
    )
    step_counts = [
        count_if(step).alias(step) for step in ("clicked", "signed_up", "purchased")
    ]
    rates = {
        "click_through_rate": try_divide("clicked", "viewed"),
        "signup_rate": try_divide("signed_up", "clicked"),
        "purchase_rate": try_divide("purchased", "signed_up"),
    }
    return (
        paths_df.groupBy("campaign")
        .agg(count("*").alias("viewed"), *step_counts)
        .withColumns(rates)
    )


def attribute_purchases(events_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute attributed ``purchases`` and ``revenue_cents`` per ``model`` and ``campaign_id``.

    Applies first-touch, last-touch and linear attribution to the user's clicks within ``lookback``. Purchases
    without such a click get a null campaign. To avoid joining purchases to clicks, each user's clicks are
    numbered and a purchase credits a range of them: its share is added at the start and subtracted after the
    end, so a running sum gives each click's credit. Decimal arithmetic ensures the deltas cancel exactly.
    """
    is_valid = col("user_id").isNotNull() & col("event_at").isNotNull()
    is_purchase = col("event_type") == "purchase"
    is_touchpoint = (
        (col("event_type") == "click") & col("campaign_id").isNotNull() & is_valid
    )
    deduped_df = materialize_if_large(
        events_df.filter(is_purchase | is_touchpoint)
        .distinct()
        .fillna({"revenue_cents": 0})
    )
    timeline_df = materialize_if_large(
        _add_running_click_count(deduped_df.filter(is_valid), lookback)
    )

    purchases_df = (
        timeline_df.filter(col("kind") != _CLICK)
        .groupBy("event_id", "user_id", "revenue_cents")
        .agg((F.min("clicks") + 1).alias("earliest"), F.max("clicks").alias("latest"))
    )
    has_clicks = col("earliest") <= col("latest")
    clicks_df = timeline_df.filter(col("kind") == _CLICK).select(
        "user_id", col("clicks").alias("number"), "campaign_id"
    )
    attributed_df = _credit_clicks(clicks_df, purchases_df.filter(has_clicks))

    no_clicks_df = purchases_df.filter(~has_clicks).unionByName(
        deduped_df.filter(~is_valid), allowMissingColumns=True
    )
    unattributed_df = no_clicks_df.select(
        explode(lit(list(MODELS))).alias("model"), *_split_credit_evenly(lit(1))
    )
    totals = [
        F.sum(name).cast("double").alias(name)
        for name in ("purchases", "revenue_cents")
    ]
    return (
        attributed_df.unionByName(unattributed_df, allowMissingColumns=True)
        .groupBy("model", "campaign_id")
        .agg(*totals)
    )


def _add_running_click_count(events_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Add the user's running ``clicks`` count at each click, purchase and start of a lookback window."""

    def make_entry(kind: int, event_time: Column) -> Column:
        return struct(event_time.alias("at"), lit(kind).alias("kind"))

    event_time = col("event_at")
    entries = when(
        col("event_type") == "click", array(make_entry(_CLICK, event_time))
    ).otherwise(
        array(
            make_entry(_LOOK_BACK, event_time - lit(lookback)),
            make_entry(_PURCHASE, event_time),
        )
    )
    timeline_df = events_df.select(
        "event_id", "user_id", "campaign_id", "revenue_cents", inline(entries)
    )
    click_count = RunningSum((col("kind") == _CLICK).cast("long"))
    return with_window_columns(
        timeline_df, ["user_id"], ["at", "kind", "event_id"], clicks=click_count
    )


def _split_credit_evenly(num_clicks: Column) -> list[Column]:
    """Return the per-click share of a purchase and its revenue, split evenly over ``num_clicks``."""
    totals = {
        "purchases": (lit(1), "decimal(38,22)"),
        "revenue_cents": (col("revenue_cents"), "decimal(38,14)"),
    }
    return [
        (total.cast(dtype) / num_clicks).cast(dtype).alias(name)
        for name, (total, dtype) in totals.items()
    ]


def _credit_clicks(clicks_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    earliest = col("earliest")
    latest = col("latest")
    click_ranges = {
        "first": (earliest, earliest),
        "last": (latest, latest),
        "linear": (earliest, latest),
    }
    boundary_deltas = [
        struct(
            lit(model).alias("model"),
            number.alias("number"),
            *_split_credit_evenly(sign * (stop - start + 1)),
        )
        for model, (start, stop) in click_ranges.items()
        for number, sign in ((start, 1), (stop + 1, -1))
    ]
    metric_cols = ("purchases", "revenue_cents")
    deltas_df = (
        purchases_df.select("user_id", inline(array(*boundary_deltas)))
        .unionByName(
            clicks_df.withColumn("model", explode(lit(list(MODELS)))),
            allowMissingColumns=True,
        )
        .groupBy("model", "user_id", "number")
        .agg(
            F.max("campaign_id").alias("campaign_id"),
            *[F.sum(name).alias(f"change_{name}") for name in metric_cols],
        )
    )
    running_sums = {
        name: RunningSum(coalesce(f"change_{name}", lit(0))) for name in metric_cols
    }
    credits_df = with_window_columns(
        deltas_df, ["model", "user_id"], ["number"], **running_sums
    )
    return credits_df.filter(col("purchases") > 0).select(
        "model", "campaign_id", *metric_cols
    )
