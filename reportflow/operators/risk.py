"""Trip cancellation probability model.

Driver, client and city ids have too high a cardinality for one-hot encoding. Each id is target-encoded as
the log-odds of its cancellation rate, shrunk towards the base rate. A logistic regression is then fitted on
the three encodings and the weekday. Per-id statistics stay distributed; only a few scalars are collected.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    get,
    least,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reportflow.operators.joins import lookup_join
from reportflow.runtime.scratch import materialize, materialize_and_measure

FACTORS = ("driver_id", "client_id", "city_id")
FOLDS = 5
# Bin width for log-odds. Trips in the same bins are fitted as one weighted example, which bounds the
# regression's input size regardless of data volume.
_GRID_STEP = 0.25
# Cap on an id's weight, in trips, so that one high-volume id cannot dominate the between-id variance.
_MAX_WEIGHT = 30


@dataclass(frozen=True)
class Records:
    """Per-id trip and cancellation counts, with the smoothing priors for target encoding.

    Each id is smoothed with its factor's ``prior_trips`` pseudo-observations at the ``base_rate``. That number
    is estimated by the method of moments: small when rates vary widely between ids, large when they are similar.
    """

    table: DataFrame
    base_rate: float
    prior_trips: dict[str, float]

    @classmethod
    def of(cls, training: DataFrame, base_rate: float) -> "Records":
        def count_outcomes(condition: Column) -> Column:
            cancelled = count_if(condition & col("cancelled"))
            return struct(
                count_if(condition).alias("trips"), cancelled.alias("cancelled")
            )

        # Element n excludes fold n. The last index matches no fold, so it covers all trips.
        out_of_fold_counts = array(
            *[count_outcomes(col("fold") != fold) for fold in range(FOLDS + 1)]
        )
        unpivoted = training.unpivot(
            ["fold", "cancelled"], list(FACTORS), "factor", "id"
        ).dropna()
        table, variances = materialize_and_measure(
            unpivoted.groupBy("factor", "id").agg(out_of_fold_counts.alias("tallies")),
            **{factor: _variance_between_ids(factor, base_rate) for factor in FACTORS},
        )
        variance_ratios = {
            f: (variance or 0) / (base_rate * (1 - base_rate))
            for f, variance in variances.items()
        }
        prior_trips = {
            factor: 1 / min(max(ratio, 1e-4), 0.999) - 1
            for factor, ratio in variance_ratios.items()
        }
        return cls(table, base_rate, prior_trips)

    def describe(
        self, trips: DataFrame, holdout_fold: Column, sample_from: DataFrame
    ) -> DataFrame:
        """Add ``<factor>_odds``: the id's smoothed log-odds, excluding ``holdout_fold``, minus the base log-odds."""
        base_log_odds = math.log(self.base_rate / (1 - self.base_rate))
        counts = get("tallies", holdout_fold)
        for factor, prior in self.prior_trips.items():
            factor_stats = self.table.filter(col("factor") == factor).select(
                col("id").alias(factor), "tallies"
            )
            rate = (counts["cancelled"] + prior * self.base_rate) / (
                counts["trips"] + prior
            )
            trips = (
                lookup_join(trips, factor_stats, [factor], sample_from=sample_from)
                .withColumn(
                    f"{factor}_odds",
                    coalesce(log(rate / (1 - rate)) - base_log_odds, lit(0.0)),
                )
                .drop("tallies")
            )
        return trips


@dataclass(frozen=True)
class CancellationModel:
    """Fitted cancellation model. ``records`` is None if all training trips have the same label."""

    base_rate: float
    records: Records | None = None
    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, trips: DataFrame) -> "CancellationModel":
        """Fit on deduplicated trips that have the ``FACTORS``, ``request_at`` and a boolean ``cancelled``.

        Training uses out-of-fold encodings to prevent target leakage. Including a trip's own label would
        make the regression overweight the encodings and generalise poorly to new trips.
        """
        fold = pmod(xxhash64("trip_id"), lit(FOLDS)).cast("int").alias("fold")
        training, counts = materialize_and_measure(
            trips.select(*FACTORS, "request_at", "cancelled", fold),
            trips=count("*"),
            cancelled=count_if("cancelled"),
        )
        base_rate = counts["cancelled"] / max(counts["trips"], 1)
        if base_rate in (0, 1):
            return cls(base_rate)
        records = Records.of(training, base_rate)
        examples = materialize(
            _aggregate_weighted_examples(
                records.describe(training, col("fold"), training)
            )
        )
        lr_model = LogisticRegression(
            weightCol="trips", regParam=1 / counts["trips"], tol=1e-4
        ).fit(examples)
        return cls(
            base_rate,
            records,
            lr_model.intercept,
            tuple(lr_model.coefficients.toArray().tolist()),
        )

    def score(
        self, trips: DataFrame, *, sample_from: DataFrame | None = None
    ) -> DataFrame:
        """Add ``cancel_probability``. Null and unseen ids are encoded at the base rate."""
        if self.records is None:
            return trips.withColumn("cancel_probability", lit(self.base_rate))
        encoded = self.records.describe(
            trips, lit(FOLDS), trips if sample_from is None else sample_from
        )
        features = [*_odds(), *_one_hot(F.weekday("request_at"))]
        margin = self.intercept + sum(
            x * weight for x, weight in zip(features, self.weights, strict=True)
        )
        return encoded.select(
            *trips.columns, (1 / (1 + exp(-margin))).alias("cancel_probability")
        )


def _variance_between_ids(factor: str, base_rate: float) -> Column:
    """Build an aggregate estimating the variance of the ids' true rates, corrected for sampling variance."""
    totals = get("tallies", FOLDS)
    trip_count = totals["trips"]
    rate = totals["cancelled"] / totals["trips"]
    excess_variance = (rate - base_rate) ** 2 - try_divide(
        rate * (1 - rate), trip_count - 1
    )
    weight = when(col("factor") == factor, least(trip_count - 1, lit(_MAX_WEIGHT)))
    return try_divide(F.sum(weight * excess_variance), F.sum(weight))


def _aggregate_weighted_examples(trips: DataFrame) -> DataFrame:
    """Group trips by log-odds bins, weekday and label into weighted examples with mean features."""
    bins = [floor(log_odds / _GRID_STEP) for log_odds in _odds()]
    features = array_to_vector(array(*map(avg, _odds()), *_one_hot(col("weekday"))))
    return (
        trips.withColumn("weekday", F.weekday("request_at"))
        .groupBy(*bins, "weekday", col("cancelled").cast("double").alias("label"))
        .agg(features.alias("features"), count("*").alias("trips"))
        .select("features", "label", "trips")
    )


def _odds() -> list[Column]:
    return [col(f"{factor}_odds") for factor in FACTORS]


def _one_hot(weekday: Column) -> list[Column]:
    return [weekday.eqNullSafe(day).cast("double") for day in range(7)]
