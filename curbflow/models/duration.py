"""Trip duration model based on features known at pickup: zones, day of week and hour."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import day_of_week, hour_of_day, is_weekend
from curbflow.layouts import ROUTE_KEY, SLOT_KEY
from curbflow.models.scoring import shrunk_mean
from curbflow.operators.quantiles import histogram
from curbflow.plans.cleaning import MAX_MINUTES, MIN_MINUTES
from curbflow.scratch import checkpoint

# Sum log durations as fixed-point integers (millionths) so the fit is independent of row order.
LOG_SCALE = 1_000_000
LOG_MINUTES = f"CAST(rint(ln(trip_duration_min) * {LOG_SCALE}) AS BIGINT)"

# Grouping columns in fitting order, mapped to their prior weight: the trip count at which shrinkage is 50%.
PLACE_EFFECTS = {
    ("pickup_zone_id",): 30,
    ("dropoff_zone_id",): 30,
    ("same_zone",): 10,
    ("low_zone_id", "high_zone_id"): 0.5,
}
TIME_EFFECTS = {("weekend", "hour_of_day"): 50, SLOT_KEY: 200}


@dataclass(frozen=True)
class DurationModel:
    """Additive model of log duration: a global mean plus group effects, which are 0 for unseen groups.

    Each effect table has at most one row per zone pair, so prediction uses broadcast joins and needs no shuffle.
    """

    median_minutes: float
    mean_log: int
    effects: tuple[DataFrame, ...]

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_min`` and ``baseline`` (the median training duration) to clean trips."""
        prediction_sql = f"least(greatest(exp(explained / {LOG_SCALE}), {MIN_MINUTES}), {MAX_MINUTES})"
        return _with_predicted_log_duration(
            trips, self.mean_log, self.effects
        ).selectExpr(
            *trips.columns,
            f"{prediction_sql} AS predicted_min",
            f"{self.median_minutes}D AS baseline",
        )


def fit(trips: DataFrame) -> DurationModel:
    """Fit the effects sequentially, each on the residuals of the previous ones.

    Scans the trips three times, aggregating by duration, by route and by hour of the week. Individual trips
    are never shuffled.
    """
    median_minutes, mean_log = (
        histogram(trips, [], "trip_duration_min")
        .selectExpr(
            f"coalesce(percentile(trip_duration_min, 0.5, frequency), {MIN_MINUTES})",
            f"coalesce(sum(CAST(frequency AS DECIMAL(18)) * {LOG_MINUTES}) DIV sum(frequency), 0)",
        )
        .first()
    )
    effects: list[DataFrame] = []
    for prior_weights in (PLACE_EFFECTS, TIME_EFFECTS):
        effects += _fit_effects(
            _with_predicted_log_duration(trips, mean_log, effects), prior_weights
        )
    return DurationModel(median_minutes, mean_log, tuple(effects))


def _fit_effects(
    trips: DataFrame, prior_weights: Mapping[tuple[str, ...], float]
) -> list[DataFrame]:
    """Aggregate the trips once at the finest grain, then fit every effect on those aggregates."""
    aggregates = trips.groupBy(
        *dict.fromkeys(column for keys in prior_weights for column in keys)
    ).agg(
        F.expr("count(*) AS trips"),
        F.expr(f"sum({LOG_MINUTES} - explained) AS residual"),
    )
    for i, (keys, prior_weight) in enumerate(prior_weights.items()):
        window_sql = f"OVER (PARTITION BY {', '.join(keys)})"
        effect_sql = shrunk_mean(
            f"sum(residual) {window_sql}", f"sum(trips) {window_sql}", "0", prior_weight
        )
        aggregates = aggregates.withColumn(
            f"effect_{i}", F.expr(f"CAST({effect_sql} AS BIGINT)")
        )
        aggregates = aggregates.withColumn(
            "residual", F.expr(f"residual - trips * effect_{i}")
        )
    aggregates = checkpoint(aggregates)
    return [
        aggregates.selectExpr(*keys, f"effect_{i} AS effect").distinct()
        for i, keys in enumerate(prior_weights)
    ]


def _with_predicted_log_duration(
    trips: DataFrame, mean_log: int, effects: Sequence[DataFrame]
) -> DataFrame:
    """Add the features and predicted log duration (``explained``). Both directions of a route share one effect."""
    df = trips.select("*", day_of_week(), hour_of_day()).withColumns(
        {
            "same_zone": F.expr("pickup_zone_id = dropoff_zone_id"),
            "low_zone_id": F.least(*ROUTE_KEY),
            "high_zone_id": F.greatest(*ROUTE_KEY),
            "weekend": is_weekend(),
            "explained": F.lit(mean_log),
        }
    )
    for effect in effects:
        joined = df.join(F.broadcast(effect), effect.columns[:-1], "left")
        df = joined.withColumn(
            "explained", F.expr("explained + coalesce(effect, 0)")
        ).drop("effect")
    return df
