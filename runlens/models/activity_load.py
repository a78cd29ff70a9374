"""Forecast the number of activities of each type that start in each hour.

Load has daily seasonality, differs between weekdays and weekends, and drifts over time. The forecast for an hour is
therefore a weighted mean of that hour on past days, with more weight on recent days and on days of the same type.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.times import MICROS_PER_HOUR, time_bucket_index, utc_day
from runlens.models.evaluation import Evaluation, PredictionResult, report
from runlens.operators.attempts import once
from runlens.plans.materialize import cached
from runlens.sources.store import publish

HALF_LIFE_DAYS = 14
# The weight of a weekday in the forecast for a weekend day, and vice versa.
OTHER_DAY_TYPE_WEIGHT = 0.08


def forecast_load(
    activity_runs: DataFrame,
    output: str,
    first_day: date,
    training_days: int = 23,
    days: int = 7,
) -> PredictionResult:
    """Forecast ``days`` UTC days starting at ``first_day``, using the preceding ``training_days``.

    Publishes ``predictions`` and ``evaluation``, which compares them with the actual attempt counts for those days.
    The baseline is the unweighted mean for each hour of the day.
    """
    with cached(
        _hourly_counts(activity_runs, first_day, training_days, days)
    ) as counts:
        forecast = publish(
            _forecast(counts.filter("day < 0"), first_day, training_days, days),
            f"{output}/predictions",
        )
        actual = counts.select("activity_type", _hour_start(first_day), "attempts")
        metrics = (
            forecast.join(actual, ["activity_type", "hour_start"], "left")
            .fillna({"attempts": 0})
            .selectExpr(
                "avg(abs(predicted_attempts - attempts))",
                "avg(abs(baseline - attempts))",
                "count(*)",
            )
        )
        return report(
            forecast.drop("baseline"),
            Evaluation("mean absolute error", *metrics.first()),
            output,
        )


def _hourly_counts(
    attempts: DataFrame, first_day: date, training_days: int, days: int
) -> DataFrame:
    """Count attempts per activity type, ``day`` (0 is the first forecast day) and ``hour`` of the day."""
    day = F.datediff(utc_day("activity_run_start"), F.lit(first_day)).alias("day")
    hour = F.pmod(
        time_bucket_index("activity_run_start", MICROS_PER_HOUR), F.lit(24)
    ).alias("hour")
    return (
        once(attempts, "activity_type", day, hour)
        .filter(F.col("day").between(-training_days, days - 1))
        .groupBy("activity_type", "day", "hour")
        .agg(F.count("*").alias("attempts"))
    )


def _forecast(
    history: DataFrame, first_day: date, training_days: int, days: int
) -> DataFrame:
    weights = F.from_json(
        F.lit(str(_day_weights(first_day, training_days, days))), "array<array<double>>"
    )
    zero_counts = history.select("activity_type").distinct()
    zero_counts = zero_counts.selectExpr(
        "*", "-1 AS day", "explode(sequence(0L, 23L)) AS hour", "0L AS attempts"
    )
    return (
        history.unionByName(zero_counts)
        .withColumnRenamed("day", "past_day")
        .select("*", F.posexplode(weights).alias("day", "weights"))
        .groupBy("activity_type", _hour_start(first_day))
        .agg(
            F.expr("sum(attempts * element_at(weights, past_day))").alias(
                "predicted_attempts"
            ),
            (F.sum("attempts") / training_days).alias("baseline"),
        )
    )


def _day_weights(first_day: date, training_days: int, days: int) -> list[list[float]]:
    """Return the normalized weights of the training days for each forecast day."""

    def is_weekend(day: int) -> bool:
        return (first_day + timedelta(days=day)).weekday() >= 5

    def get_normalized_weights(day: int) -> list[float]:
        weights = [
            2 ** (past_day / HALF_LIFE_DAYS)
            * (1 if is_weekend(past_day) == is_weekend(day) else OTHER_DAY_TYPE_WEIGHT)
            for past_day in range(-training_days, 0)
        ]
        return [weight / sum(weights) for weight in weights]

    return [get_normalized_weights(day) for day in range(days)]


def _hour_start(first_day: date) -> Column:
    epoch_hours = (F.unix_date(F.lit(first_day)) + F.col("day")) * 24 + F.col("hour")
    return F.timestamp_micros(epoch_hours * MICROS_PER_HOUR).alias("hour_start")
