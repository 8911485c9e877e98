"""Forecast next week's watch hours per app."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from watchmill.functions.dates import is_weekend
from watchmill.sources.scratch import materialize


def forecast_app_hours(
    clean_df: DataFrame, horizon_days: int = 7, min_days: int = 14
) -> DataFrame:
    """Forecast each app's daily hours by extrapolating a linear trend with a weekend effect.

    The least-squares fit is two parallel lines through the weekday and weekend means, with a
    pooled slope, so it needs only two aggregations and no solver.
    """
    daily_hours = clean_df.groupBy("app_name", "event_date").agg(
        (F.sum("total_duration_seconds") / 3600).alias("hours")
    )
    daily_hours = materialize(daily_hours, "app_hours")
    day_number = unix_date("event_date")
    day_type_stats = (
        daily_hours.filter(col("app_name").isNotNull())
        .groupBy("app_name", is_weekend(col("event_date")).alias("weekend"))
        .agg(
            count("*").alias("days"),
            struct(avg(day_number).alias("day"), avg("hours").alias("hours")).alias(
                "mean"
            ),
            regr_sxy("hours", day_number).alias("sxy"),
            regr_sxx("hours", day_number).alias("sxx"),
        )
    )
    model_params = day_type_stats.groupBy("app_name").agg(
        F.sum("days").alias("training_days"),
        try_divide(F.sum("sxy"), F.sum("sxx")).alias("slope"),
        F.max(when(~col("weekend"), col("mean"))).alias("weekday_mean"),
        F.max(when(col("weekend"), col("mean"))).alias("weekend_mean"),
    )
    max_event_date = daily_hours.agg(F.max("event_date")).scalar()
    forecast_rows = (
        model_params.dropna()
        .filter(col("training_days") >= min_days)
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("forecast_date", date_add(max_event_date, "ahead"))
    )
    forecast_date = col("forecast_date")
    mean = when(is_weekend(forecast_date), col("weekend_mean")).otherwise(
        col("weekday_mean")
    )
    hours = mean["hours"] + col("slope") * (unix_date(forecast_date) - mean["day"])
    return forecast_rows.select(
        "app_name",
        forecast_date,
        "training_days",
        greatest(hours, lit(0.0)).alias("forecast_hours"),
    )
