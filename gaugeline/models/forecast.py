"""Short-term forecasts of the per-minute mean for each site and sensor type."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    median,
    pmod,
    posexplode,
    when,
)

from gaugeline.functions.times import MINUTE, period_number, period_start
from gaugeline.functions.values import is_alert
from gaugeline.model import DRIFT_CYCLE
from gaugeline.operators.rollup import SERIES_KEY, compute_minute_means


def forecast_minutes(
    readings: DataFrame,
    start: datetime,
    horizon: int = 15,
    min_history: int = 30,
    cycle: timedelta = DRIFT_CYCLE,
    level_cycles: int = 3,
) -> DataFrame:
    """Forecast ``horizon`` minutes from ``start``, and include the actual means for comparison.

    The forecast is the series' seasonal median at the same phase of the drift cycle, plus the
    median residual over the last ``level_cycles`` cycles. Medians make it robust to mismatched
    units and spikes. Alerts are excluded, and only data before ``start`` is used for fitting.

    Readings are aggregated to minute means first, so a task holds 1,440 rows per series per day.
    """
    key, period = list(SERIES_KEY), cycle // MINUTE
    start_minute = period_number(start, MINUTE)
    minute = col("minute")
    phase = pmod(minute, lit(period)).cast("int")
    past_value = when(minute < start_minute, col("mean"))

    newest_first = Window.partitionBy(*key).orderBy(minute.desc())
    means = compute_minute_means(readings.filter(~is_alert())).repartition(*key)
    history = means.withColumns(
        {
            "usual": median(past_value).over(Window.partitionBy(*key, phase)),
            "age": count(past_value).over(newest_first),
        }
    )
    recent_residual = when(
        col("age") <= level_cycles * period, past_value - col("usual")
    )
    seasonal_medians = [F.max(when(phase == i, col("usual"))) for i in range(period)]
    actuals = [
        F.max(when(minute == start_minute + step, col("mean")))
        for step in range(horizon)
    ]
    series = history.groupBy(*key).agg(
        count(past_value).alias("n_known"),
        median(past_value).alias("typical"),
        median(recent_residual).alias("level"),
        array(*seasonal_medians).alias("pattern"),
        array(*actuals).alias("actual"),
    )

    forecast = coalesce(get("pattern", phase), "typical") + col("level")
    return (
        series.filter(col("n_known") >= min_history)
        .select("*", posexplode("actual").alias("step", "actual_value"))
        .withColumn("minute", start_minute + col("step"))
        .select(
            *key,
            period_start(minute, MINUTE).alias("window_start"),
            forecast.alias("forecast_value"),
            "actual_value",
        )
    )
