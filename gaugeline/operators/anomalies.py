"""Detect anomalous readings and enrich them with context."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gaugeline.functions.times import (
    MINUTE,
    to_micros,
    period_number,
    period_start,
    shift,
)
from gaugeline.functions.values import (
    Limits,
    has_finite_value,
    is_above,
    is_alert,
    is_anomaly,
    status_from_profile,
)
from gaugeline.model import ANOMALY_COLUMNS, STATUSES, UPPER_LIMITS, WARN_SIGMAS
from gaugeline.operators.rollup import SERIES_KEY
from gaugeline.operators.slices import (
    SLICE_COLUMN,
    SLICE_WIDTH,
    choose_slice_width,
    get_slice_boundary_values,
    with_slice_id,
    cumulative_window,
    slice_window,
)
from gaugeline.sources.scratch import materialize


def detect_anomalies(readings: DataFrame, limits: Limits = UPPER_LIMITS) -> DataFrame:
    """Return readings labelled ``ALERT`` or above their type's limit. Streams emit immediately."""
    return readings.filter(is_anomaly(limits)).select(*ANOMALY_COLUMNS)


def classify_status(
    readings: DataFrame, profiles: DataFrame, sigmas: float = WARN_SIGMAS
) -> DataFrame:
    """Add ``derived_status`` from the value and the profile of the reading's sensor type.

    The status is ``ALERT`` above the limit, ``WARN`` beyond ``sigmas`` noise standard deviations
    from the baseline and ``OK`` otherwise. It is null if the type has no profile.
    """
    thresholds = profiles.select(
        "sensor_type", "baseline", "noise_sigma", "upper_limit"
    )
    return readings.join(thresholds, "sensor_type", "left").select(
        *readings.columns, status_from_profile(sigmas).alias("derived_status")
    )


def status_agreement(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute a confusion matrix of reported versus derived status for each site."""
    status = col("status")
    reported = when(status.isin(*STATUSES), status).when(status.isNull(), "missing")
    site_total = F.sum("n_readings").over(Window.partitionBy("site"))
    return (
        classify_status(readings, profiles)
        .filter(isnotnull("derived_status"))
        .groupBy(
            "site",
            reported.otherwise("other").alias("reported_status"),
            "derived_status",
        )
        .agg(count("*").alias("n_readings"))
        .withColumn("site_share", col("n_readings") / site_total)
    )


def _candidates_with_site_limit(
    readings: DataFrame,
    limit_changes: DataFrame,
    profiles: DataFrame,
    width: timedelta | None,
) -> DataFrame:
    """Add ``default_limit``, and the ``applied_limit`` and ``change_id`` in effect at event time.

    This as-of join unions changes with readings and sorts them within each time slice, rather than
    joining each reading to every change at its site. Readings that are neither alerts nor above
    their site's lowest-ever limit cannot be anomalies, so they are filtered out first.
    """
    defaults = profiles.select("sensor_type", col("upper_limit").alias("default_limit"))
    min_limits = limit_changes.groupBy(*SERIES_KEY).agg(
        F.min("upper_limit").alias("lowest_limit")
    )
    candidates = (
        readings.select(
            *SERIES_KEY, "device_id", "event_time", "reading_value", "status"
        )
        .join(defaults, "sensor_type", "left")
        .join(min_limits, list(SERIES_KEY), "left")
        .filter(is_alert() | is_above(least("default_limit", "lowest_limit")))
    )
    changes = limit_changes.groupBy(
        *SERIES_KEY, col("valid_from").alias("event_time")
    ).agg(F.max(struct("change_id", "upper_limit")).alias("change"))
    timeline = materialize(candidates.unionByName(changes, allowMissingColumns=True))
    timeline = with_slice_id(
        timeline, width or choose_slice_width(timeline, SERIES_KEY)
    )

    changes_first = slice_window(SERIES_KEY).orderBy("event_time", isnull("change"))
    effective_change = coalesce("slice_change", "earlier_change")
    limit = coalesce(effective_change["upper_limit"], "default_limit")
    return (
        timeline.withColumn(
            "slice_change",
            last("change", ignorenulls=True).over(cumulative_window(changes_first)),
        )
        .filter(isnull("change"))
        .join(
            get_slice_boundary_values(timeline, SERIES_KEY, earlier=["change"]),
            [SLICE_COLUMN, *SERIES_KEY],
        )
        .withColumns(
            {"applied_limit": limit, "change_id": effective_change["change_id"]}
        )
    )


def anomalies_under_site_limits(
    readings: DataFrame,
    limit_changes: DataFrame,
    profiles: DataFrame,
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Detect anomalies using the site limit in effect at each reading's event time.

    Ties on ``valid_from`` go to the highest change id. A null limit restores the default.
    """
    candidates = _candidates_with_site_limit(
        readings, limit_changes, profiles, slice_width
    )
    reading_columns = [
        "device_id",
        "event_time",
        *SERIES_KEY,
        "reading_value",
        "status",
    ]
    anomalies = candidates.filter(is_alert() | is_above(col("applied_limit")))
    return anomalies.select(*reading_columns, "applied_limit", "change_id")


def limit_change_impact(
    readings: DataFrame,
    limit_changes: DataFrame,
    profiles: DataFrame,
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Count the breaches that each limit change added or suppressed relative to the default."""
    above_applied = is_above(col("applied_limit"))
    above_default = is_above(col("default_limit"))
    impact = (
        _candidates_with_site_limit(readings, limit_changes, profiles, slice_width)
        .groupBy("change_id")
        .agg(
            count_if(above_applied & ~above_default).alias("n_added"),
            count_if(above_default & ~above_applied).alias("n_hidden"),
        )
    )
    return limit_changes.join(impact, "change_id", "left").fillna(
        0, ["n_added", "n_hidden"]
    )


def anomaly_bursts(
    readings: DataFrame,
    limits: Limits = UPPER_LIMITS,
    min_anomalies: int = 3,
    min_percent: int = 10,
) -> DataFrame:
    """Find runs of consecutive minutes in which a site had unusually many anomalies.

    A minute qualifies if it has at least ``min_anomalies`` anomalies and they make up at least
    ``min_percent`` of its readings.
    """
    minute = period_number("event_time", MINUTE).alias("minute")
    # Normal readings are grouped under a null device id.
    anomalous_device = when(is_anomaly(limits), col("device_id")).alias("device_id")
    counts = materialize(readings.groupBy("site", minute, anomalous_device).count())
    totals = [
        F.sum("count").alias("n_readings"),
        F.sum(when(isnotnull("device_id"), col("count"))).alias("n_anomalies"),
    ]
    n_anomalies = col("n_anomalies")
    row_number = F.row_number().over(Window.partitionBy("site").orderBy("minute"))
    burst_minutes = (
        counts.groupBy("site", "minute")
        .agg(*totals)
        .filter(n_anomalies >= min_anomalies)
        .filter(n_anomalies * 100 >= col("n_readings") * min_percent)
        .select("site", "minute", (col("minute") - row_number).alias("burst"))
    )
    return (
        counts.join(burst_minutes, ["site", "minute"])
        .groupBy("site", "burst")
        .agg(
            period_start(F.min("minute"), MINUTE).alias("burst_start"),
            period_start(F.max("minute") + 1, MINUTE).alias("burst_end"),
            *totals,
            count_distinct("device_id").alias("n_devices"),
        )
        .drop("burst")
    )


def top_anomalous_devices(
    readings: DataFrame, k: int = 3, limits: Limits = UPPER_LIMITS
) -> DataFrame:
    """Return the top ``k`` devices by anomaly count for each site."""
    rank_window = Window.partitionBy("site").orderBy(desc("n_anomalies"), "device_id")
    return (
        readings.withColumn("anomaly_time", when(is_anomaly(limits), col("event_time")))
        .groupBy("site", "device_id")
        .agg(
            count("*").alias("n_readings"),
            count("anomaly_time").alias("n_anomalies"),
            F.max("anomaly_time").alias("last_anomaly_at"),
        )
        .filter(col("n_anomalies") > 0)
        .select(
            "site",
            F.row_number().over(rank_window).alias("place"),
            "device_id",
            "n_readings",
            "n_anomalies",
            (col("n_anomalies") / col("n_readings")).alias("anomaly_share"),
            "last_anomaly_at",
        )
        .filter(col("place") <= k)
    )


def anomaly_context(
    readings: DataFrame,
    lookback: timedelta = 5 * MINUTE,
    limits: Limits = UPPER_LIMITS,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Return each anomaly with its device's normal-reading stats over ``lookback`` and recovery time.

    A sliding window frame would re-aggregate the whole lookback for every row. Instead, the
    lookback is split into the tail of one slice, some whole slices and the head of another. Each
    anomaly emits a probe row at both ends to read running totals, which are added to the totals of
    the slices in between.
    """
    width = timedelta(
        microseconds=math.gcd(to_micros(lookback), to_micros(slice_width))
    )
    is_anomalous = is_anomaly(limits)
    time = col("event_time")
    timestamps = when(is_anomalous, array(time, shift(time, -lookback))).otherwise(
        array(time)
    )
    timeline = readings.filter(has_finite_value()).select(
        "device_id",
        "reading_value",
        when(is_anomalous, time).alias("anomaly_time"),
        explode(timestamps).alias("event_time"),
    )
    is_probe = isnotnull("anomaly_time")
    timeline = (
        with_slice_id(timeline, width)
        .repartition(SLICE_COLUMN, "device_id")
        .withColumn("normal_value", when(~is_probe, col("reading_value")))
        .withColumn("normal_time", when(~is_probe, time))
    )

    head_window = cumulative_window(slice_window().orderBy("event_time"))
    tail_window = cumulative_window(
        slice_window().orderBy(desc("event_time"), is_probe)
    )
    at_anomaly = time == col("anomaly_time")
    totals = {"n": count("normal_value"), "sum": F.sum("normal_value")}
    probes = timeline.select(
        "*",
        *(
            when(at_anomaly, total.over(head_window))
            .otherwise(total.over(tail_window))
            .alias(f"{name}_at_end")
            for name, total in totals.items()
        ),
        last("normal_value", ignorenulls=True).over(head_window).alias("last_value"),
        F.min("normal_time").over(tail_window).alias("next_time"),
    ).filter(is_probe)

    slice_aggs = [total.alias(name) for name, total in totals.items()]
    slices = get_slice_boundary_values(
        timeline, ["device_id"], ["normal_value"], ["normal_time"], slice_aggs
    )
    n_between = lookback // width - 1
    between_window = (
        Window.partitionBy("device_id")
        .orderBy(SLICE_COLUMN)
        .rangeBetween(-n_between, -1)
    )
    slices = slices.withColumns(
        {
            f"{name}_between": F.sum(name).over(between_window) if n_between else lit(0)
            for name in totals
        }
    )

    def coalesce_at_anomaly(*columns: str) -> Column:
        return F.max(when(at_anomaly, coalesce(*columns)))

    def sum_over_lookback(name: str) -> Column:
        return zeroifnull(F.sum(f"{name}_at_end")) + zeroifnull(
            coalesce_at_anomaly(f"{name}_between")
        )

    return (
        probes.join(slices, [SLICE_COLUMN, "device_id"])
        .groupBy("device_id", col("anomaly_time").alias("event_time"))
        .agg(
            coalesce_at_anomaly("reading_value").alias("reading_value"),
            sum_over_lookback("n").alias("n_before"),
            try_divide(sum_over_lookback("sum"), sum_over_lookback("n")).alias(
                "avg_before"
            ),
            coalesce_at_anomaly("last_value", "earlier_normal_value").alias(
                "last_normal_value"
            ),
            coalesce_at_anomaly("next_time", "later_normal_time").alias("recovered_at"),
        )
    )
