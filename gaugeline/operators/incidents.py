"""Combine individual anomalies into episodes, alarms, co-occurring pairs and device groups."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lag,
    lit,
    pmod,
    session_window,
    struct,
    when,
    xxhash64,
)

from gaugeline.functions.times import (
    MINUTE,
    SECOND,
    format_duration,
    period_number,
    shift,
)
from gaugeline.model import LATENESS
from gaugeline.operators.cleaning import apply_watermark
from gaugeline.operators.graph import connected_components
from gaugeline.operators.slices import (
    SLICE_WIDTH,
    with_lookback_measures,
    with_previous_values,
)
from gaugeline.sources.scratch import materialize

# Number of consecutive anomalous (or normal) readings required to raise (or clear) an alarm.
ALARM_EVIDENCE = 3


def anomaly_episodes(
    anomalies: DataFrame,
    max_pause: timedelta = 2 * MINUTE,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Sessionize each device's anomalies into episodes, with a session gap of ``max_pause``.

    In streaming, an episode is emitted once no anomaly within ``lateness`` could still extend it.
    """
    return (
        apply_watermark(anomalies, lateness)
        .groupBy("device_id", session_window("event_time", format_duration(max_pause)))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("n_anomalies"),
            F.max("reading_value").alias("peak_value"),
        )
        .drop("session_window")
    )


def coincident_anomalies(
    anomalies: DataFrame,
    types: tuple[str, str] = ("temperature", "vibration"),
    tolerance: timedelta = 30 * SECOND,
    lateness: timedelta = LATENESS,
    salts: int = 8,
) -> DataFrame:
    """Pair anomalies of two sensor types that occur at the same site within ``tolerance``.

    The join key includes a time bucket, so only anomalies close in time are compared. To handle
    skew, the first type is hashed into ``salts`` salt values and the second is replicated to each,
    which spreads even a single site's burst over that many tasks. In streaming, an anomaly is
    evicted from state once the watermark passes its last possible match.
    """
    bounded = anomalies.withColumn("reach", shift("event_time", tolerance))
    bounded = apply_watermark(bounded, lateness, "reach")

    def build_side(sensor_type: str, period: Column, salt: Column) -> DataFrame:
        # Spark would push a plain filter below the watermark, letting an idle sensor type stall it.
        matches_type = when(col("sensor_type") == sensor_type, col("reach")).isNotNull()
        return bounded.filter(matches_type).select(
            "site",
            period.alias("period"),
            salt.alias("salt"),
            col("device_id").alias(f"{sensor_type}_device"),
            col("event_time").alias(f"{sensor_type}_time"),
            col("reading_value").alias(f"{sensor_type}_value"),
            col("reach").alias(f"{sensor_type}_reach"),
        )

    width = 2 * tolerance
    periods = [
        period_number(shift("event_time", offset), width)
        for offset in (-tolerance, tolerance)
    ]
    hash_salt = pmod(F.hash("device_id", "event_time"), lit(salts))
    left = build_side(types[0], explode(array(*periods)), hash_salt)
    right = build_side(
        types[1], period_number("event_time", width), explode(lit([*range(salts)]))
    )

    left_time, right_time = (col(f"{sensor_type}_reach") for sensor_type in types)
    interval = expr(f"INTERVAL {format_duration(tolerance)}")
    return (
        left.join(right, ["site", "period", "salt"])
        .filter(right_time.between(left_time - interval, left_time + interval))
        .select(
            "site",
            *(f"{t}_{suffix}" for t in types for suffix in ("device", "time", "value")),
        )
    )


def alarm_evidence(
    readings: DataFrame,
    run_length: int = ALARM_EVIDENCE,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Return readings where a device's run of equal ``anomalous`` flags reaches ``run_length``."""

    def completes_run(window: WindowSpec) -> dict[str, Column]:
        def matches_lag(offset: int) -> Column:
            return col("anomalous").eqNullSafe(lag("anomalous", offset).over(window))

        completes = ~matches_lag(run_length)
        for offset in range(1, run_length):
            completes &= matches_lag(offset)
        return {"completes": completes}

    matched = with_lookback_measures(
        readings, run_length, completes_run, col("completes"), slice_width
    )
    return matched.drop("completes")


def alarm_changes(
    evidence: DataFrame, slice_width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Return alarm state transitions from :func:`alarm_evidence` rows. Alarms start cleared."""
    is_transition = col("anomalous") != coalesce("previous_anomalous", lit(False))
    return with_previous_values(
        evidence, ["anomalous"], is_transition, slice_width
    ).select(
        "device_id",
        "event_time",
        when(col("anomalous"), "raised").otherwise("cleared").alias("transition"),
        "reading_value",
    )


def incident_groups(anomalies: DataFrame) -> DataFrame:
    """Transitively group devices whose anomalies co-occur on at least two occasions.

    An occasion is a (site, minute) pair. ``group_id`` is the smallest device id in the group.
    """
    occasion = concat_ws("@", "site", period_number("event_time", MINUTE))
    occurrences = materialize(
        anomalies.select("device_id", occasion.alias("occasion")).distinct()
    )
    equivalents = materialize(_find_equivalent_devices(occurrences))
    edges = _build_cooccurrence_edges(
        occurrences.join(equivalents, "device_id", "left_anti")
    ).union(equivalents)
    components = connected_components(edges).toDF("device_id", "group_id")
    sizes = components.groupBy("group_id").agg(count("*").alias("n_others"))
    return (
        occurrences.select("device_id")
        .distinct()
        .join(components, "device_id", "left")
        .withColumn("group_id", coalesce("group_id", "device_id"))
        .join(sizes, "group_id", "left")
        .select(
            "device_id",
            "group_id",
            (coalesce("n_others", lit(0)) + 1).alias("group_size"),
        )
    )


def _find_equivalent_devices(occurrences: DataFrame) -> DataFrame:
    """Map devices with the same set of two or more occasions to the smallest id among them.

    That device represents the others and gets no row itself, so a site-wide anomaly is processed
    as a single device.
    """
    digest = array(*(bit_xor(xxhash64(lit(seed), "occasion")) for seed in range(2)))
    devices = occurrences.groupBy("device_id").agg(
        digest.alias("digest"), count("*").alias("n")
    )
    devices = materialize(devices.filter(col("n") > 1))
    min_ids = devices.groupBy("digest").agg(F.min("device_id").alias("twin"))
    return (
        devices.join(min_ids, "digest")
        .select("device_id", "twin")
        .filter("device_id != twin")
    )


def _build_cooccurrence_edges(occurrences: DataFrame) -> DataFrame:
    """Build enough edges to connect all devices that share two occasions.

    Two devices sharing two occasions form a 4-cycle in the bipartite device-occasion graph. As in
    Chiba and Nishizeki (1985), each cycle is found from its highest-degree node by traversing only
    lower-degree ones. This avoids enumerating neighbour pairs of a high-degree occasion or device.
    """
    for node_col in ("device_id", "occasion"):
        degrees = occurrences.groupBy(node_col).agg(
            count("*").alias(f"{node_col}_load")
        )
        occurrences = occurrences.join(
            degrees.filter(col(f"{node_col}_load") > 1), node_col
        )
    occurrences = materialize(occurrences)
    device_ranks_higher = col("device_id_load") >= col("occasion_load")

    def find_paths(node_col: str, via: str, ranks_higher: Column) -> DataFrame:
        def select_endpoint(df: DataFrame, name: str) -> DataFrame:
            rank = struct(f"{node_col}_load", node_col).alias(f"{name}_rank")
            return df.select(via, col(node_col).alias(name), rank)

        paths = select_endpoint(occurrences.filter(ranks_higher), "start").join(
            select_endpoint(occurrences, "end"), via
        )
        return paths.filter(col("start_rank") > col("end_rank")).select(
            "start", "end", via
        )

    def find_cycles(paths: DataFrame, *measures: Column) -> DataFrame:
        path_counts = paths.groupBy("start", "end").agg(
            count("*").alias("n_paths"), *measures
        )
        return path_counts.filter(col("n_paths") > 1)

    device_pairs = find_cycles(find_paths("device_id", "occasion", device_ranks_higher))
    # Devices on the paths between two occasions form a clique, so a star is enough to connect them.
    occasion_paths = find_paths("occasion", "device_id", ~device_ranks_higher)
    hubs = find_cycles(occasion_paths, F.min("device_id").alias("hub"))
    star_edges = occasion_paths.join(hubs, ["start", "end"]).select("device_id", "hub")
    return device_pairs.select("start", "end").union(star_edges)
