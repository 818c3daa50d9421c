"""Learn how producers label readings, as value bands per sensor type and unit.

A model is a small table. Each row holds the ascending ``bounds`` between bands and the ``labels``
of those bands.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    asinh,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    lower,
    sort_array,
    struct,
    trim,
    try_divide,
)

from gaugeline.functions.values import has_finite_value
from gaugeline.model import OK, STATUSES
from gaugeline.operators.slices import before

# Values are pre-aggregated into histogram bins of this relative width.
_BIN_WIDTH = 1e-4

# Scope of a sensor type's fallback bands, used for missing, rare and unseen units.
_ANY_UNIT = "any"


def _normalized_sensor_type() -> Column:
    return lower(trim("sensor_type"))


def _unit_scope() -> Column:
    return concat(lit("unit "), "unit")


def train_status_bands(
    readings: DataFrame,
    cells_per_status: int = 128,
    neighbours: int = 4,
    min_support: int = 100,
) -> DataFrame:
    """Learn the status bands from readings with a finite value and a valid status.

    Values are split into quantile cells that each hold about ``1 / cells_per_status`` of one
    status. This gives the rare ``ALERT`` class its own cells and bounds the model size. Each cell
    is labelled by a vote over itself and its ``neighbours`` on either side, which smooths out label
    noise. Adjacent cells with the same label are merged into a band. A unit needs at least
    ``min_support`` readings to get its own bands.
    """
    keys = ["kind", "scope"]
    value = col("reading_value")
    bins = (
        readings.filter(has_finite_value() & col("status").isin(*STATUSES))
        .withColumn("scope", explode(array(_unit_scope(), lit(_ANY_UNIT))))
        .filter(isnotnull("scope"))
        .groupBy(
            _normalized_sensor_type().alias("kind"),
            "scope",
            floor(asinh(value) / _BIN_WIDTH).alias("bin"),
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            *(count_if(col("status") == status).alias(status) for status in STATUSES),
        )
    )

    group_window = Window.partitionBy(*keys)
    value_window = group_window.orderBy("low")
    cumulative_shares = [
        try_divide(
            F.sum(status).over(before(value_window)), F.sum(status).over(group_window)
        )
        for status in STATUSES
    ]
    cell = floor(
        cells_per_status * sum(coalesce(share, lit(0.0)) for share in cumulative_shares)
    )
    support = sum(F.sum(status).over(group_window) for status in STATUSES)
    cell_size = sum(F.sum(status) for status in STATUSES)
    neighbour_window = value_window.rowsBetween(-neighbours, neighbours)
    votes = [
        struct(
            F.sum(status).over(neighbour_window).alias("share"),
            lit(status).alias("label"),
        )
        for status in STATUSES
    ]
    cells = (
        bins.withColumns({"cell": cell, "support": support})
        .filter((col("scope") == _ANY_UNIT) | (col("support") >= min_support))
        .groupBy(*keys, "cell")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            *((F.sum(status) / cell_size).alias(status) for status in STATUSES),
        )
        .withColumn("label", greatest(*votes)["label"])
    )

    midpoint = lag("high").over(value_window) / 2 + col("low") / 2
    starts_band = ~col("label").eqNullSafe(lag("label").over(value_window))
    bands = sort_array(collect_list(struct("low", "bound", "label")))
    return (
        cells.withColumns({"bound": midpoint, "starts_band": starts_band})
        .filter("starts_band")
        .groupBy(*keys)
        .agg(
            array_compact(bands["bound"]).alias("bounds"),
            bands["label"].alias("labels"),
        )
    )


def predict_status(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_status`` to the readings with a finite value. Unseen types get ``OK``."""

    def lookup_label(prefix: str) -> Column:
        exceeded_bounds = F.filter(
            f"{prefix}_bounds", lambda bound: bound < col("reading_value")
        )
        return get(f"{prefix}_labels", array_size(exceeded_bounds))

    bands = model.select("kind", "scope", "bounds", "labels")
    unit_bands = bands.toDF("kind", "scope", "unit_bounds", "unit_labels")
    type_bands = bands.filter(col("scope") == _ANY_UNIT).drop("scope")
    predicted = coalesce(lookup_label("unit"), lookup_label("type"), lit(OK))
    return (
        readings.filter(has_finite_value())
        .withColumns({"kind": _normalized_sensor_type(), "scope": _unit_scope()})
        .join(unit_bands, ["kind", "scope"], "left")
        .join(type_bands.toDF("kind", "type_bounds", "type_labels"), "kind", "left")
        .select(*readings.columns, predicted.alias("predicted_status"))
    )
