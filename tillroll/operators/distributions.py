"""Histograms and kernel density estimates of customer measures, for plotting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quantiles import OrderStatistics
from tillroll.operators.rfm import MEASURES
from tillroll.session import materialize

DENSITY_POINTS = 200
MIN_DENSITY = 1e-100
# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
KERNEL_RADIUS = 39

_BIN_LAYOUT_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "low": pa.float64(),
        "span": pa.float64(),
        "bins": pa.int32(),
    }
)


def estimate_bin_count(num_rows: int, value_range: float, iqr: float) -> int:
    """Return the Freedman-Diaconis bin count, clamped between Sturges' rule and twice the square-root rule."""
    if value_range == 0:
        return 1
    estimate = 2 * math.sqrt(num_rows)
    if iqr > 0:
        estimate = min(estimate, value_range * num_rows ** (1 / 3) / (2 * iqr))
    return math.ceil(max(estimate, math.log2(num_rows) + 1))


def compute_histogram(
    customers: DataFrame, measures: Sequence[str] = MEASURES, bins: int | None = None
) -> DataFrame:
    """Count customers per equal-width bin of each measure, including empty bins. ``bins`` is estimated by default.

    Bins include their lower edge, and the last also includes the maximum. A constant measure gets a range of width 1.
    ``customers`` is scanned several times and should be materialized.
    """
    if bins is not None and bins < 1:
        raise ValueError("A histogram needs at least one bin")
    layout = _compute_bin_layout(customers, measures, bins)

    def build_edge_sql(bin_index: str) -> str:
        return f"(low + ({bin_index}) * span / bins)"

    # Floating-point rounding can leave the bin index off by one, so correct it against the reported edges.
    bin_index_sql = f"guess - int(value < {build_edge_sql('guess')}) + int(value >= {build_edge_sql('guess + 1')})"
    binned = (
        _unpivot_measures(customers, measures)
        .join(F.broadcast(layout), "feature")
        .withColumn("guess", F.expr("int(floor((value - low) / span * bins))"))
        .selectExpr(
            "feature", f"least({bin_index_sql}, bins - 1) AS bin", "1 AS customers"
        )
    )
    zero_counts = layout.selectExpr(
        "feature", "explode(sequence(0, bins - 1)) AS bin", "0 AS customers"
    )
    counts = (
        binned.unionByName(zero_counts)
        .groupBy("feature", "bin")
        .agg(F.sum("customers").alias("customers"))
    )
    return counts.join(F.broadcast(layout), "feature").selectExpr(
        "feature",
        "bin",
        f"{build_edge_sql('bin')} AS lower_edge",
        f"{build_edge_sql('bin + 1')} AS upper_edge",
        "customers",
    )


def density(
    customers: DataFrame,
    measures: Sequence[str] = MEASURES,
    num_points: int = DENSITY_POINTS,
) -> DataFrame:
    """Compute each measure's exact Gaussian KDE at ``num_points`` evenly spaced points, using Scott's bandwidth.

    Each distinct value is weighted by its count and evaluated only at grid points within the kernel radius. With
    map-side aggregation, each task shuffles at most one row per point. Constant measures are omitted.
    """
    counts = materialize(
        _unpivot_measures(customers, measures)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("copies"))
    )
    means = counts.groupBy("feature").agg(
        F.expr("sum(value * copies) / sum(copies) AS mean")
    )
    kde_params = materialize(
        counts.join(F.broadcast(means), "feature")
        .groupBy("feature")
        .agg(
            F.expr("sum(copies) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) - min(value) AS span"),
            F.expr("sum(copies * pow(value - mean, 2)) AS squares"),
        )
        .filter("span > 0")
        .withColumn("bandwidth", F.expr("sqrt(squares / (n - 1)) * pow(n, -0.2D)"))
    )

    max_index = num_points - 1
    x_sql = f"(low + point * span / {max_index})"
    first_point_sql = f"int(floor(greatest((value - {KERNEL_RADIUS} * bandwidth - low) / span, 0) * {max_index}))"
    last_point_sql = f"int(ceil(least((value + {KERNEL_RADIUS} * bandwidth - low) / span, 1) * {max_index}))"
    contributions = (
        counts.join(F.broadcast(kde_params), "feature")
        .withColumn(
            "point", F.expr(f"explode(sequence({first_point_sql}, {last_point_sql}))")
        )
        .selectExpr(
            "feature",
            "point",
            f"copies * exp(-0.5D * pow(({x_sql} - value) / bandwidth, 2)) AS mass",
        )
    )
    grid = kde_params.selectExpr(
        "feature", f"explode(sequence(0, {max_index})) AS point", "0D AS mass"
    )
    kernel_sums = (
        contributions.unionByName(grid)
        .groupBy("feature", "point")
        .agg(F.sum("mass").alias("mass"))
    )
    density_col = F.expr("mass / (n * bandwidth * sqrt(2 * pi()))")
    return kernel_sums.join(F.broadcast(kde_params), "feature").select(
        "feature",
        "point",
        F.expr(x_sql).alias("x"),
        F.when(density_col >= MIN_DENSITY, density_col).otherwise(0.0).alias("density"),
    )


def _compute_bin_layout(
    customers: DataFrame, measures: Sequence[str], fixed_bins: int | None
) -> DataFrame:
    """Return the lower bound, range width and bin count for each measure with non-null values."""
    stats = OrderStatistics(customers, measures)
    quartiles = stats.interpolated_quantiles([Fraction(i, 4) for i in (0, 1, 3, 4)])
    layouts = []
    for measure, num_rows, measure_quartiles in zip(
        measures, stats.sizes, quartiles, strict=True
    ):
        if num_rows:
            low, lower_quartile, upper_quartile, high = measure_quartiles
            bins = fixed_bins or estimate_bin_count(
                num_rows, high - low, upper_quartile - lower_quartile
            )
            start, value_range = (low, high - low) if high > low else (low - 0.5, 1.0)
            layouts.append(
                {"feature": measure, "low": start, "span": value_range, "bins": bins}
            )
    return customers.sparkSession.createDataFrame(
        pa.Table.from_pylist(layouts, _BIN_LAYOUT_SCHEMA)
    )


def _unpivot_measures(customers: DataFrame, measures: Sequence[str]) -> DataFrame:
    measures_df = customers.select(
        *[F.col(measure).cast("double") for measure in measures]
    )
    return measures_df.unpivot([], list(measures), "feature", "value").filter(
        "value IS NOT NULL"
    )
