"""Feature drift between recent data and a baseline, used to decide when to retrain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.operators.columns import (
    as_double_array,
    constant_array,
    name_at,
    stack_rows,
)
from linksieve.operators.ranking import with_running_totals
from linksieve.scratch import store

# Round to this many decimals so that floating-point error does not make equal values distinct.
DECIMALS = 9


def feature_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Compute baseline and current row counts, means and the exact ``ks_distance`` per group and feature.

    ``ks_distance`` is the two-sample Kolmogorov-Smirnov statistic: the maximum absolute difference between the two
    empirical CDFs. Null and NaN values are excluded, and the distance is null if the baseline has no values.

    A group's CDF increases only at its own values, so the maximum occurs at or just below one of them. This avoids
    replicating the baseline per group. Only distinct values are shuffled, into equal-sized range partitions.
    """
    group_counts_df = _value_counts(
        current_df.withColumn("_group", F.struct(*by)), features, "_group"
    )
    counts_df = store(
        group_counts_df.unionByName(
            _value_counts(baseline_df, features), allowMissingColumns=True
        ),
        "value-counts",
    )
    is_baseline = F.col("_group").isNull()
    count = F.col("count")
    zero = F.lit(0).cast("bigint")

    baseline_sizes = [0] * len(features)
    baseline_means = [None] * len(features)
    for feature_index, size, total in (
        counts_df.filter(is_baseline).groupBy("feature").sum("count", "total").collect()
    ):
        baseline_sizes[feature_index], baseline_means[feature_index] = (
            size,
            total / size,
        )
    baseline_size = F.get(constant_array(baseline_sizes, "bigint"), "feature")

    # Emit each baseline value twice, sorting before and after equal group values, to get both <= and < running counts.
    tie_markers = stack_rows([[F.lit(-1), count, zero], [F.lit(1), zero, count]]).alias(
        "side", "up_to", "below"
    )
    markers_df = counts_df.filter(is_baseline).select("feature", "value", tie_markers)
    combined_df = (
        counts_df.filter(~is_baseline)
        .withColumn("side", F.lit(0))
        .unionByName(markers_df, allowMissingColumns=True)
    )
    ranked_df = with_running_totals(
        combined_df, ["feature"], ["value", "side", "_group"], ["up_to", "below"]
    ).filter("side = 0")
    ranked_df = store(
        ranked_df.select(*counts_df.columns, "up_to_so_far", "below_so_far"),
        "value-counts",
    )
    cumulative_df = with_running_totals(
        ranked_df, ["_group", "feature"], ["value"], ["count"]
    )

    def cdf_difference(group_count: Column, baseline_count_col: str) -> Column:
        return F.abs(
            group_count / F.col("count_in_all")
            - F.try_divide(baseline_count_col, baseline_size)
        )

    running_count = F.col("count_so_far")
    ks_distance = F.max(
        F.greatest(
            cdf_difference(running_count, "up_to_so_far"),
            cdf_difference(running_count - count, "below_so_far"),
        )
    )
    stats_df = cumulative_df.groupBy("_group", "feature").agg(
        F.sum(count).alias("rows"),
        (F.sum("total") / F.sum(count)).alias("mean"),
        ks_distance.alias("ks_distance"),
    )
    return stats_df.select(
        "_group.*",
        name_at(features, F.col("feature")).alias("feature"),
        baseline_size.alias("baseline_rows"),
        "rows",
        F.get(constant_array(baseline_means, "double"), "feature").alias(
            "baseline_mean"
        ),
        "mean",
        "ks_distance",
    )


def _value_counts(df: DataFrame, features: Sequence[str], *keys: str) -> DataFrame:
    """Compute the ``count`` and unrounded ``total`` per rounded ``value``, deduplicating first as rounding is slow."""
    values_df = df.select(
        *keys, F.posexplode(as_double_array(features)).alias("feature", "exact")
    )
    distinct_df = (
        values_df.groupBy(*keys, "feature", "exact")
        .count()
        .filter("exact IS NOT NULL AND NOT isnan(exact)")
    )
    grouped = distinct_df.groupBy(
        *keys, "feature", F.round("exact", DECIMALS).alias("value")
    )
    return grouped.agg(
        F.sum("count").alias("count"),
        F.sum(F.col("exact") * F.col("count")).alias("total"),
    )
