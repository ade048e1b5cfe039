"""Sketch-based estimates for sizing a collection run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.functions import text
from linksieve.operators.cleaning import KEY_COLUMN, filter_valid_reports
from linksieve.operators.domains import SuffixList, with_probe_keys
from linksieve.operators.lexical import with_domain_parts

# 2**14 HyperLogLog registers have a standard error of 0.8 percent.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 10_000
_LATENCY_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
_SKETCH_MERGE_GROUPS = 64


def estimate_suffix_cardinality(reports: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Count valid feed rows and estimate distinct URLs and domains per public suffix."""

    def approx_distinct(column):
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _HLL_PRECISION))

    return (
        with_domain_parts(filter_valid_reports(reports), suffixes)
        .groupBy(text.null_to_empty(F.lower("_suffix")).alias("suffix"))
        .agg(
            F.count("*").alias("feed_rows"),
            approx_distinct(KEY_COLUMN).alias("approx_urls"),
            approx_distinct(F.lower("_registered_domain")).alias("approx_domains"),
        )
    )


def estimate_latency_quantiles(responses: DataFrame) -> DataFrame:
    """Compute the count, approximate latency quantiles and maximum latency of completed fetches per HTTP status."""
    elapsed = F.col("elapsed_s")
    fetches_df = (
        responses.filter(F.col("error_kind").isNull() & text.is_finite(elapsed))
        .select(
            "fetch_id", F.coalesce("status", F.lit(0)).alias("http_status"), elapsed
        )
        .distinct()
    )
    quantiles = F.percentile_approx(
        elapsed, list(_LATENCY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return fetches_df.groupBy("http_status").agg(
        F.count("*").alias("fetches"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(_LATENCY_QUANTILES)
        ),
        F.max(elapsed).alias("max_s"),
    )


def find_heavy_hitter_domains(
    rows: DataFrame, suffixes: SuffixList, threshold_divisor: int = 1000
) -> DataFrame:
    """Find, in one pass, the domains that account for at least ``1 / threshold_divisor`` of the rows with a domain.

    A frequent-items sketch avoids shuffling every domain. It is sized so that counts are never
    underestimated and are overestimated by less than half the threshold. Sketches are merged in two
    stages, so the final task receives a fixed number of them.
    """
    top_k = 2 * threshold_divisor
    max_items_tracked = 8 * threshold_divisor
    # A task with no sketch to merge fails, so add a placeholder row and merge all sketches in one partition.
    placeholder_df = rows.sparkSession.range(1, numPartitions=1).selectExpr(
        "string(NULL) AS domain_key"
    )
    sketches_df = (
        placeholder_df.union(with_probe_keys(rows, suffixes).select("domain_key"))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_GROUPS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(domain_key, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("domain_key").alias("rows"),
        )
    )
    merged_df = sketches_df.repartition(1).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged_df.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k + 1})")),
            "total_rows",
        )
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") * threshold_divisor >= F.col("total_rows"))
        )
        .selectExpr("item AS domain_key", "count AS approx_rows", "total_rows")
    )
