"""Pearson correlations between all columns of a feature table, to detect redundant features and label leakage."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.models.matrices import to_matrix
from linksieve.operators.columns import as_double_array, quoted


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``urls`` (the row count) and ``correlation`` for each pair of columns.

    ``feature_a`` is the name that sorts first. The columns must have no missing values, and a column with fewer than
    two distinct values has null correlations. ``df`` is scanned twice: once for the means, and once for a matrix of
    centred cross-products per task, which is numerically stable when a mean is much larger than the standard deviation.
    """
    names = sorted(columns)
    means = F.expr(
        f"array({', '.join(f'avg(double({quoted(name)}))' for name in names)})"
    )
    has_variance = F.expr(
        f"array({', '.join(f'min({quoted(name)}) < max({quoted(name)})' for name in names)})"
    )
    count, means, has_variance = df.agg(F.count("*"), means, has_variance).first()
    mean_vector = np.array(means, float)

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(names), len(names)))
        for batch in batches:
            centred = to_matrix(batch["values"], len(names)) - mean_vector
            products += centred.T @ centred
        yield pa.record_batch(
            {"cell": np.arange(products.size), "product": products.ravel()}
        )

    partial_sums = df.select(as_double_array(names).alias("values")).mapInArrow(
        sum_cross_products, "cell bigint, product double"
    )
    cells, sums = partial_sums.groupBy("cell").sum("product").toArrow().columns
    products = np.zeros((len(names), len(names)))
    products.flat[cells.to_numpy()] = sums.to_numpy()

    idx_a, idx_b = np.triu_indices(len(names), 1)
    is_constant = ~np.array(has_variance, bool)
    norms = np.sqrt(np.where(products.diagonal() > 0, products.diagonal(), 1))
    correlations = np.clip(products[idx_a, idx_b] / norms[idx_a] / norms[idx_b], -1, 1)
    pairs = {
        "feature_a": pa.array(names).take(idx_a),
        "feature_b": pa.array(names).take(idx_b),
        "urls": np.full(len(idx_a), count),
        "correlation": pa.array(
            correlations, mask=is_constant[idx_a] | is_constant[idx_b]
        ),
    }
    return df.sparkSession.createDataFrame(pa.table(pairs))
