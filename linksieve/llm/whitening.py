"""PCA whitening of embeddings, with the covariance computed using the polarisation identity.

Only sums of squares are aggregated: for each centred dimension, and for the sum of each pair of dimensions. The
identity ``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2`` then gives every covariance. In floating point this would
suffer catastrophic cancellation, so vectors must be integers and all arithmetic is exact until the final division. The
covariance is therefore bit-for-bit reproducible, regardless of partitioning and task retries.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.errors import InputError
from linksieve.llm.arrays import lengths_to_offsets, to_struct_array
from linksieve.llm.batches import append_computed_columns, limit_arrow_batch_size
from linksieve.llm.vector_shards import as_matrix, is_finite, require_integer_embeddings

# Bounds the driver-side covariance and the broadcast components, which each have up to MAX_DIMENSION**2 entries.
MAX_DIMENSION = 4096
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
# A sum of squares can overflow any decimal type, so Spark sums its quotient and remainder by this base separately.
_CARRY_BASE = 10**24
_VALUES_PER_BLOCK = 2**17
# Variances below this fraction of the largest variance are treated as rounding noise.
_MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` vectors with exact per-dimension ``sums``.

    Each row of ``components`` is a unit eigenvector of the covariance, ordered by descending eigenvalue and signed so
    that its largest-magnitude entry is positive. ``variances`` are those eigenvalues, and ``total_variance`` is the
    trace of the covariance.
    """

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, embeddings: DataFrame, components: int | None = None) -> Whitening:
        """Fit on every ``embedding``, a list of whole numbers such as ``quantised`` makes; other columns are ignored.

        Vectors that are null, empty, have a null component or lack the commonest length (the greater, in a tie) take
        no part, and repeated rows count each time. Directions without variance cannot be whitened and are left out, so
        fewer than two distinct vectors give no component. Equal eigenvalues get any orthogonal directions.
        Components may be any 64-bit numbers, however far apart.
        """
        require_integer_embeddings(embeddings)
        length_counts = (
            embeddings.filter(is_finite("embedding"))
            .groupBy(F.size("embedding").alias("dimension"))
            .count()
        )
        count, dimension = length_counts.agg(
            F.max(F.struct("count", "dimension"))
        ).first()[0] or (0, 0)
        if not count:
            return cls(0, [], np.empty((0, 0)), np.empty(0), 0.0)
        if dimension > MAX_DIMENSION:
            raise InputError(
                f"Vectors of {dimension} dimensions are too long to whiten; the most is {MAX_DIMENSION}"
            )

        vectors = embeddings.filter(_is_valid_embedding(dimension)).select("embedding")
        sums_df = (
            vectors.select(F.posexplode("embedding"))
            .groupBy("pos")
            .agg(F.sum(F.col("col").cast(_EXACT_DECIMAL_TYPE)))
        )
        sums = [int(total) for _, total in sorted(sums_df.collect())]
        covariance = polarised_covariance(vectors, count, sums)

        variances, eigenvectors = np.linalg.eigh(covariance)
        top_indices = np.flatnonzero(variances > _MIN_VARIANCE * variances[-1])[::-1][
            :components
        ]
        eigenvectors = eigenvectors.T[top_indices]
        signs = np.sign(
            np.take_along_axis(
                eigenvectors, np.abs(eigenvectors).argmax(axis=1, keepdims=True), axis=1
            )
        )
        return cls(
            count,
            sums,
            eigenvectors * signs,
            variances[top_indices],
            float(covariance.trace()),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Whitening:
        """Load a model written by :meth:`save`."""
        params = json.loads(spark.read.text(location).first().value)
        components = np.reshape(
            params["components"], (len(params["variances"]), len(params["sums"]))
        )
        return cls(
            **params
            | {"components": components, "variances": np.array(params["variances"])}
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as a single line of JSON."""
        text = json.dumps(vars(self), default=np.ndarray.tolist)
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(
            location
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Add ``whitened``: the centred vector's projection on each component, divided by its standard deviation.

        The value is null for vectors that would have been excluded from the fit. No rows are dropped and no shuffle
        occurs. An existing ``whitened`` column is replaced.
        """
        require_integer_embeddings(embeddings)
        integer_mean, remainders = _integer_mean_and_remainder(self.count, self.sums)
        fractional_mean = (remainders / max(self.count, 1)).astype(float)
        projection = embeddings.sparkSession.sparkContext.broadcast(
            self.components.T / np.sqrt(self.variances)
        )

        def whiten(vectors: pa.Array) -> pa.StructArray:
            non_null = vectors.drop_null()
            is_null = vectors.is_null()
            values = (
                (
                    _centre_vectors(non_null, integer_mean).astype(float)
                    - fractional_mean
                )
                @ projection.value
                if len(non_null)
                else np.empty(0)
            )
            offsets = pa.array(
                lengths_to_offsets(np.where(is_null, 0, projection.value.shape[1])),
                pa.int32(),
            )
            return to_struct_array(
                whitened=pa.ListArray.from_arrays(offsets, values.ravel(), mask=is_null)
            )

        valid_embedding = F.when(
            _is_valid_embedding(len(self.sums)), F.col("embedding")
        )
        return append_computed_columns(
            embeddings, whiten, [valid_embedding], "whitened array<double>"
        )


def polarised_covariance(vectors: DataFrame, count: int, sums: list[int]) -> np.ndarray:
    """Compute the population covariance of a column of ``count`` equal-length vectors with per-dimension ``sums``.

    Tasks centre on the integer part of the mean, which keeps values small at any row count. The contribution of the
    fractional part to each sum of squares is subtracted afterwards. Each task emits one row per pair of dimensions.
    """
    integer_mean, remainders = _integer_mean_and_remainder(count, sums)

    def sum_squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            squares = _pairwise_squared_sums(_centre_vectors(batch[0], integer_mean))
            totals = squares if totals is None else totals + squares
        if totals is not None:
            high = _to_decimal_array(totals // _CARRY_BASE)
            low = _to_decimal_array(totals % _CARRY_BASE)
            yield pa.record_batch(
                {"pair": np.arange(len(totals)), "high": high, "low": low}
            )

    limit_arrow_batch_size(vectors.sparkSession)
    partial_sums = vectors.mapInArrow(
        sum_squares,
        f"pair bigint, high {_EXACT_DECIMAL_TYPE}, low {_EXACT_DECIMAL_TYPE}",
    )
    squares = (
        partial_sums.groupBy("pair")
        .sum("high", "low")
        .toArrow()
        .sort_by("pair")
        .drop_columns("pair")
    )

    # All three variances in the identity are scaled by count**2 so that they are integers.
    offsets = lengths_to_offsets(np.arange(len(sums), 0, -1))
    scaled_vars = (
        count * _combine_high_low_parts(squares.take(offsets[:-1])) - remainders**2
    )
    covariance = np.diag((scaled_vars / count**2).astype(float))
    for i in range(len(sums) - 1):
        cols = slice(i + 1, None)
        pair_squares = _combine_high_low_parts(squares[offsets[i] + 1 : offsets[i + 1]])
        scaled_pair_vars = (
            count * pair_squares - (remainders[i] + remainders[cols]) ** 2
        )
        covariance[i, cols] = covariance[cols, i] = (
            scaled_pair_vars - scaled_vars[i] - scaled_vars[cols]
        ) / (2 * count**2)
    return covariance


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity, or 0 if empty.

    On the training rows this is only rounding noise. On other rows it measures drift from the training data.
    """

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prepend a column of ones so that the Gram matrix also contains the count and the sums.
        augmented = (
            np.insert(as_matrix(batch[0], np.float64), 0, 1, axis=1)
            for batch in batches
        )
        totals = np.ravel(sum((matrix.T @ matrix for matrix in augmented), 0.0))
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})

    vectors = whitened.select("whitened").filter(F.size("whitened") > 0)
    cells = (
        vectors.mapInArrow(sum_moments, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    totals = cells.toArrow().sort_by("cell")[1].to_numpy()
    if len(totals) < 2:
        return 0.0
    moments = totals.reshape(round(len(totals) ** 0.5), -1) / totals[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _is_valid_embedding(dimension: int) -> Column:
    return is_finite("embedding") & (F.size("embedding") == dimension)


def _integer_mean_and_remainder(
    count: int, sums: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the floor of each dimension's mean and the remainder of that division."""
    return np.array([total // count for total in sums], np.int64), np.array(
        [total % count for total in sums], object
    )


def _centre_vectors(vectors: pa.Array, centre: np.ndarray) -> np.ndarray:
    """Subtract ``centre`` from each vector, using arbitrary-precision integers if int64 could overflow."""
    matrix = as_matrix(vectors, np.int64)
    span = int(max(matrix.max(), centre.max())) - int(min(matrix.min(), centre.min()))
    return (
        matrix - centre
        if span < 2**63
        else matrix.astype(object) - centre.astype(object)
    )


def _to_decimal_array(integers: np.ndarray) -> pa.Array:
    return pa.array(map(Decimal, integers), pa.decimal128(38, 0), size=len(integers))


def _combine_high_low_parts(parts: pa.Table) -> np.ndarray:
    highs, lows = (column.to_pylist() for column in parts.columns)
    return np.array(
        [int(high) * _CARRY_BASE + int(low) for high, low in zip(highs, lows)], object
    )


def _pairwise_squared_sums(centred: np.ndarray) -> np.ndarray:
    """For each dimension ``i``, return ``sum(x_i**2)``, then ``sum((x_i + x_j)**2)`` for ``j > i``, as Python ints."""
    if len(centred) * (2 * int(np.abs(centred).max())) ** 2 >= 2**63:
        centred = centred.astype(object)
    dimension, totals = centred.shape[1], 0
    for start in range(
        0, len(centred), rows_per_block := _VALUES_PER_BLOCK // dimension
    ):
        block = np.ascontiguousarray(centred[start : start + rows_per_block].T)
        squares = []
        for i in range(dimension):
            terms = block[i:] + block[i]
            terms[0] = block[i]
            squares.append(np.einsum("ij,ij->i", terms, terms))
        totals += np.concatenate(squares)
    return totals.astype(object)
