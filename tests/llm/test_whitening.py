import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linksieve.errors import InputError
from linksieve.llm import queries
from linksieve.llm.vector_shards import quantise
from linksieve.llm.whitening import Whitening, identity_error, polarised_covariance
from tests.llm.brute_force import exact_covariance
from tests.llm.support import data_folder, read_fixture_rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def make_correlated_vectors(count, dimension, scale, offset=0):
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(count, dimension)) @ rng.normal(size=(dimension,) * 2) * scale
    ).astype(np.int64) + offset


def whitened_matrix(df):
    return np.array([row.whitened for row in df.orderBy("vec_id").collect()])


@pytest.mark.parametrize(
    "scale, offset, partitions", [(3, 0, 1), (100, -(10**17), 7), (10**12, 5, 3)]
)
def test_covariance_is_exact_at_any_offset_and_scale(spark, scale, offset, partitions):
    vectors = make_correlated_vectors(503, 6, scale, offset).tolist()
    df = table(
        spark, [(vector,) for vector in vectors], "embedding array<bigint>", partitions
    )
    assert (
        polarised_covariance(df, 503, list(map(sum, zip(*vectors))))
        == exact_covariance(vectors)
    ).all()


def test_supports_full_int64_range(spark):
    vectors = [
        [2**63 - 1, 2**63 - 1],
        [2**63 - 1, -(2**63)],
        [-(2**63), 5],
        [2**62, 2**63 - 1],
    ] * 20
    df = table(spark, list(enumerate(vectors)), VECTORS_SCHEMA, partitions=2)
    model = Whitening.fit(df)
    assert (
        polarised_covariance(df.select("embedding"), model.count, model.sums)
        == exact_covariance(vectors)
    ).all()
    assert len(model.variances) == 2 and identity_error(model.transform(df)) < 1e-12


def test_whitened_rows_match_scaled_principal_components(spark, tmp_path):
    vectors = make_correlated_vectors(6000, 48, 100, 10**6)
    vectors[::3] = vectors[0]
    df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA, partitions=2)
    Whitening.fit(df, components=5).save(spark, str(tmp_path / "fit"))
    model = Whitening.load(spark, str(tmp_path / "fit"))
    left, singular, right = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    signs = np.sign(right[np.arange(5), np.abs(right[:5]).argmax(axis=1)])
    assert model.explained == pytest.approx(
        singular[:5] ** 2 / np.sum(singular**2), rel=1e-9
    )
    assert np.allclose(
        whitened_matrix(model.transform(df)),
        left[:, :5] * signs * math.sqrt(6000),
        atol=1e-8,
    )
    assert identity_error(model.transform(df)) < 1e-12

    subset_df = model.transform(df.filter("vec_id % 3 = 1"))
    expected = np.abs(np.cov(whitened_matrix(subset_df).T, bias=True) - np.eye(5)).max()
    assert identity_error(subset_df) == pytest.approx(expected) and expected > 0.1


def test_handles_invalid_vectors_and_column_name_collisions(spark):
    valid = [[0.0, 0.0, 7.0], [2.0, 0.0, 7.0], [0.0, 2.0, 7.0], [2.0, 2.0, 7.0]] * 2
    invalid = [
        None,
        [],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
        [5.0, 5.0],
    ]
    df = table(
        spark,
        list(enumerate(valid + invalid)),
        "vec_id bigint, embedding array<double>",
    )
    with pytest.raises(InputError, match="whole numbers"):
        Whitening.fit(df)
    df = df.withColumns(
        {
            "embedding": quantise("embedding", 1),
            "Whitened": F.lit(1),
            "pos": F.lit("mine"),
        }
    )
    model = Whitening.fit(df)
    # The first two dimensions have equal variance, and the third has zero variance.
    assert (
        model.count,
        model.sums,
        model.variances.tolist(),
        model.total_variance,
    ) == (8, [8, 8, 56], [1, 1], 2)
    result_df = model.transform(df).orderBy("vec_id")
    assert (
        result_df.columns == ["vec_id", "embedding", "pos", "whitened"]
        and identity_error(result_df) < 1e-12
    )
    assert [row.whitened and len(row.whitened) for row in result_df.collect()] == [
        2
    ] * 8 + [None] * 6


def test_too_few_distinct_vectors_yield_no_components(spark):
    df = table(spark, [(1, [3, 4]), (None, [3, 4])], VECTORS_SCHEMA)
    empty_model = Whitening.fit(table(spark, [], VECTORS_SCHEMA))
    constant_model = Whitening.fit(df)
    assert (
        empty_model.count,
        constant_model.count,
        len(empty_model.explained),
        len(constant_model.explained),
    ) == (0, 2, 0, 0)
    assert [
        row.whitened
        for model in (empty_model, constant_model)
        for row in model.transform(df).collect()
    ] == [None, None, [], []]
    assert identity_error(constant_model.transform(df)) == 0


def test_whitened_embeddings_query_has_identity_covariance(spark):
    whitened = whitened_matrix(queries.whitened_embeddings(spark, data_folder()))
    assert whitened.shape == (len(read_fixture_rows("embeddings", "vec_id")), 64)
    assert np.allclose(whitened.T @ whitened / len(whitened), np.eye(64), atol=1e-10)
