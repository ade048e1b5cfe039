"""Feature drift matches a reference implementation of the Kolmogorov-Smirnov statistic."""

import math

import numpy as np
import pytest

from linksieve.cli import main
from linksieve.operators.drift import feature_drift
from linksieve.operators.lexical import LEXICAL_FEATURES
from linksieve.queries import reports
from linksieve.session import overridden
from tests.brute_force.dataset import grouped
from tests.helpers import assert_rows, run_query


def expected_drift_stats(baseline, values):
    """Return the sizes and means of two samples and their KS distance, ignoring nulls and NaNs."""
    samples = [
        np.array([value for value in sample if value is not None and value == value])
        for sample in (baseline, values)
    ]
    if not len(samples[0]):
        return 0, len(samples[1]), None, samples[1].mean(), None
    rounded = [np.sort(sample.round(9)) for sample in samples]
    baseline_cdf, sample_cdf = (
        np.searchsorted(sample, np.concatenate(rounded), side="right") / len(sample)
        for sample in rounded
    )
    return (
        *map(len, samples),
        *map(np.mean, samples),
        np.abs(baseline_cdf - sample_cdf).max(),
    )


@pytest.mark.also_on("empty")
def test_feature_drift_query(spark, dataset):
    stat_names = (
        "baseline_urls",
        "file_urls",
        "baseline_mean",
        "file_mean",
        "ks_distance",
    )
    baseline = [dataset.rules.v2(row["url"]) for row in dataset.cleaned]
    expected = []
    for file_path, rows in grouped(
        dataset.listed, lambda row: row["file_path"]
    ).items():
        samples = baseline, [dataset.rules.v2(row["url"]) for row in rows]
        for feature in LEXICAL_FEATURES:
            stats = expected_drift_stats(
                *([row[feature] for row in sample] for sample in samples)
            )
            expected.append(
                {"file_path": file_path, "feature": feature}
                | dict(zip(stat_names, stats))
            )
    assert_rows(run_query(reports.feature_drift, spark, dataset.folder), expected)


def test_groups_and_values_spanning_many_range_partitions(spark):
    rng = np.random.default_rng(0)
    schema = "name string, smooth double, coarse double, unknown double"
    shifts = {
        "baseline": 0,
        "large": 0.3,
        None: -9,
        **{f"small {i}": 0 for i in range(40)},
    }
    samples = {
        name: [
            (
                name,
                rng.normal(shift),
                [0.1 + 0.2, 0.3, 1.0, None, math.nan][i % 5],
                1.0 if shift else None,
            )
            for i in range(3 if name and "small" in name else 900)
        ]
        for name, shift in shifts.items()
    }
    baseline = samples.pop("baseline")
    features = ("smooth", "coarse", "unknown")
    samples_df = spark.createDataFrame(
        [row for rows in samples.values() for row in rows], schema
    )
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        drift_df = feature_drift(
            spark.createDataFrame(baseline, schema), samples_df, ["name"], features
        )
    expected = [
        dict(
            zip(
                drift_df.columns,
                (name, feature, *expected_drift_stats(baseline_values, group_values)),
            )
        )
        for name, rows in samples.items()
        for feature, baseline_values, group_values in zip(
            features, list(zip(*baseline))[1:], list(zip(*rows))[1:]
        )
        if any(group_values)
    ]
    assert_rows(drift_df, expected)


def test_drift_cli(spark, built, tmp_path):
    for name, urls in {
        "old": "a.test\nbb.test",
        "same": "bb.test\na.test",
        "new": "cccc.test",
    }.items():
        (tmp_path / f"{name}.csv").write_text(f"url\n{urls}\n")
    list_paths = [str(tmp_path / f"{name}.csv") for name in ("old", "same", "new")]
    assert (
        main(
            [
                "drift",
                *list_paths,
                "--data",
                built.folder,
                "--output",
                str(tmp_path),
                "--format",
                "parquet",
            ]
        )
        == 0
    )
    drift_df = spark.read.parquet(str(tmp_path / "feature_drift.parquet")).filter(
        "feature = 'url_length'"
    )
    assert dict(drift_df.select("list", "ks_distance").collect()) == {
        list_paths[1]: 0,
        list_paths[2]: 1,
    }
