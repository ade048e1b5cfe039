"""Test the model queries on the supplied tables with default settings. The queries share one split and one model fit."""

from collections import defaultdict
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from linksieve.models.correlations import pairwise_correlations
from linksieve.models.evaluation import apply_thresholds
from linksieve.operators.datasets import FEATURE_SETS
from linksieve.plans.models import holdout_from_feeds
from linksieve.queries import training
from tests.helpers import assert_rows, run_query

MIN_AUC = 0.8


@pytest.mark.also_on("empty")
def test_feature_correlations(spark, dataset):
    columns = defaultdict(list)
    names = sorted(["label", *FEATURE_SETS["all"]])
    for row in dataset.cleaned:
        row = (
            row
            | dataset.status(row["url"])
            | dataset.rules.v2(row["url"])
            | dataset.network(row["url"])
        )
        for name in names if row["is_active"] and row["label"] in (0, 1) else ():
            columns[name].append(float(row[name]))
    non_constant = {
        name: np.array(values)
        for name, values in columns.items()
        if len(set(values)) > 1
    }
    expected = [
        {"feature_a": feature_a, "feature_b": feature_b, "urls": len(columns["label"])}
        | (
            {
                "correlation": np.corrcoef(
                    non_constant[feature_a], non_constant[feature_b]
                )[0, 1]
            }
            if non_constant.keys() >= {feature_a, feature_b}
            else {}
        )
        for feature_a, feature_b in combinations(names, 2)
    ]
    assert len(expected) == 7750
    assert_rows(
        run_query(training.feature_correlations, spark, dataset.folder), expected
    )


def test_correlations_are_numerically_stable_with_large_mean(spark):
    df = spark.range(1000).selectExpr("1e12 + id % 7 AS a", "-(id % 7) AS b")
    assert pairwise_correlations(df, ["b", "a"]).first() == (
        "a",
        "b",
        1000,
        pytest.approx(-1, abs=1e-9),
    )
