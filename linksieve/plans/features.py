"""Jobs that append features to URL lists."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.errors import InputError, ListNotFoundError
from linksieve.operators import network, one_hot
from linksieve.operators.drift import feature_drift
from linksieve.operators.legacy_lexical import v1_features
from linksieve.operators.legacy_network import full_features
from linksieve.operators.lexical import LEXICAL_FEATURES, lexical_features
from linksieve.operators.status import coerce_status
from linksieve.plans.inputs import DataFolder
from linksieve.scratch import store
from linksieve.session import run_concurrently, compute_task_count
from linksieve.sources import files
from linksieve.sources.lists import ListFiles, find_latest_files
from linksieve.sources.outputs import OutputFolder, StoredTable
from linksieve.sources.tables import scan_mixed_inputs, scan_url_table

log = logging.getLogger(__name__)

LEXICAL_PROFILES = {"v2": lexical_features, "v1": v1_features}
_ONE_HOT_CELLS_PER_TASK = range(10**6, 10**9)


@dataclass(frozen=True)
class EncodedTable(StoredTable):
    """An output table with one-hot encoded suffixes. ``indexed`` holds the same rows with ``tld_index`` instead."""

    indexed: DataFrame = field(repr=False)


def run_lexical(
    items: Sequence[str],
    data: DataFolder,
    output: OutputFolder,
    profile: str = "v2",
    url_only: bool = False,
) -> dict[str, StoredTable]:
    """Write lexical features for each item (a table location or a URL) and return the tables keyed by input name.

    With ``url_only``, all input columns except the URL are dropped.
    """
    inputs = scan_mixed_inputs(data.spark, items)
    if not inputs:
        raise InputError(f"None of the inputs is usable: {', '.join(items)}")
    tables = {}
    for name, df in inputs.items():
        features = LEXICAL_PROFILES[profile](
            df.select("url") if url_only else df, data.suffixes, data.watchlists
        )
        tables[name] = output.write_stage(features, "lexical_features", name)
    return tables


def run_lexical_on_latest(
    lists: ListFiles, data: DataFolder, output: OutputFolder, profile: str = "v1"
) -> StoredTable:
    """Write lexical features for the most recently modified CSV list."""
    (latest_path,) = find_latest_files(lists, ["*.csv"])
    if latest_path is None:
        raise ListNotFoundError("There is no CSV file among the lists")
    log.info("The newest list is %s", latest_path)
    features = LEXICAL_PROFILES[profile](
        lists.read(latest_path), data.suffixes, data.watchlists
    )
    return output.write_stage(features, "lexical_features")


def run_network(
    location: str,
    data: DataFolder,
    output: OutputFolder,
    profile: str = "current",
    status_column: str = "http_status",
) -> StoredTable:
    """Append the 54 network features to a URL list and write it to ``network_features_<input name>``.

    The legacy profile uses fetches only for rows where ``status_column`` is 200.
    """
    profile_config = network.PROFILES[profile]
    fetch_condition = None
    df = scan_url_table(
        data.spark,
        location,
        ("url", status_column) if profile_config.only_listed_200 else ("url",),
    )
    if profile_config.only_listed_200:
        df = df.withColumn("http_status", coerce_status(df[status_column]))
        fetch_condition = F.col("http_status") == 200
    features = network.network_features(
        df, data.observations, data.suffixes, profile_config, fetch_condition
    )
    return output.write(features, _network_output_name(location))


def run_network_on_latest(
    lists: ListFiles,
    patterns: Mapping[str, str],
    data: DataFolder,
    output: OutputFolder,
) -> dict[str, StoredTable]:
    """For each dataset, write network features for the latest list that matches its filename pattern.

    The logs are aggregated once for all datasets. Datasets with no matching list are skipped with a warning.
    """
    path_by_dataset = {}
    for (dataset, pattern), latest_path in zip(
        patterns.items(), find_latest_files(lists, list(patterns.values()))
    ):
        if latest_path is None:
            log.warning("Skipping dataset %s: no list matches %s", dataset, pattern)
        else:
            path_by_dataset[dataset] = latest_path
    paths = sorted(set(path_by_dataset.values()))
    suffixes, observed = data.suffixes, network.ObservedFeatures.summarize(
        data.observations
    )
    if len(paths) > 1:
        observed = observed.stored()

    def write_features(path: str) -> StoredTable:
        return output.write(
            network.join_network_features(lists.read(path), observed, suffixes),
            _network_output_name(path),
        )

    tables = dict(
        zip(
            paths,
            run_concurrently(
                data.spark, [partial(write_features, path) for path in paths]
            ),
        )
    )
    return {dataset: tables[path] for dataset, path in path_by_dataset.items()}


def run_full_features(
    location: str, data: DataFolder, output: OutputFolder, sparse: bool = False
) -> EncodedTable:
    """Write a URL list with all v0 profile features, encoding its suffixes with :func:`write_one_hot`."""
    df = scan_url_table(data.spark, location)
    features = full_features(df, data.observations, data.suffixes, data.watchlists)
    tld_df = store(one_hot.with_tld_column(features, data.suffixes), "features")
    vocabulary = one_hot.TldVocabulary.fit(tld_df)
    indexed_df = output_df = vocabulary.index(tld_df)
    if not sparse:
        # Size partitions by one-hot cell count, since the stored data size does not reflect the encoding cost.
        output_df = indexed_df.repartition(
            compute_task_count(
                data.spark, tld_df.count() * vocabulary.size, _ONE_HOT_CELLS_PER_TASK
            )
        )
    table = write_one_hot(output_df, vocabulary, output, "url_features", sparse)
    return EncodedTable(
        data.spark, table.location, table.schema, indexed_df.drop("tld_column")
    )


def run_drift(
    baseline: str, locations: Sequence[str], data: DataFolder, output: OutputFolder
) -> StoredTable:
    """Measure each list's lexical feature drift against a baseline list and write it to ``feature_drift``."""
    list_dfs = (
        scan_url_table(data.spark, location).select(
            F.lit(location).alias("list"), "url"
        )
        for location in set(locations)
    )
    input_dfs = scan_url_table(data.spark, baseline).select("url"), reduce(
        DataFrame.union, list_dfs
    )
    baseline_df, current_df = (
        lexical_features(df, data.suffixes, data.watchlists) for df in input_dfs
    )
    return output.write(
        feature_drift(baseline_df, current_df, ["list"], LEXICAL_FEATURES),
        "feature_drift",
    )


def write_one_hot(
    indexed_df: DataFrame,
    vocabulary: one_hot.TldVocabulary,
    output: OutputFolder,
    stage: str,
    sparse: bool = False,
) -> StoredTable:
    """Write indexed rows as a single table with one 0/1 column per suffix, regardless of vocabulary size.

    With ``sparse``, keep ``tld_index`` instead and write the vocabulary to a sidecar table. For thousands of suffixes,
    prefer sparse or CSV output: Parquet encodes each flag separately, whereas CSV just repeats a run of zeros.
    """
    table_name = output.stage_name(stage)
    if sparse:
        output.write(vocabulary.entries, output.stage_name(stage, "vocabulary"))
        return output.write(indexed_df.drop("tld_column"), table_name)
    column_names = vocabulary.names()
    if output.file_format == "csv" and column_names:
        return output.write_csv_lines(
            *one_hot.one_hot_csv_lines(indexed_df, column_names), table_name
        )
    return output.write(one_hot.one_hot_columns(indexed_df, column_names), table_name)


def read_vocabulary(spark: SparkSession, location: str) -> one_hot.TldVocabulary:
    """Read the sidecar vocabulary that :func:`write_one_hot` wrote for the sparse table at ``location``."""
    base_path, dot, file_format = location.rstrip("/").rpartition(".")
    return one_hot.TldVocabulary.fit(
        scan_url_table(
            spark, f"{base_path}_vocabulary{dot}{file_format}", ["tld_column"]
        )
    )


def _network_output_name(location: str) -> str:
    return f"network_features_{files.stem(location)}"
