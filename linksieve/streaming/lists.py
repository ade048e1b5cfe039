"""Streaming scoring and feature extraction for incoming URL lists."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterable
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.errors import InputError
from linksieve.models.ensemble import Classifiers, ModelSettings
from linksieve.models.evaluation import prob_and_pred
from linksieve.operators.lexical import LEXICAL_FEATURES, lexical_features
from linksieve.operators.network import NETWORK_FEATURES, join_network_features
from linksieve.operators.sizing import repartition_by_size
from linksieve.plans.inputs import DataFolder
from linksieve.plans.models import holdout_from_feeds
from linksieve.plans.observed_store import ObservedStore
from linksieve.scratch import workspace
from linksieve.sources import files
from linksieve.sources.schemas import TABLE_SCHEMAS
from linksieve.sources.tables import LIST_COLUMN_TYPES, scan_parts
from linksieve.streaming.runner import StreamRun

log = logging.getLogger(__name__)

_STAGE_COLUMN_TYPES = LIST_COLUMN_TYPES | dict.fromkeys(
    ("http_status", "is_active", "has_redirect"), "int"
)
_BATCH_FOLDER = re.compile(r"batch=(\d+)")


def stream_score_urls(
    run: StreamRun,
    lists_folder: str,
    data: DataFolder,
    settings: ModelSettings = ModelSettings(),
) -> None:
    """Score every incoming URL using lexical features only and append its ``prob`` and ``pred`` to the result.

    On the first run, a random forest is trained on the lexical features of the data folder's feeds. It
    is saved alongside the result, so a restarted stream reuses the same model.
    """
    model_folder = f"{run.folder}/model"
    if Classifiers.is_saved(run.spark, model_folder):
        model = Classifiers.load(run.spark, model_folder)
    else:
        model = holdout_from_feeds(data).fit(["forest"], settings, LEXICAL_FEATURES)
        model.save(run.spark, model_folder)
    urls_df = run.read(lists_folder, TABLE_SCHEMAS["url_lists"]).select(
        "entry_id", "url"
    )
    # Repartition because a micro-batch may be a few unsplittable files, and scoring costs far more than the shuffle.
    urls_df = urls_df.repartition(run.spark.sparkContext.defaultParallelism)
    scored_df = model.score(lexical_features(urls_df, data.suffixes, data.watchlists))
    run.append(scored_df.select("entry_id", "url", *prob_and_pred("forest")))


def read_scores(run: StreamRun) -> DataFrame:
    """Read the scores written so far by :func:`stream_score_urls`."""
    return run.spark.read.schema(
        "entry_id bigint, url string, prob double, pred int"
    ).parquet(run.result)


def featurize_new_files(
    run: StreamRun, lists_folder: str, data: DataFolder, pattern: str = "*"
) -> None:
    """Add lexical and network features to each URL list that arrives in a folder, exactly once.

    A list is a file, or a folder of part files like those the other jobs write, whose name matches ``pattern``.
    Features reflect the logs at processing time. Each micro-batch overwrites its own ``batch=<n>`` partition, so
    retries are idempotent.

    A list is logged and skipped if it has no ``url`` column, no longer exists, or is neither CSV nor complete Parquet.
    All other lists keep their columns and types. A column is suffixed with an underscore if it is named ``batch`` or
    its type conflicts with a same-named column in an earlier list, so the output schemas can always be merged.

    The aggregated logs are stored alongside the result and updated incrementally. Each micro-batch reads only new log
    files, even after a restart, so each stored page is parsed once.
    """
    observation_store = ObservedStore(data, f"{run.folder}/observed")

    def process_batch(new_files_df: DataFrame, number: int) -> None:
        if list_dfs := _read_new_lists(run, new_files_df, pattern):
            urls_df = _union_lists(
                [_read_previous_batch_schema(run, number), *list_dfs]
            )
            # A micro-batch may have fewer row groups than cores, so repartition while rows are narrow and cheap to shuffle.
            lexical_df = lexical_features(
                repartition_by_size(urls_df), data.suffixes, data.watchlists
            )
            observation_store.update()
            with workspace(run.spark, "targets") as scratch:
                features_df = join_network_features(
                    lexical_df,
                    observation_store.features_for(urls_df, data.suffixes, scratch),
                    data.suffixes,
                )
                features_df.write.mode("overwrite").parquet(
                    f"{run.result}/batch={number}"
                )

    run.for_each_batch(run.arrivals(lists_folder), process_batch)


def read_features(run: StreamRun) -> DataFrame:
    """Read the output of :func:`featurize_new_files` with a merged schema; columns missing from a list are null."""
    return run.spark.read.option("mergeSchema", True).parquet(run.result)


def _read_previous_batch_schema(run: StreamRun, number: int) -> DataFrame:
    """Return an empty DataFrame with the previous batch's schema, which includes the columns of all earlier batches."""
    matches = filter(
        None, map(_BATCH_FOLDER.fullmatch, files.list_folder(run.spark, run.result))
    )
    previous_batch_ids = sorted(
        int(match[1]) for match in matches if int(match[1]) < number
    )
    if not previous_batch_ids:
        return run.spark.range(0).drop("id")
    schema = run.spark.read.parquet(
        f"{run.result}/batch={previous_batch_ids[-1]}"
    ).schema
    return run.spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def _union_lists(list_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the lists by name, dropping existing feature columns and renaming columns with conflicting types."""
    column_types = {"batch": "reserved"}
    renamed_dfs = []
    for df in (df.drop(*LEXICAL_FEATURES, *NETWORK_FEATURES) for df in list_dfs):
        column_names = {}
        for name, dtype in df.dtypes:
            while (
                name.lower() in column_names
                or column_types.setdefault(name.lower(), dtype) != dtype
            ):
                name += "_"
            column_names[name.lower()] = name
        renamed_dfs.append(df.toDF(*column_names.values()))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        renamed_dfs,
    )


def _read_new_lists(
    run: StreamRun, new_files_df: DataFrame, pattern: str
) -> list[DataFrame]:
    paths_by_list, list_dfs = defaultdict(list), []
    for name, path in new_files_df.collect():
        if fnmatchcase(name, pattern):
            paths_by_list[name].append(path)
    for name, paths in sorted(paths_by_list.items()):
        try:
            list_dfs.append(scan_parts(run.spark, name, paths, _STAGE_COLUMN_TYPES))
        except InputError as error:
            log.warning("Skipping a list: %s", error)
    return list_dfs
