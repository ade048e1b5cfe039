"""Queries for planning the next collection run and reviewing previous runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from linksieve.collection import load, revisits
from linksieve.collection.lookups import read_observations
from linksieve.collection.targets import get_logs_by_kind, get_required_targets
from linksieve.plans.inputs import DataFolder
from linksieve.queries.common import read_listed_urls


def probe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt count and consecutive failure count for each probed URL, domain and host."""
    return revisits.summarize_probe_history(
        get_logs_by_kind(read_observations(DataFolder(spark, data_dir)))
    )


def due_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probes due as of the latest observation: new targets, retries and refreshes after 14 days."""
    data = DataFolder(spark, data_dir)
    logs = get_logs_by_kind(read_observations(data))
    policy = revisits.Revisits(
        refresh_after=timedelta(days=14),
        as_of=revisits.get_latest_observation_time(logs),
    )
    return revisits.find_due_probes(
        get_required_targets(read_listed_urls(data), data.suffixes), logs, policy
    )


def host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent fetches and the total busy time for each fetched host."""
    return load.compute_host_load(DataFolder(spark, data_dir).responses)
