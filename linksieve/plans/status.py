"""Jobs that derive the HTTP status of each URL in a list from the collected responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from linksieve.operators import status
from linksieve.plans.inputs import DataFolder
from linksieve.sources import files
from linksieve.sources.outputs import OutputFolder, StoredTable
from linksieve.sources.tables import scan_url_table

STAGE = "http_status"


def run_status(
    location: str,
    data: DataFolder,
    output: OutputFolder,
    keys: tuple[str, ...] = ("url", "label"),
) -> StoredTable:
    """Write the status of each distinct combination of ``keys`` in the list. Rows with a null key are dropped."""
    keys_df = status.distinct_non_null_keys(
        scan_url_table(data.spark, location, keys), keys
    )
    status_df = status.classify_status(data.responses, data.suffixes)
    return output.write_stage(
        status.attach_status(keys_df, status_df, hot=()), STAGE, files.stem(location)
    )


def run_status_per_row(
    location: str, data: DataFolder, output: OutputFolder
) -> StoredTable:
    """Write the full list with status columns appended, and verify that row and label counts match the input."""
    input_df = scan_url_table(data.spark, location)
    joined_df = status.attach_status(
        input_df, status.classify_status(data.responses, data.suffixes)
    )
    table = output.write_stage(joined_df, STAGE, files.stem(location))
    count_exprs = [
        F.count("*").alias("rows"),
        *([F.count("label").alias("labels")] if "label" in input_df.columns else []),
    ]
    input_counts, output_counts = (
        df.agg(*count_exprs).first().asDict() for df in (input_df, table.read())
    )
    if output_counts != input_counts:
        raise RuntimeError(
            f"{location} has {input_counts}, but {table.location} has {output_counts}"
        )
    return table


def run_legacy_status(
    location: str, data: DataFolder, output: OutputFolder
) -> StoredTable:
    """Write every row that has a URL with its legacy status, which stops at a cross-domain first redirect."""
    input_df = scan_url_table(data.spark, location)
    status_df = status.classify_status_legacy(data.responses, data.suffixes)
    return output.write_stage(status.attach_legacy_status(input_df, status_df), STAGE)


JOBS = {
    "labelled-url": run_status,
    "url": partial(run_status, keys=("url",)),
    "row": run_status_per_row,
    "row-legacy": run_legacy_status,
}
