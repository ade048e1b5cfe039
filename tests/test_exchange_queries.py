"""Upload parsing matches the ``csv`` module, and CSV round trips preserve data (empty strings become null)."""

import csv
import re

from linksieve.queries import exchange
from linksieve.sources.schemas import TABLE_SCHEMAS
from tests.brute_force.dataset import grouped
from tests.helpers import assert_rows, run_query

NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")


def parse_uploads(dataset):
    """Yield each CSV file's name, header and records, where a record is (line id, fields by column name)."""
    lines = sorted(dataset.table("upload_lines"), key=lambda row: row["line_id"])
    for name, rows in grouped(lines, lambda row: row["file_name"]).items():
        if name.endswith(".csv"):
            decoded_lines = [
                (row["line_id"], text)
                for row in rows
                if (text := row["raw_line"].decode(errors="ignore"))
            ]
            header = (
                next(csv.reader([decoded_lines[0][1].removeprefix("\ufeff")]))
                if decoded_lines
                else []
            )
            records = []
            for line_id, text in decoded_lines[1:]:
                fields = [
                    None if field in NULL_TOKENS else field
                    for field in next(csv.reader([text]))
                ] + [None] * len(header)
                records.append(
                    (
                        line_id,
                        {column: fields[header.index(column)] for column in header},
                    )
                )
            yield name, header, records


def test_scans_labelled_records_from_uploads(spark, dataset):
    expected = []
    for name, header, records in parse_uploads(dataset):
        matching_layouts = [
            layout
            for layout in ((1, "URL", "label"), (2, "url", "type"))
            if set(layout[1:]) <= set(header)
        ]
        for source, url_column, label_column in matching_layouts[:1]:
            expected += [
                {
                    "line_id": line_id,
                    "file_name": name,
                    "source": source,
                    "url": fields[url_column],
                    "raw_label": fields[label_column],
                }
                for line_id, fields in records
            ]
    assert_rows(
        run_query(exchange.scan_labeled_sources, spark, dataset.folder), expected
    )


def test_reports_all_uploads_missing_required_columns(spark, tmp_path, caplog):
    headers = {"good.csv": b"url,type"} | {
        f"bad{i}.csv": b"link,kind" for i in range(30)
    }
    lines = [(line_id, *upload) for line_id, upload in enumerate(headers.items())]
    spark.createDataFrame(lines, TABLE_SCHEMAS["upload_lines"]).write.parquet(
        str(tmp_path / "upload_lines.parquet")
    )
    exchange.scan_labeled_sources(spark, str(tmp_path))
    report_df = spark.read.csv(
        re.search("30 uploads .* see (.*)", caplog.text)[1], header=True
    )
    assert {row.file_name for row in report_df.collect()} == headers.keys() - {
        "good.csv"
    }


def test_validates_each_upload(spark, dataset):
    expected = []
    for name, header, records in parse_uploads(dataset):
        url_count = sum(fields.get("url") is not None for _, fields in records)
        verdict = (
            "missing_url_column"
            if "url" not in header
            else "ok" if url_count else "no_urls"
        )
        counts = {
            "column_count": len(header),
            "data_rows": len(records),
            "url_rows": url_count,
        }
        expected.append({"file_name": name, "verdict": verdict} | counts)
    assert_rows(run_query(exchange.validate_url_files, spark, dataset.folder), expected)


def test_csv_round_trip_only_converts_empty_strings_to_null(spark, dataset):
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in dataset.table("url_lists")
    ]
    assert_rows(
        run_query(exchange.stage_csv_round_trip, spark, dataset.folder), expected
    )
