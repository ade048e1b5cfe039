"""Test that CSV files are split across tasks if and only if splitting is lossless. Malformed records are synthetic."""

import csv
import gzip
import random

import pytest
from pyspark.sql import functions as F

from linksieve.session import overridden
from linksieve.sources.tables import (
    CSV_DIALECT,
    has_multiline_records,
    scan_labeled_source,
    scan_url_table,
)
from tests.helpers import assert_rows, physical_plan, collect_rows

MULTILINE_CASES = {
    b'url,note\n"a,""b""",c\n\n"",\nd': False,
    b'\xef\xbb\xbf"url",note\r\nsay"hi,\xff\r\n\r\n#x,\\\r\n': False,
    b'url,note\n"a\nb",c\n': True,
    # Each line has an even number of quotes.
    b'url,note\na"b,"c\nd",e"\n': True,
    b'url,note\n"a\rb",c\n': True,
    b"url,note\ra,b\r": True,
    b'url,note\n"never closed,c\nd,e\n': True,
    b"url,note\n \nd,e\n": True,
}


@pytest.fixture
def small_splits(spark):
    with overridden(spark, "spark.sql.files.maxPartitionBytes", "100k"):
        yield


def write_random_list(path, alphabet, rows=20_000):
    rng = random.Random(0)
    records = [
        (f"{i}.test/{''.join(rng.choices(alphabet, k=20))}", str(i % 2))
        for i in range(rows)
    ]
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([("url", "label"), *records])
    return records


@pytest.mark.parametrize("content", MULTILINE_CASES)
def test_reader_selection_does_not_change_rows(spark, tmp_path, content):
    (path := tmp_path / "list.csv").write_bytes(content)
    assert has_multiline_records(spark, [str(path)]) == MULTILINE_CASES[content]
    assert_rows(
        scan_url_table(spark, str(path)),
        collect_rows(spark.read.options(**CSV_DIALECT).csv(str(path))),
    )


def test_splittable_file_is_parsed_in_parallel_without_shuffle(
    spark, tmp_path, small_splits
):
    records = write_random_list(tmp_path / "list.csv", 'ab",é \\')
    df = scan_url_table(spark, str(tmp_path / "list.csv"))
    assert (
        "Exchange" not in physical_plan(df)
        and df.select(F.spark_partition_id()).distinct().count() > 5
    )
    assert sorted(row.url for row in df.collect()) == sorted(url for url, _ in records)
    numbered_df = scan_labeled_source(spark, str(tmp_path / "list.csv"), "url", "label")
    assert sorted(map(tuple, numbered_df.collect())) == [
        (line_no, *record) for line_no, record in enumerate(records, 1)
    ]


def test_preserves_quoted_newline_at_end_of_large_file(spark, tmp_path, small_splits):
    records = write_random_list(tmp_path / "list.csv", "ab")
    with open(tmp_path / "list.csv", "a") as file:
        file.write(f'"last\n{"x" * 300_000}",1\n')
    urls = [
        row.url for row in scan_url_table(spark, str(tmp_path / "list.csv")).collect()
    ]
    assert sorted(urls) == sorted(
        [*(url for url, _ in records), "last\n" + "x" * 300_000]
    )


def test_multiline_detection_handles_line_with_many_fields_and_quotes(spark, tmp_path):
    (tmp_path / "list.csv").write_text('"' + '""' * 200_000 + '"' + ',"a"' * 200_000)
    assert not has_multiline_records(spark, [str(tmp_path / "list.csv")])


def test_compressed_file_is_repartitioned(spark, tmp_path):
    write_random_list(tmp_path / "draft", "abcdefghijklmnop", rows=50_000)
    (tmp_path / "list.csv").mkdir()
    (tmp_path / "list.csv/part.csv.gz").write_bytes(
        gzip.compress((tmp_path / "draft").read_bytes(), 1)
    )
    assert (
        scan_url_table(spark, str(tmp_path / "list.csv"))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
