"""End-to-end tests that run the jobs on CSV inputs through the CLI. The corrupted bytes are synthetic."""

import csv
import gzip
import os
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from linksieve.cli import main
from linksieve.errors import InputError
from linksieve.operators import sizing
from linksieve.operators.cleaning import select_consistent_reports
from linksieve.operators.legacy_lexical import V1_FEATURES
from linksieve.operators.legacy_network import V0_ALL_FEATURES
from linksieve.operators.lexical import LEXICAL_FEATURES
from linksieve.operators.network import NETWORK_FEATURES
from linksieve.operators.one_hot import TldVocabulary
from linksieve.operators.status import STATUS_COLUMNS
from linksieve.plans.cleaning import open_cleaned_store
from linksieve.plans.features import write_one_hot
from linksieve.sources.outputs import OutputFolder
from linksieve.sources.tables import Tables, scan_labeled_source, scan_mixed_inputs
from tests.helpers import assert_rows, collect_rows
from tests.odd_tables import HOT_URL

PRIMARY_FEED_CSV = (
    b"\xef\xbb\xbfURL,note,label\r\nhttps://www.a.com/,\xff,1\r\nHTTP://A.com,,1\r\nb.org,,0\r\nhttps://,,1\r\n"
    b'NA,,1\r\nc.net,,x\r\n" d.io/""P"",// ",,1.0\r\n'
)
SECONDARY_FEED_CSV = b"url,type\na.com, Malicious \nhttp://b.org/,malicious\ne.co.uk,legitimate\nf.com,unknown\n"


def run(*args):
    return main([str(arg) for arg in args])


def write_file(path, content, modified_at=None):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    if modified_at:
        os.utime(path, (modified_at, modified_at))
    return path


def read_csv(folder):
    """Return the header shared by all part files and their records, in part-file order."""
    headers, records = set(), []
    for part in sorted(Path(folder).glob("part-*")):
        with (gzip.open if part.suffix == ".gz" else open)(
            part, "rt", newline="", encoding="utf-8"
        ) as lines:
            header, *part_records = csv.reader(lines)
        headers.add(tuple(header))
        records += part_records
    (header,) = headers
    return list(header), records


def find_single_match(folder, pattern):
    (match,) = [path for path in folder.iterdir() if re.fullmatch(pattern, path.name)]
    return match


@pytest.fixture
def feeds(spark, tmp_path):
    label_words_path = write_file(
        tmp_path / "words.toml", "legitimate = 0\nMalicious = 1\n"
    )
    return (
        write_file(tmp_path / "primary.csv", PRIMARY_FEED_CSV),
        write_file(tmp_path / "secondary.csv", SECONDARY_FEED_CSV),
        "--label-words",
        label_words_path,
    )


def test_cleaning_writes_disjoint_sources_and_conflicts(feeds, tmp_path, caplog):
    assert run("clean", *feeds, "--output", tmp_path / "out") == 0
    header, records = read_csv(tmp_path / "out/cleaned_source_1.csv")
    assert header == ["url", "label", "source"]
    assert sorted(records) == [
        [' d.io/"P",// ', "1", "1"],
        ["https://www.a.com/", "1", "1"],
    ]
    assert read_csv(tmp_path / "out/cleaned_source_2.csv")[1] == [["e.co.uk", "0", "2"]]
    assert read_csv(tmp_path / "out/conflicts.csv")[1] == [
        ["b.org", "0", "1"],
        ["http://b.org/", "1", "2"],
    ]
    assert (
        "'raw_rows': 7, 'loaded_rows': 5, 'keyed_rows': 4, 'conflict_free_rows': 3"
        in caplog.text
    )


def test_cleaning_rerun_overwrites_outputs(feeds, tmp_path):
    run("clean", *feeds, "--output", tmp_path / "used")
    write_file(feeds[1], "url,type\ng.com,legitimate\n")
    for folder in ("used", "new"):
        run("clean", *feeds, "--output", tmp_path / folder)
    assert read_csv(tmp_path / "used/cleaned_source_2.csv")[1] == [["g.com", "0", "2"]]
    assert read_csv(tmp_path / "used/conflicts.csv")[1] == []
    assert not (tmp_path / "new/conflicts.csv").exists()


def test_combined_cleaning_accounts_for_every_row(feeds, tmp_path):
    assert run("clean-combined", *feeds, "--annotate", "--output", tmp_path) == 0
    row_counts = [
        len(read_csv(tmp_path / f"{name}.csv")[1])
        for name in ("combined", "duplicates", "conflicts")
    ]
    assert row_counts == [7, 2, 2]
    assert (
        read_csv(tmp_path / "conflicts.csv")[1][0][3]
        == "Conflicting labels found: [0, 1]"
    )


def test_merge_feeds_is_idempotent(spark, feeds, tmp_path):
    store = open_cleaned_store(spark, str(tmp_path / "store"))
    run("merge-feeds", *feeds, "--store", store.folder)
    initial_rows = collect_rows(select_consistent_reports(store.read()))
    run("merge-feeds", *feeds, "--store", store.folder, "--output", tmp_path)
    assert len(initial_rows) == 3 and read_csv(tmp_path / "cleaned_source_2.csv")[
        1
    ] == [["e.co.uk", "0", "2"]]
    assert_rows(select_consistent_reports(store.read()), initial_rows)


def test_incremental_csv_loads_continue_feed_line_numbers(spark, feeds, tmp_path):
    store = open_cleaned_store(spark, str(tmp_path / "store"))
    increments = [
        "other.com,0\nhttp://first.com,1\n",
        "WWW.FIRST.COM/,1\nnew.com,1\nother.com,1\n",
    ]
    for increment in (*increments, increments[0], increments[1]):
        write_file(feeds[0], f"URL,label\n{increment}")
        run("merge-feeds", *feeds, "--store", store.folder)
    write_file(feeds[0], "".join(["URL,label\n", *increments]))
    run("merge-feeds", *feeds, "--store", tmp_path / "at-once")
    merged_rows = collect_rows(select_consistent_reports(store.read()))
    assert {
        "source": 1,
        "line_no": 2,
        "url": "http://first.com",
        "label": 1,
    } in merged_rows
    assert_rows(
        select_consistent_reports(
            open_cleaned_store(spark, str(tmp_path / "at-once")).read()
        ),
        merged_rows,
    )


def test_nonexistent_csv_path_is_treated_as_url(spark):
    inputs = [
        "example.com/report.csv",
        "example.com:8080/report.csv",
        "ftp://example.com/a.csv",
    ]
    assert [
        row.url for row in scan_mixed_inputs(spark, inputs)["urls"].collect()
    ] == inputs


def test_missing_inputs_and_columns_are_reported(feeds, built, tmp_path, caplog):
    path_args = ("--data", built.folder, "--output", tmp_path / "out")
    (tmp_path / "empty").mkdir()
    error_cases = {
        "Input not found": ("clean", tmp_path / "absent.csv", feeds[1], *path_args[2:]),
        "has no column 'URL', 'label'": ("clean", feeds[1], feeds[0], *path_args[2:]),
        "Cannot read the label words": (
            "clean",
            *feeds[:3],
            tmp_path / "absent.toml",
            *path_args[2:],
        ),
        "has no column 'label'": ("status", feeds[1], *path_args),
        "has no column 'url'": ("network", feeds[0], *path_args),
        "has no column 'http_status'": (
            "network",
            feeds[1],
            "--profile",
            "legacy",
            *path_args,
        ),
        "no CSV file": ("lexical-newest", tmp_path / "empty", *path_args),
        "There is no query": ("query", "reports.unknown", *path_args),
    }
    for message, args in error_cases.items():
        caplog.clear()
        assert run(*args) == 1 and message in caplog.text
    assert not (tmp_path / "out").exists()


def test_each_stage_reads_previous_stage_output(built, tmp_path):
    input_path = write_file(
        tmp_path / "mail.csv",
        f'url,label,source\n{HOT_URL},1,1\n{HOT_URL},1.0,1\n"new.test/a\n,b",0,1\n,1,1\n',
    )
    output_dir = tmp_path / "out"
    path_args = ("--data", built.folder, "--output", output_dir)
    run("status", input_path, *path_args)
    run(
        "lexical",
        find_single_match(output_dir, r"http_status_\d{8}_\d{6}_mail.csv"),
        *path_args,
    )
    run("network-newest", output_dir, "lexical_*_mail.csv", *path_args)
    header, records = read_csv(
        find_single_match(output_dir, "network_features_lexical_features_.*_mail.csv")
    )
    assert (
        header
        == ["url", "label", *STATUS_COLUMNS, *LEXICAL_FEATURES, *NETWORK_FEATURES]
        and len(header) == 128
    )
    assert sorted(record[:2] for record in records) == [
        [HOT_URL, "1"],
        ["new.test/a\n,b", "0"],
    ]


def test_list_without_urls_writes_header_only_output(built, tmp_path):
    run(
        "network",
        write_file(tmp_path / "blank.csv", "url,note\n,x\n"),
        "--data",
        built.folder,
        "--output",
        tmp_path,
    )
    assert read_csv(tmp_path / "network_features_blank.csv") == (
        ["url", "note", *NETWORK_FEATURES],
        [],
    )


def test_lexical_job_accepts_tables_and_urls_and_skips_invalid_tables(
    built, tmp_path, caplog
):
    valid_path = write_file(tmp_path / "good.csv", "url,note\na.test,x\n")
    invalid_path = write_file(tmp_path / "bad.csv", "link\nx\n")
    inputs = valid_path, invalid_path, "http://b.test/c.csv"
    assert (
        run(
            "lexical",
            *inputs,
            "--url-only",
            "--data",
            built.folder,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    for name, url in (("good", "a.test"), ("urls", "http://b.test/c.csv")):
        header, records = read_csv(
            find_single_match(tmp_path / "out", f".*_{name}.csv")
        )
        assert header == ["url", *LEXICAL_FEATURES] and [
            record[0] for record in records
        ] == [url]
    assert "bad.csv has no column 'url'" in caplog.text


def test_latest_list_is_selected_by_mtime_then_name(built, tmp_path, caplog):
    for name, modified_at in {
        "z.csv": 100,
        "a.csv": 200,
        "b.csv": 200,
        "c.txt": 300,
        "old/d.csv": 300,
    }.items():
        write_file(
            tmp_path / "lists" / name, f"url,num_at\n{name},stale\n", modified_at
        )
    path_args = ("--data", built.folder, "--output", tmp_path / "out")
    run("lexical-newest", tmp_path / "lists", *path_args)
    header, records = read_csv(
        find_single_match(tmp_path / "out", r"lexical_features_\d{8}_\d{6}.csv")
    )
    assert header == ["url", *V1_FEATURES] and records[0][0] == "b.csv"
    assert run("network-newest", tmp_path / "lists", "*_mail.csv", *path_args) == 0
    assert "no list matches *_mail.csv" in caplog.text


def read_output(path):
    if path.suffix == ".csv":
        return read_csv(path)
    table = pq.read_table(path)
    return table.column_names, list(
        zip(*(column.to_numpy() for column in table.columns))
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_one_hot_columns_are_appended_after_features(
    spark, built, tmp_path, file_format
):
    input_path = write_file(
        tmp_path / "list.csv", 'url\n"a.TEST/x,""y"\nb.co.xa\nnone\n[broken\n'
    )
    run(
        "full-features",
        input_path,
        "--data",
        built.folder,
        "--output",
        tmp_path / "out",
        "--format",
        file_format,
    )
    one_hot_columns = ["tld_", "tld_co.xa", "tld_test"]
    header, records = read_output(find_single_match(tmp_path / "out", ".*"))
    assert header == ["url", *V0_ALL_FEATURES, *one_hot_columns] and len(records) == 4
    nonzero_cells = [
        (record[0], name)
        for record in records
        for name in one_hot_columns
        if int(record[header.index(name)])
    ]
    assert sorted(nonzero_cells) == [
        ('a.TEST/x,"y', "tld_test"),
        ("b.co.xa", "tld_co.xa"),
        ("none", "tld_"),
    ]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_one_hot_writes_thousands_of_suffixes_to_single_table(
    spark, tmp_path, file_format
):
    tld_df = spark.range(2100, numPartitions=2).selectExpr(
        "id", "format_string('tld_%04d', id) AS tld_column"
    )
    vocabulary = TldVocabulary.fit(tld_df)
    write_one_hot(
        vocabulary.index(tld_df),
        vocabulary,
        OutputFolder(str(tmp_path), file_format),
        "wide",
    )
    header, records = read_output(find_single_match(tmp_path, ".*"))
    assert header == ["id", *(f"tld_{i:04d}" for i in range(2100))]
    matrix = np.array(records, int)
    assert (matrix[matrix[:, 0].argsort(), 1:] == np.eye(2100)).all()


def test_oversized_vocabulary_requires_sparse_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 100)
    tld_df = spark.range(3).selectExpr("id", "concat('tld_', 9 - id) AS tld_column")
    output = OutputFolder(str(tmp_path))
    vocabulary = TldVocabulary.fit(tld_df)
    with pytest.raises(InputError, match="3 suffixes do not fit"):
        write_one_hot(vocabulary.index(tld_df), vocabulary, output, "wide")
    table = write_one_hot(
        vocabulary.index(tld_df), vocabulary, output, "wide", sparse=True
    )
    assert dict(table.read().collect()) == {0: 2, 1: 1, 2: 0}
    assert sorted(read_csv(find_single_match(tmp_path, ".*vocabulary.csv"))[1]) == [
        ["tld_7", "0"],
        ["tld_8", "1"],
        ["tld_9", "2"],
    ]


@pytest.mark.parametrize("options", [(), ("--one-record-per-line",)])
def test_large_csv_file_is_processed_in_multiple_partitions(
    spark, built, tmp_path, options
):
    first_url = "a.test/first" if options else "a.test/line\nbreak"
    lines = (f"b.test/{i},{'x' * 4000}\n" for i in range(8000))
    input_path = write_file(
        tmp_path / "large.csv", "".join([f'url,note\n"{first_url}",x\n', *lines])
    )
    assert input_path.stat().st_size > 30 * 1024 * 1024
    run(
        "lexical",
        input_path,
        *options,
        "--data",
        built.folder,
        "--output",
        tmp_path / "out",
        "--format",
        "parquet",
    )
    parts = [
        pq.read_table(part)["url"].to_pylist() for part in tmp_path.glob("out/*/part-*")
    ]
    assert sum(map(len, parts)) == 8001 and any(first_url in part for part in parts)
    assert max(map(len, parts)) < 1.5 * 8001 / min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_lookup_lists_are_built_from_text_files(spark, tmp_path):
    rules_path = write_file(
        tmp_path / "list.dat",
        "// about\ncom\n*.ck more\n!www.ck\nрф\n\n// ===BEGIN PRIVATE DOMAINS===\npages.com\n",
    )
    with pytest.raises(SystemExit):
        run("lookup-lists", rules_path, "--data", tmp_path)
    run(
        "lookup-lists",
        rules_path,
        "--shorteners",
        write_file(tmp_path / "hosts.txt", " s.com \n\n"),
        "--data",
        tmp_path,
    )
    tables = Tables(spark, str(tmp_path))
    icann_rules = dict.fromkeys(["com", "*.ck", "!www.ck", "рф", "xn--p1ai"], "icann")
    assert dict(tables.read("suffix_rules").collect()) == icann_rules | {
        "pages.com": "private"
    }
    assert dict(tables.read("watchlists").groupBy("kind").count().collect()) == {
        "tld": 24,
        "legacy_tld": 10,
        "shortener": 1,
    }


def test_multi_file_feed_rows_are_numbered_in_file_order(spark, tmp_path):
    row_counts = {"a": 3, "b": 500, "c": 40}
    for name, count in row_counts.items():
        write_file(
            tmp_path / "feed.csv" / f"{name}.csv",
            "url,type\n" + "".join(f"{name}{n},x\n" for n in range(count)),
        )
    rows = (
        scan_labeled_source(spark, str(tmp_path / "feed.csv"), "url", "type")
        .orderBy("line_no")
        .collect()
    )
    assert [row[:2] for row in rows] == list(
        enumerate(
            (f"{name}{n}" for name, count in row_counts.items() for n in range(count)),
            1,
        )
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    values = [
        "\r",
        "a\rb",
        "a\r\nb\n",
        "\n",
        " ",
        "#x",
        '"',
        '""',
        "\\",
        '\\"',
        "NA",
        "﻿a",
        "a\x00",
        "url",
        None,
    ]
    values.append("é" * 50_000)
    df = spark.createDataFrame(
        [(value, number) for number, value in enumerate(values)],
        "url string, number int",
    ).coalesce(1)
    table = OutputFolder(str(tmp_path)).write(df, "awkward")
    assert_rows(table.read(), collect_rows(df))
    assert [record[0] for record in read_csv(table.location)[1]] == [
        value or "" for value in values
    ]
