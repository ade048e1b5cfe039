import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linksieve.llm import queries
from linksieve.llm.sharding import assign_shards, pack, write_shards
from tests.helpers import assert_rows, collect_rows
from tests.llm.brute_force import pack_bins
from tests.llm.support import data_folder, read_fixture_rows, table


def relative_shard_loads(rows, num_shards):
    """Return each shard's byte, token and row counts as multiples of the mean across shards."""
    totals = np.zeros((num_shards, 3))
    for row in rows:
        totals[row["shard"]] += row["size"], row["tokens"], 1
    return totals / totals.mean(axis=0)


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_pack_assigns_group_to_bin_with_highest_dot_product():
    capacity = np.array([[5.0, 1, 1], [4, 9, 1], [4, 1, 9], [1, 99, 99]])
    demands = [[2, 0, 0], [2, 1, 0], [2, 0, 1], [1, 1, 1], [2, 1, 1], [9, 9, 9]]
    assert [pack(np.array([demand], float), capacity)[0][0] for demand in demands] == [
        0,
        1,
        2,
        3,
        1,
        0,
    ]


@pytest.mark.parametrize("seed", range(5))
def test_pack_matches_exact_arithmetic_reference(seed):
    rng = random.Random(seed)
    demands = [
        [rng.randrange(1, 6) ** 2, rng.randrange(9), rng.randrange(1, 4)]
        for _ in range(150)
    ]
    capacity = [[sum(column) // 7 for column in zip(*demands)]] * 7
    assert pack(np.array(demands, float), np.array(capacity, float))[
        0
    ].tolist() == pack_bins(demands, capacity)


def test_balances_bytes_tokens_and_rows_for_heterogeneous_documents(spark):
    rng = random.Random(0)
    patterns = ("x" * 40, "a b c d e ", "y")
    documents = [
        (n, f"{n % 5000} " + patterns[n % 5000 % 3] * (n % 5000 % 47))
        for n in rng.sample(range(6000), 6000)
    ]
    rows = collect_rows(assign_shards(table(spark, documents), 8, groups_per_lane=1000))
    assert np.abs(relative_shard_loads(rows, 8) - 1).max(axis=0) == pytest.approx(
        [0, 0, 0], abs=0.02
    )
    assert len({(row["text_key"], row["shard"]) for row in rows}) == 5000
    assert_contiguous_slots(rows)
    assert_rows(
        assign_shards(
            table(spark, sorted(documents), partitions=7), 8, groups_per_lane=1000
        ),
        rows,
    )


@pytest.mark.parametrize("copies", [24, 25])
def test_oversized_group_is_not_split_and_other_shards_are_balanced(spark, copies):
    documents = [(n, f"{n} " * (n % 50 if n % 100 else 900)) for n in range(3000)]
    documents += [(-n, "a copied text " * 700) for n in range(1, copies + 1)]
    rows = collect_rows(assign_shards(table(spark, documents), 24))
    assert {row["doc_id"] for row in rows if row["shard"] == 0} == set(
        range(-copies, 0)
    )
    other_loads = relative_shard_loads(rows, 24)[1:, 0]
    assert np.abs(other_loads / other_loads.mean() - 1).max() < 0.01


def test_oversized_group_is_split_when_requested(spark):
    documents = [
        (n, "a copied text " * 9 if n % 3 == 0 else f"{n} " * (n % 50))
        for n in range(9000)
    ]
    rows = collect_rows(
        assign_shards(table(spark, documents), 24, cut_heavy_groups=True)
    )
    assert np.abs(relative_shard_loads(rows, 24)[:, 0] - 1).max() < 0.01
    assert_contiguous_slots(rows)


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    documents = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "b c"),
        (None, "d"),
        (4, "long " * 300_000),
    ]
    documents_df = table(spark, documents).withColumns(
        {"size": F.lit("mine"), "SHARD": F.lit(None)}
    )
    assignment_df = assign_shards(documents_df, 4)
    rows = collect_rows(assignment_df)
    assert sorted(row["size"] for row in rows) == [8, 8, 9, 10, 10, 11, 1_500_008]
    assert len({(row["size"], row["shard"]) for row in rows}) == 5
    assert_contiguous_slots(rows)
    write_shards(documents_df, assignment_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select("doc_id", "shard", "slot"), rows)
    assert_rows(
        written_df.drop("shard", "slot"),
        [
            {"doc_id": doc_id, "text": text, "size": "mine"}
            for doc_id, text in documents
        ],
    )


def test_duplicate_rows_preserve_extra_columns(spark, tmp_path):
    documents_df = table(
        spark,
        [(1, "same", note) for note in "abb"],
        "doc_id bigint, text string, note string",
    )
    write_shards(documents_df, assign_shards(documents_df, 2), str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(row.note for row in written_rows) == list("abb") and sorted(
        row.slot for row in written_rows
    ) == [0, 1, 2]


def test_empty_table(spark):
    assert assign_shards(table(spark, []), 3).collect() == []


def test_balanced_shards_query(spark):
    result_df = queries.balanced_shards(spark, data_folder())
    assert result_df.drop("tokens").schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int>"
    )
    expected = [
        {
            "doc_id": doc_id,
            "size": len(text.encode()) + 8,
            "text_crc32": zlib.crc32(text.encode()),
            "law": "bytes",
        }
        for doc_id, text in read_fixture_rows("documents", "doc_id", "text")
    ]
    assert_rows(result_df.drop("shard", "slot", "tokens"), expected)
    rows = collect_rows(result_df)
    assert np.abs(relative_shard_loads(rows, 24)[:, 0] - 1).max() < 0.005
    assert len({(row["text_crc32"], row["shard"]) for row in rows}) == len(
        {row["text_crc32"] for row in rows}
    )
    assert_contiguous_slots(rows)
