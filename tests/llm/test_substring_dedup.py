import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linksieve.llm import blocks, queries, substring_dedup
from linksieve.llm.substring_dedup import remove_repeated_passages
from linksieve.llm.words import WHITESPACE_SPLIT_TABLE, WordBatch
from tests.helpers import assert_rows, collect_rows
from tests.llm.brute_force import sha256, remove_repeated_spans, split_words
from tests.llm.support import (
    data_folder,
    read_fixture_rows,
    random_text,
    random_words,
    table,
)

NO_KEYS = pd.Index([], dtype=np.int64)


def assert_matches_brute_force(result_df, documents, window_size=13):
    rows = collect_rows(result_df)
    assert {
        row["doc_id"]: (row["n_words"], split_words(row["kept_text"])) for row in rows
    } == remove_repeated_spans(documents, window_size)
    assert all(
        row["n_removed"] == row["n_words"] - len(split_words(row["kept_text"]))
        for row in rows
    )


@pytest.mark.parametrize(
    "size, minimiser_words, vocabulary", [(13, 4, 2), (5, 1, 6), (2, 4, 90)]
)
def test_matches_brute_force_on_random_text(
    spark, monkeypatch, size, minimiser_words, vocabulary
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 5)
    doc_ids = random.Random(0).sample(range(-(2**61), 2**61), 150)
    documents = [
        (doc_id, random_text(doc_id % 120, doc_id, vocabulary)) for doc_id in doc_ids
    ]
    result_df = remove_repeated_passages(
        table(spark, documents, partitions=5), size, minimiser_words, bucket_bytes=2000
    )
    assert_matches_brute_force(result_df, documents, size)


def test_deduplicates_passage_shared_by_many_documents(spark):
    passage = random_text(60, "shared")
    documents = [
        (
            n,
            f"{random_text(15, n)} {passage if n % 3 == 1 else ''} {random_text(15, n + 0.5)}",
        )
        for n in range(3000)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(table(spark, documents)), documents
    )


def test_hot_minimisers_do_not_skew_buckets():
    passage = random_text(60, "shared").encode()
    texts = [b"%s %s" % (random_text(20, n).encode(), passage) for n in range(3000)]
    hot_keys = pd.Index(
        WordBatch.split([passage], WHITESPACE_SPLIT_TABLE).gram_hashes(4).view(np.int64)
    )
    routing_keys, _, super_k_mers = substring_dedup._build_super_k_mers(
        WordBatch.split(texts, WHITESPACE_SPLIT_TABLE), np.arange(3000), 13, 4, hot_keys
    )
    assert max(Counter(routing_keys.tolist()).values()) == 1 and sum(
        map(len, super_k_mers)
    ) < 2 * sum(map(len, texts))


def test_bucket_read_in_chunks_matches_brute_force():
    documents = [
        (doc_id, random_text(30, doc_id, vocabulary=4))
        for doc_id in random.Random(0).sample(range(99), 40)
    ]
    chunks = []
    for doc_id, text in documents:
        words = WordBatch.split([text.encode()], WHITESPACE_SPLIT_TABLE)
        _, metadata, super_k_mers = substring_dedup._build_super_k_mers(
            words, np.array([doc_id]), 5, 2, NO_KEYS
        )
        chunks.append((metadata, b"".join(super_k_mers)))
    spans = pa.Table.from_batches(
        substring_dedup._find_bucket_duplicates(chunks, 5)
    ).to_pylist()
    covered_positions = {
        (row["doc_id"], position)
        for row in spans
        for position in range(row["start"], row["end"])
    }
    removed_counts = Counter(doc_id for doc_id, _ in covered_positions)
    assert removed_counts == Counter(
        {
            doc_id: n_words - len(kept_words)
            for doc_id, (n_words, kept_words) in remove_repeated_spans(
                documents, 5
            ).items()
        }
    )


def test_hash_collisions_are_not_flagged_as_duplicates():
    words = WordBatch.split([b"a b c", b"a b d"], WHITESPACE_SPLIT_TABLE)
    text_indices, window_starts = words.windows(2)
    assert substring_dedup._flag_duplicate_windows(
        words, window_starts, 2, np.zeros(4), text_indices
    ).tolist() == [False, False, True, False]


def test_edge_case_rows(spark):
    passage = random_words(13, 1)
    long_text = random_text(200_000, 2)
    texts = [
        None,
        "",
        " \n",
        " ".join(passage * 2),
        "Keep\tthis\n" + "\n".join(passage) + "  and é\xa0é ",
    ]
    texts += [
        "first " + " ".join(passage) + "\n",
        " ".join(passage).upper(),
        " ".join(passage[:12]),
    ]
    documents = list(
        enumerate([*texts, long_text, f"new {long_text}", "a " * 50_000, "a " * 20])
    )
    documents_df = table(
        spark, [*documents, documents[4], (3, "a lesser text"), (None, texts[3])]
    )
    documents_df = documents_df.withColumns(
        {"stretches": F.lit("mine"), "N_WORDS": F.lit(-1), "a.b": F.create_map()}
    )
    result_df = remove_repeated_passages(documents_df).cache()
    assert result_df.columns == [
        "doc_id",
        "text",
        "stretches",
        "a.b",
        "kept_text",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    result_df = result_df.drop("a.b")
    assert_matches_brute_force(result_df.where("doc_id IS NOT NULL"), documents)
    rows_by_id = {row["doc_id"]: row for row in collect_rows(result_df)}
    assert (
        result_df.count() == len(rows_by_id)
        and rows_by_id[None]["kept_text"] == texts[3]
    )
    assert [rows_by_id[doc_id]["kept_text"] for doc_id in (0, 2, 4, 5)] == [
        None,
        " \n",
        "Keep\tthis\nand é\xa0é ",
        "first",
    ]
    assert (
        rows_by_id[4]["removed_spans"] == [{"start": 2, "end": 15}]
        and rows_by_id[4]["stretches"] == "mine"
    )


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_repeated_passages_query(spark):
    result_df = queries.repeated_passages(spark, data_folder()).drop("removed_spans")
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string>"
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_words": n_words,
            "n_removed": n_words - len(kept_words),
            "kept_sha256": sha256(" ".join(kept_words)),
        }
        for doc_id, (n_words, kept_words) in remove_repeated_spans(
            read_fixture_rows("documents", "doc_id", "text")
        ).items()
    ]
    assert_rows(result_df, expected)
