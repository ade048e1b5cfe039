import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linksieve.llm import blocks, ngram_counts, quality, queries
from linksieve.llm.corpus import Corpus
from linksieve.llm.kneser_ney import NgramModel, estimate_discounts
from linksieve.llm.quality import (
    classify_quality,
    perplexities,
    filter_trusted_documents,
)
from tests.helpers import physical_plan, collect_rows
from tests.llm.brute_force import KneserNey
from tests.llm.support import (
    data_folder,
    read_fixture_rows,
    random_text,
    random_words,
    table,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def zipf_texts(count, seed):
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(600)]
    weights = [1 / (rank + 1) ** 1.2 for rank in range(600)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(1, 80)))
        for _ in range(count)
    ]


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 30, 4: 15}) == pytest.approx(
        (0.5, 1.1, 2.0)
    )
    assert (
        estimate_discounts({1: 5})
        == estimate_discounts({1: 9, 2: 1, 3: 9, 4: 1})
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize(
    "order, min_count, resident_ngrams",
    [(3, 1, 0), (3, 2, 50), (4, 2, 10**6), (1, 1, 5)],
)
def test_perplexities_match_reference_kneser_ney(
    spark, monkeypatch, order, min_count, resident_ngrams
):
    # Sample every text so that the most frequent words are detected as hot keys.
    monkeypatch.setattr(ngram_counts, "_SAMPLE_FRACTION", 1.0)
    trusted_texts = zipf_texts(150, 0)
    documents = list(
        enumerate([*zipf_texts(300, 1), *trusted_texts[:20], "never seen words"])
    )
    reference = KneserNey(trusted_texts, order, min_count)
    for ngram in reference.grams(trusted_texts[0])[:5]:
        words = [*reference.vocabulary, "an unknown", "the end"]
        assert sum(
            reference.probability((*ngram[:-1], word)) for word in words
        ) == pytest.approx(1)
    model = NgramModel.fit(
        table(spark, list(enumerate(trusted_texts))), order, min_count
    )
    actual = dict(
        perplexities(Corpus.of(table(spark, documents)), model, resident_ngrams)
        .drop("n_words")
        .collect()
    )
    assert actual == pytest.approx(
        {doc_id: reference.perplexity(text) for doc_id, text in documents}, rel=1e-6
    )


def test_perplexities_are_independent_of_passes_fan_out_and_shard_count(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 9)
    monkeypatch.setattr(ngram_counts, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(ngram_counts, "_MIN_PASS_TEXT_BYTES", 1)
    monkeypatch.setattr(quality, "_MIN_PASS_TEXT_BYTES", 1)
    monkeypatch.setattr(quality, "_SHARD_TEXT_BYTES", 1000)
    trusted_texts = zipf_texts(100, 3)
    documents = list(enumerate([*zipf_texts(150, 4), *trusted_texts[:20]]))
    reference = KneserNey(trusted_texts, 3, 1)
    model = NgramModel.fit(table(spark, list(enumerate(trusted_texts))), passes=2)
    actual = dict(
        perplexities(Corpus.of(table(spark, documents)), model, passes=2)
        .drop("n_words")
        .collect()
    )
    assert actual == pytest.approx(
        {doc_id: reference.perplexity(text) for doc_id, text in documents}, rel=1e-6
    )
    assert "Exchange" not in physical_plan(
        model.weights.read().groupBy("bucket").count()
    )


def test_hot_word_does_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "_SAMPLE_FRACTION", 0.2)
    documents_df = table(
        spark, [(n, " the ".join(random_words(50, n))) for n in range(200)]
    )
    with ngram_counts.NgramCounts(
        documents_df, order=3, min_count=1, passes=1
    ) as counts:
        counts.count()
        shard_sizes = [
            n
            for (n,) in counts.map(
                lambda levels: pa.table({"n": [len(levels[0].counts)]}), "n long"
            ).collect()
        ]
    assert sum(shard_sizes) == 200 * 100 and max(shard_sizes) < 1.3 * sum(
        shard_sizes
    ) / len(shard_sizes)


def test_thresholds_are_computed_from_held_out_documents(spark):
    texts = zipf_texts(300, 5)
    # A third of the corpus is unlabelled duplicates of a trusted text, and one language has only trusted documents.
    documents = [
        (n, text, "xx" if n < 5 else "en")
        for n, text in enumerate([*texts, *[texts[9]] * 150])
    ]
    documents_df = table(spark, documents, DOCUMENTS_SCHEMA)
    trusted_df = table(spark, documents[:277], DOCUMENTS_SCHEMA)
    rows = (
        classify_quality(
            documents_df, NgramModel.fit(trusted_df), trained_on=trusted_df
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        all(row.keep and row.is_trusted for row in rows[:277] + rows[300:])
        and rows[0].threshold is None
    )
    assert sum(row.keep for row in rows[277:300]) == math.ceil(0.9 * 23)


def test_edge_case_rows(spark, tmp_path):
    trusted_texts = [None, "", "a b c", "a b c", "a b d"]
    NgramModel.fit(
        table(spark, [(None, text) for text in trusted_texts]), min_count=2
    ).save(str(tmp_path))
    model = NgramModel.load(spark, str(tmp_path))
    reference = KneserNey(trusted_texts, 3, 2)
    documents = [
        (0, None, "en"),
        (1, " ", "xx"),
        (2, "a b c", "en"),
        (3, "a b c", "en"),
        (4, "c b a", "en"),
    ]
    documents += [(5, "c b a", None), (6, random_text(200_000, 0), None)]
    documents_df = table(
        spark, [*documents, documents[4], (None, "a", "en")], DOCUMENTS_SCHEMA
    ).withColumn("keep", F.lit("mine"))
    rows = (
        classify_quality(documents_df, model, keep_quantile=0.3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.perplexity for row in rows] == pytest.approx(
        [reference.perplexity(text) for _, text, _ in documents]
    )
    assert [row.keep for row in rows] == [False, False, True, True, False, True, False]
    assert [row.lang for row in rows] == [lang for _, _, lang in documents] and rows[
        1
    ].threshold is None


def test_empty_tables(spark):
    model = NgramModel.fit(table(spark, []))
    assert classify_quality(table(spark, [], DOCUMENTS_SCHEMA), model).collect() == []
    assert classify_quality(
        table(spark, [(1, "a b", "en")], DOCUMENTS_SCHEMA), model
    ).first().perplexity == pytest.approx(2)


def test_large_vocabulary_is_not_truncated_by_resident_ngram_limit(spark):
    # With a 1,500-word vocabulary, the six word ids of a 6-gram cannot be packed into 64 bits.
    words = [f"v{word_id}" for word_id in range(1500)]
    trusted_texts = [
        *[" ".join(words[start : start + 30]) for start in range(0, 1500, 30)] * 2,
        "v0 v0 v0 v1 lonely",
    ]
    documents = list(enumerate(["v1499", "unseen", "v1 lonely", *trusted_texts]))
    model = NgramModel.fit(table(spark, list(enumerate(trusted_texts))), 6, 1)
    reference = KneserNey(trusted_texts, 6, 1)
    actual = dict(
        perplexities(Corpus.of(table(spark, documents)), model, resident_ngrams=3)
        .drop("n_words")
        .collect()
    )
    assert actual == pytest.approx(
        {doc_id: reference.perplexity(text) for doc_id, text in documents}, rel=1e-6
    )
    assert actual[0] < actual[1]


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels = table(spark, labels, "doc_id bigint, quality int, toxic int")
    trusted_df = filter_trusted_documents(
        table(spark, [(n, "a") for n in range(6)]), labels
    )
    assert sorted(row.doc_id for row in trusted_df.collect()) == [0, 1]


def test_quality_query_does_not_prune_singleton_ngrams(spark, tmp_path):
    texts = zipf_texts(60, 2)
    documents_df = table(
        spark, [(n, text, "en") for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    labels_df = table(
        spark,
        [(n, int(n < 40), 0) for n in range(60)],
        "doc_id bigint, quality int, toxic int",
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    actual = dict(
        queries.perplexity_quality(spark, str(tmp_path))
        .select("doc_id", "perplexity")
        .collect()
    )
    assert actual == pytest.approx(
        dict(enumerate(map(KneserNey(texts[:40], 3, 1).perplexity, texts))), rel=1e-6
    )


def test_quality_query_keeps_high_quality_held_out_documents(spark, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{data_folder()}/documents.parquet")
    labels_df = queries.read_table(spark, data_folder(), "labels")
    labels_df.filter("doc_id % 3 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.perplexity_quality(spark, str(tmp_path)))
    }
    assert sorted(rows_by_id) == sorted(
        doc_id for (doc_id,) in read_fixture_rows("documents", "doc_id")
    )
    for lang in {row["lang"] for row in rows_by_id.values()}:
        untrusted_rows = (
            row
            for row in rows_by_id.values()
            if row["lang"] == lang and not row["is_trusted"]
        )
        sorted_rows = sorted(untrusted_rows, key=lambda row: row["perplexity"])
        assert sorted_rows[0]["threshold"] == pytest.approx(
            sorted_rows[math.ceil(0.9 * len(sorted_rows)) - 1]["perplexity"], rel=1e-4
        )
    held_out = [
        (label, rows_by_id[doc_id]["keep"])
        for doc_id, label in read_fixture_rows("labels", "doc_id", "quality")
        if doc_id % 3 == 0
    ]
    assert held_out.count((1, True)) > 20 * held_out.count((1, False))
    assert held_out.count((0, False)) > held_out.count((0, True))
