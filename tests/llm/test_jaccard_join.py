import random

import pytest
from pyspark.sql import functions as F

from linksieve.llm import jaccard_join, queries
from linksieve.llm.jaccard_join import (
    cheapest_boundary,
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from tests.helpers import assert_rows, collect_rows
from tests.llm.brute_force import jaccard_components, jaccard_similar_pairs
from tests.llm.support import (
    data_folder,
    read_fixture_rows,
    random_text,
    random_words,
    table,
)


def make_near_duplicate_clusters():
    """Generate clusters of short to long documents by editing earlier members, so many pairs are near the threshold."""
    rng, texts = random.Random(1), []
    for cluster_id, length in enumerate(
        [5, 6, 7, 8, 9, 12, 20, 40, 60, 90, 150, 400] * 2
    ):
        members = [random_words(length, cluster_id, vocabulary=40)]
        for _ in range(14):
            words = list(rng.choice(members))
            for _ in range(rng.randrange(1, 2 + length // 40)):
                position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[position : position + rng.randrange(2)] = random_words(
                    rng.randrange(2), rng.random(), 40
                )
            members.append(words)
        texts += map(" ".join, members)
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize("threshold, boundary", [(0.75, None), (0.75, 256), (0.4, 6)])
def test_groups_match_brute_force_on_both_sides_of_size_boundary(
    spark, threshold, boundary
):
    documents = make_near_duplicate_clusters()
    result_df = find_near_duplicate_groups(
        table(spark, documents), threshold, boundary=boundary
    ).drop("copy_of")
    assert_rows(result_df, jaccard_components(documents, threshold))


@pytest.mark.parametrize("boundary", [0, 8])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, boundary):
    documents = make_near_duplicate_clusters()
    _, similarities = jaccard_similar_pairs(documents)
    duplicate_ids = {
        right_id
        for (_, right_id), similarity in similarities.items()
        if similarity == 1
    }
    pairs_df, members_df = similar_pairs(table(spark, documents), boundary=boundary)
    assert {
        row.doc_id for row in members_df.filter("doc_id != copy_of").collect()
    } == duplicate_ids
    actual = sorted((row[:2], row.jaccard) for row in pairs_df.collect())
    assert actual == sorted(
        scored_pair
        for scored_pair in similarities.items()
        if duplicate_ids.isdisjoint(scored_pair[0])
    )


def test_edge_case_rows(spark):
    long_words = random_words(150_000, 1)
    seven_words = random_words(7, 2)
    documents = [
        *enumerate(
            [
                None,
                "",
                " \t\n",
                "",
                "Two words",
                "two\tWORDS",
                "two words more",
                "É",
                "é",
            ]
        ),
        (10, " ".join(long_words)),
        (11, " ".join(long_words[:140_000])),
        # Three of four shingles are shared, which is exactly the threshold.
        (12, " ".join(seven_words)),
        (13, " ".join([*seven_words, "more"])),
        (14, "a a a a a a a a"),
        (15, "a a a a a"),
    ]
    documents_df = table(
        spark, [*documents, documents[4], (12, "a lesser text"), (None, "two words")]
    )
    documents_df = documents_df.withColumns(
        {"size": F.lit("mine"), "component_id": F.lit(None).cast("int")}
    )
    expected = jaccard_components(documents)
    assert [row["component_id"] for row in expected] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        10,
        10,
        12,
        12,
        14,
        14,
    ]
    assert_rows(find_near_duplicate_groups(documents_df).drop("copy_of"), expected)


def test_large_group_verifies_few_candidates_per_member(spark, monkeypatch):
    base_words = random_words(200, 3)
    rng = random.Random(4)
    candidate_counts = []
    edits = [
        {rng.randrange(200): f"x{rng.randrange(3)}" for _ in range(2)}
        for _ in range(3000)
    ]
    texts = [
        " ".join(edit.get(position, word) for position, word in enumerate(base_words))
        for edit in edits
    ]
    texts += [random_text(50, 5)] * 3000 + [
        random_text(50, seed) for seed in range(10, 3010)
    ]
    original_verified = jaccard_join._HeavyLightJoin._verified

    def spy_verified(join, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verified(join, candidates_df)

    monkeypatch.setattr(jaccard_join._HeavyLightJoin, "_verified", spy_verified)
    deduplicated_df = drop_near_duplicates(
        table(spark, list(enumerate(texts))).withColumn("copy_of", F.lit("mine"))
    )
    assert deduplicated_df.columns == ["doc_id", "text", "copy_of"]
    assert sorted(row["doc_id"] for row in collect_rows(deduplicated_df)) == [
        0,
        3000,
        *range(6000, 9000),
    ]
    assert sum(candidate_counts) < 10 * 3000


def test_empty_table(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_size_boundary_minimises_estimated_cost():
    assert (
        cheapest_boundary([(3, 100, 30_000), (10, 100, 9_000), (100, 10, 2_000)]) == 10
    )
    assert cheapest_boundary([(50, 10, 1_000)]) == cheapest_boundary([]) == 0


def test_cost_model_chooses_subset_enumeration_for_long_posting_lists(
    spark, monkeypatch
):
    documents = [
        (doc_id, random_text(7, doc_id, vocabulary=16)) for doc_id in range(500)
    ]
    boundaries = []

    def spy_cheapest_boundary(costs):
        boundaries.append(cheapest_boundary(costs))
        return boundaries[-1]

    monkeypatch.setattr(jaccard_join, "cheapest_boundary", spy_cheapest_boundary)
    _, similarities = jaccard_similar_pairs(documents, size=1)
    duplicate_ids = {
        right_id
        for (_, right_id), similarity in similarities.items()
        if similarity == 1
    }
    actual = sorted(
        row[:2]
        for row in similar_pairs(
            table(spark, documents), shingle_words=1
        ).pairs.collect()
    )
    assert (
        min(boundaries) >= 2
        and actual == sorted(filter(duplicate_ids.isdisjoint, similarities))
        and len(actual) > 50
    )


def test_near_duplicates_query(spark):
    result_df = queries.near_duplicates(spark, data_folder())
    assert result_df.dtypes[:3] == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert_rows(
        result_df.drop("copy_of"),
        jaccard_components(read_fixture_rows("documents", "doc_id", "text")),
    )
