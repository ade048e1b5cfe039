import pytest
from pyspark.sql import functions as F

from linksieve.llm import queries
from linksieve.llm.decontamination import find_contamination, winnow
from linksieve.llm.words import WHITESPACE_SPLIT_TABLE, WordBatch
from linksieve.operators.joins import join_lookup
from tests.helpers import assert_rows, physical_plan
from tests.llm.brute_force import contamination
from tests.llm.support import (
    data_folder,
    read_fixture_rows,
    random_text,
    random_words,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"
PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "max_broadcast_bytes", [10**7, -1], ids=["broadcast", "shuffle"]
)


def test_winnowing_selects_sparse_fingerprints_covering_every_window():
    positions, _ = winnow(
        WordBatch.split([random_text(5000, 0).encode()], WHITESPACE_SPLIT_TABLE), 13
    )
    assert len(positions) < 0.3 * 5000 and max(positions[1:] - positions[:-1]) <= 7


@PARAMETRIZE_JOIN_STRATEGIES
def test_matches_brute_force_on_random_text(spark, max_broadcast_bytes):
    items = [(n, random_text(n, n, vocabulary=2 if n > 6 else 5)) for n in range(40)]
    documents = [
        (n, random_text(n, n + 0.5, vocabulary=2 if n % 4 else 5)) for n in range(150)
    ]
    result_df = find_contamination(
        table(spark, documents),
        table(spark, items, ITEMS_SCHEMA),
        13,
        5,
        max_broadcast_bytes,
    )
    assert_rows(result_df.drop("text"), contamination(documents, items))


@PARAMETRIZE_JOIN_STRATEGIES
def test_edge_case_rows(spark, max_broadcast_bytes):
    question = random_words(13, 1)
    items = [
        (2, " ".join(question)),
        (10, ", ".join(question)),
        (10, ", ".join(question)),
        (None, "Café au-lait"),
    ]
    items += [(3, None), (4, "?!"), (5, "a " * 3000)]
    texts = [
        None,
        "",
        "...",
        "-".join(question).upper(),
        " ".join(question[:12]),
        "CAFé au_lait",
        "CAFÉ au lait",
    ]
    # 13 of 260 words is exactly the 5% contamination threshold.
    texts += [
        f"{random_text(size, 2)} {' '.join(question)}" for size in (247, 248, 200_000)
    ] + ["a " * 30_000]
    documents = [*enumerate(texts), (3, texts[3]), (None, texts[5])]
    documents_df = table(spark, documents).withColumns(
        {"found": F.lit("mine"), "N_HIT": F.lit(None)}
    )
    result_df = find_contamination(
        documents_df,
        table(spark, items, ITEMS_SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "found",
        "n_words",
        "hit_words",
        "item_ids",
        "n_hit",
        "contaminated",
    ]
    expected = [row | {"found": "mine"} for row in contamination(documents, items)]
    assert [row["doc_id"] for row in expected if row["contaminated"]] == [
        3,
        5,
        7,
        10,
        3,
        None,
    ]
    assert_rows(result_df.drop("text"), expected)


@PARAMETRIZE_JOIN_STRATEGIES
def test_empty_tables(spark, max_broadcast_bytes):
    for documents, items in (([], [(1, "a")]), ([(1, "a")], [])):
        result_df = find_contamination(
            table(spark, documents),
            table(spark, items, ITEMS_SCHEMA),
            13,
            5,
            max_broadcast_bytes,
        )
        assert_rows(result_df.drop("text"), contamination(documents, items))


def test_template_shared_by_all_items_does_not_cause_join_explosion(spark, monkeypatch):
    template, join_row_counts = random_text(15, 0), []
    items = [(n, f"{template} {random_text(5, n + 1)}") for n in range(300)]
    documents = [(n, f"{random_text(3, -n - 0.5)} {template}") for n in range(200)]

    def join_lookup_spy(*args, **kwargs):
        joined_df = join_lookup(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr("linksieve.llm.decontamination.join_lookup", join_lookup_spy)
    result_df = find_contamination(
        table(spark, documents),
        table(spark, items, ITEMS_SCHEMA),
        max_broadcast_bytes=-1,
    )
    assert_rows(result_df.drop("text"), contamination(documents, items))
    assert max(join_row_counts) < 20 * len(documents)


def test_benchmark_contamination_query(spark, monkeypatch):
    monkeypatch.setattr("linksieve.operators.sizing.SMALLEST_SPLIT_BYTES", 0)
    result_df = queries.benchmark_contamination(spark, data_folder())
    assert result_df.columns == [
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + [
        "string",
        "boolean",
    ]
    assert "Exchange" not in physical_plan(result_df)
    expected = contamination(
        read_fixture_rows("documents", "doc_id", "text"),
        read_fixture_rows("benchmark", "item_id", "text"),
    )
    assert any(row["contaminated"] for row in expected)
    assert_rows(result_df, expected)
