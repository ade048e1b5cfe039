import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linksieve.errors import InputError
from linksieve.llm.language_id import LanguageModel
from linksieve.llm.queries import read_table
from linksieve.scratch import ensure_shared_folder, store
from linksieve.sources import files
from tests.helpers import assert_rows, collect_rows
from tests.llm.brute_force import (
    contamination,
    jaccard_components,
    remove_repeated_spans,
    split_words,
)
from tests.llm.support import data_folder, read_fixture_rows, table

TOKEN_COLUMNS = ("token_ids", "n_tokens", "decodes_back")
PASSTHROUGH_COLUMNS = (
    "score",
    "lang_pred",
    "rest",
    "component_id",
    "n_words",
    "kept_text",
    "contaminated",
    "decoded_text",
)
COLLIDING_COLUMNS = (*PASSTHROUGH_COLUMNS, *TOKEN_COLUMNS)


def texts_by_doc_id(documents_df):
    return {
        row["doc_id"]: row["text"]
        for row in collect_rows(documents_df)
        if row["doc_id"] is not None
    }


@pytest.fixture(scope="module")
def stages(spark):
    """Return the input (fixture documents plus synthetic edge cases) followed by the output of each stage."""
    documents_df = read_table(spark, data_folder(), "documents")
    first_row = documents_df.orderBy("doc_id").first()
    long_text = " ".join(
        f"{word}{suffix}" for suffix in range(300) for word in first_row.text.split()
    )
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "1 2 3"),
        (-4, "qxz kjq wvx zzq " * 9),
        (-5, long_text),
        (None, first_row.text),
    ]
    extra_df = table(
        spark,
        [tuple(first_row), *((*row, None, None, None) for row in edge_cases)],
        documents_df.schema,
    )
    results = [
        documents_df.union(extra_df).withColumns(
            dict.fromkeys(COLLIDING_COLUMNS, F.lit("mine"))
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data_folder()), "stage"))
    return results


def test_intermediate_stages_preserve_input_columns(stages):
    for stage_df in stages[1:-1]:
        assert (
            stage_df.dtypes == stages[0].dtypes
            and stage_df.filter("doc_id IS NULL").count() == 1
        )
        assert [
            set(row) for row in stage_df.select(*COLLIDING_COLUMNS).distinct().collect()
        ] == [{"mine"}]


def test_language_filter_drops_only_unidentified_texts(stages):
    dropped_ids = texts_by_doc_id(stages[0]).keys() - texts_by_doc_id(stages[1]).keys()
    assert (
        dropped_ids >= {-1, -2, -3, -4}
        and -5 not in dropped_ids
        and len(dropped_ids) < 9
    )


def test_keeps_one_document_per_near_duplicate_group(stages):
    groups = jaccard_components(texts_by_doc_id(stages[1]).items())
    assert texts_by_doc_id(stages[2]).keys() == {row["component_id"] for row in groups}
    assert stages[2].count() == len(texts_by_doc_id(stages[2])) + 1 < len(groups)


def test_removes_repeated_passages(stages):
    before = texts_by_doc_id(stages[2])
    after = texts_by_doc_id(stages[3])
    expected = remove_repeated_spans(before.items())
    assert {doc_id: split_words(text) for doc_id, text in after.items()} == {
        doc_id: kept_words for doc_id, (_, kept_words) in expected.items() if kept_words
    }
    assert all(
        (after[doc_id] == before[doc_id]) == (n_words == len(kept_words))
        for doc_id, (n_words, kept_words) in expected.items()
        if kept_words
    )
    assert stages[3].filter("n_chars != length(text)").isEmpty()


def test_drops_contaminated_documents(stages):
    expected = contamination(
        texts_by_doc_id(stages[3]).items(),
        read_fixture_rows("benchmark", "item_id", "text"),
    )
    assert texts_by_doc_id(stages[4]).keys() == {
        row["doc_id"] for row in expected if not row["contaminated"]
    }
    assert any(row["contaminated"] for row in expected)


def test_tokenization_round_trips_every_text(stages):
    assert (
        stages[5]
        .filter("decodes_back AND n_tokens = size(token_ids) AND n_tokens > 0")
        .count()
        == stages[4].count()
    )
    assert stages[5].columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        *PASSTHROUGH_COLUMNS,
        *TOKEN_COLUMNS,
    ]
    assert [
        set(row) for row in stages[5].select(*PASSTHROUGH_COLUMNS).distinct().collect()
    ] == [{"mine"}]


def test_unlabelled_corpus_requires_saved_model(spark, tmp_path):
    labelled_df = read_table(spark, data_folder(), "documents")
    with pytest.raises(InputError, match="no model at"):
        corpus_pipeline.keep_identified(spark, labelled_df.drop("lang"), str(tmp_path))
    LanguageModel.fit(labelled_df).save(
        spark, str(tmp_path / corpus_pipeline.LANGUAGE_MODEL)
    )
    assert (
        corpus_pipeline.keep_identified(
            spark, labelled_df.drop("lang"), str(tmp_path)
        ).count()
        > 990
    )


def test_run_chains_stages_and_cleans_up_intermediate_output(spark, stages):
    existing_paths = set(files.list_folder(spark, ensure_shared_folder(spark)))
    result_df = corpus_pipeline.run(spark, data_folder())
    assert (
        len(set(files.list_folder(spark, ensure_shared_folder(spark))) - existing_paths)
        == 1
    )
    assert_rows(result_df, collect_rows(stages[5].filter("doc_id >= 0")))


def test_null_text_passes_through_stages_after_language_filter(spark):
    documents_df = table(
        spark,
        [(1, None, None, None, None)],
        read_table(spark, data_folder(), "documents").schema,
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        documents_df = stage(spark, documents_df, data_folder())
    assert_rows(
        documents_df,
        [{"doc_id": 1, "token_ids": [], "n_tokens": 0, "decodes_back": True}],
    )


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, data_folder(), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
