"""Corpus preprocessing: language filtering, near-duplicate and substring deduplication, decontamination, tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder. Its output is materialized
as Parquet and read by the next stage, so losing an executor only recomputes that executor's share of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.errors import InputError
from linksieve.llm.decontamination import find_contamination
from linksieve.llm.jaccard_join import drop_near_duplicates
from linksieve.llm.language_id import UNDETERMINED, LanguageModel
from linksieve.llm.queries import load_default_tokenizer, read_table
from linksieve.llm.substring_dedup import remove_repeated_passages
from linksieve.llm.tokenization import round_trip
from linksieve.operators.columns import quoted
from linksieve.operators.sizing import repartition_if_small
from linksieve.scratch import short_lived_results, workspace
from linksieve.sources import files

# Path of an optional saved LanguageModel, relative to the data folder.
LANGUAGE_MODEL = "language_model.parquet"
# A text matches no known language if none leads by this score and the best match needs one phrase per three bytes.
MIN_LANGUAGE_SCORE = 0.15
MAX_BITS_PER_BYTE = 8.0


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters (including null and empty texts) or match no known language.

    Uses the data folder's :data:`LANGUAGE_MODEL` if present, and otherwise trains a model on the ``lang`` column.
    Raises :class:`InputError` if there are texts to classify but no model or labels. Each text is classified in full
    and independently, so duplicate rows and nulls in other columns are preserved. A tie between languages does not
    drop a document. Extra columns pass through regardless of name, and empty input yields empty output.
    """
    predictions = _load_or_train_language_model(
        docs, f"{sf_dir.rstrip('/')}/{LANGUAGE_MODEL}"
    ).identify(_pack_columns(docs))
    is_known_language = (F.col("score") >= MIN_LANGUAGE_SCORE) | (
        F.col("bits_per_byte") < MAX_BITS_PER_BYTE
    )
    return _unpack_columns(
        predictions.filter((F.col("lang_pred") != UNDETERMINED) & is_known_language),
        docs.columns,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates (Jaccard similarity >= 0.75).

    Texts are compared without truncation. Duplicate rows are collapsed, and null ids and null or empty texts are kept.
    Extra columns pass through regardless of name, and empty input yields empty output.
    """
    return drop_near_duplicates(
        repartition_if_small(docs), threshold=0.75, shingle_words=5
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and drop documents that lose all their words.

    Texts are searched without truncation, and ``n_chars`` is recomputed for modified texts. Rows are deduplicated by
    id. Null ids and null or empty texts pass through unchanged, as do extra columns regardless of name. Empty input
    yields empty output.
    """
    is_modified = F.col("n_removed") > 0
    deduplicated = remove_repeated_passages(_pack_columns(docs), window_words=13)
    retained_docs = deduplicated.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(is_modified, F.length("kept_text")).otherwise(
        F.col("rest.n_chars")
    )
    return _unpack_columns(
        retained_docs, docs.columns, text=F.col("kept_text"), n_chars=n_chars
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Each text is checked in full and independently. All other rows pass through unchanged, including nulls, empty
    texts, duplicates and extra columns of any name. Empty input yields empty output.
    """
    flagged_docs = find_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark"), window_words=13
    )
    return _unpack_columns(flagged_docs.filter(~F.col("contaminated")), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip check ``decodes_back``.

    Existing columns with these three names are overwritten, and all others pass through. Each text is encoded in full
    and independently, so duplicate rows are preserved. Ties between BPE merges go to the leftmost. A null or empty
    text has no tokens, and empty input yields empty output.
    """
    token_columns = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("bigint"),
        "decodes_back": F.col("decoded_text") == F.coalesce("text", F.lit("")),
    }
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in ("text", *token_columns)
    ]
    return _unpack_columns(
        round_trip(_pack_columns(docs), load_default_tokenizer()),
        [*passthrough_columns, *token_columns],
        **token_columns,
    )


STAGES = [
    ("language_id", keep_identified),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the :data:`STAGES` to the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            with short_lived_results(spark):
                docs = scratch.step(stage(spark, docs, sf_dir))
        return scratch.result(final_stage(spark, docs, sf_dir))


def _load_or_train_language_model(docs: DataFrame, model_path: str) -> LanguageModel:
    if files.exists(docs.sparkSession, model_path):
        return LanguageModel.load(docs.sparkSession, model_path)
    model = LanguageModel.fit(
        docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None))
    )
    if (
        not len(model.automata)
        and not docs.filter(F.col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise InputError(
            f"No text has a lang to learn from, and there is no model at {model_path}"
        )
    return model


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``rest`` struct of all non-text columns, so operators cannot overwrite them."""
    passthrough_struct = F.struct(
        *(quoted(name) for name in docs.columns if name != "text")
    )
    return repartition_if_small(docs).select(
        "doc_id", "text", passthrough_struct.alias("rest")
    )


def _unpack_columns(
    rows: DataFrame, column_names: list[str], **overrides: Column
) -> DataFrame:
    columns = (
        {name: F.col("rest")[name] for name in column_names}
        | {"text": F.col("text")}
        | overrides
    )
    return rows.select(*(columns[name].alias(name) for name in column_names))
