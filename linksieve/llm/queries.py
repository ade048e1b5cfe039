"""Predefined queries. Each applies one operator to a full table in a data directory and summarises the output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.llm.decontamination import find_contamination
from linksieve.llm.exact_search import KdIndex
from linksieve.llm.jaccard_join import find_near_duplicate_groups
from linksieve.llm.kneser_ney import NgramModel
from linksieve.llm.language_id import LanguageModel
from linksieve.llm.licences import scan_licences
from linksieve.llm.nearest_neighbours import VectorIndex
from linksieve.llm.prefix_trie import PrefixTrie
from linksieve.llm.quality import classify_quality, filter_trusted_documents
from linksieve.llm.sharding import assign_shards
from linksieve.llm.substring_dedup import remove_repeated_passages
from linksieve.llm.tokenization import Tokenizer, decode, encode
from linksieve.llm.vector_shards import quantise
from linksieve.llm.whitening import Whitening
from linksieve.operators.sizing import repartition_if_small
from linksieve.sources.files import require_exists

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    require_exists(spark, path)
    return spark.read.parquet(path)


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50,257-token byte-level tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 neighbours by inner product for every twentieth embedding, quantised to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 64).alias("embedding")
    )
    return KdIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise the embeddings to steps of 1e-6 and whiten them so that their covariance is the identity matrix."""
    embeddings = repartition_if_small(read_table(spark, data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", quantise("embedding", 10**6).alias("embedding")
    )
    return Whitening.fit(vectors).transform(vectors).drop("embedding")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct conversation prefix and the number of tokens that sharing it would save."""
    return PrefixTrie.build(read_table(spark, data_dir, "conversations")).nodes


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(_texts(spark, data_dir), window_words=13)
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
        "removed_spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained with a third of the documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = LanguageModel.fit(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = model.identify(_texts(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component (Jaccard >= 0.75 on 5-word shingles)."""
    return find_near_duplicate_groups(
        _texts(spark, data_dir), threshold=0.75, shingle_words=5
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word windows that match benchmark items, and hash the matching item ids."""
    contamination = find_contamination(
        _texts(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window_words=13,
    )
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    items_sha256 = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and hashes of the token ids and decoded text."""
    tokenizer = load_default_tokenizer()
    return decode(encode(_texts(spark, data_dir), tokenizer), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model of the trusted documents, and flag it using per-language thresholds."""
    documents = repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    trusted = filter_trusted_documents(documents, read_table(spark, data_dir, "labels"))
    return classify_quality(documents, NgramModel.fit(trusted), trained_on=trusted)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards of nearly equal byte size."""
    return assign_shards(_texts(spark, data_dir), shards=24).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "tokens",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, their category and the ids of the matching sentences."""
    return scan_licences(_texts(spark, data_dir)).select(
        "doc_id", "licences", "licence_category", "sentence_ids"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
