"""Helpers for building and reading small test tables. All text is synthetic."""

import os
import random

import pyarrow.parquet as pq


def table(spark, rows, schema="doc_id bigint, text string", partitions=3):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), schema
    )


def random_words(count, seed, vocabulary=10**9):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count, seed, vocabulary=10**9):
    return " ".join(random_words(count, seed, vocabulary))


def data_folder(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_fixture_rows(table_name, *columns, folder=None):
    arrow_table = pq.read_table(
        os.path.join(folder or data_folder(), f"{table_name}.parquet"),
        columns=list(columns),
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
