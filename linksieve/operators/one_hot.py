"""One-hot encoding of public suffixes over the vocabulary found in the input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from linksieve.errors import InputError
from linksieve.operators.columns import append_features, quoted
from linksieve.operators.domains import SuffixList
from linksieve.operators.joins import join_lookup
from linksieve.operators.legacy_lexical import with_host_parts
from linksieve.operators.ranking import number_rows
from linksieve.operators.sizing import fits_broadcast, text_bytes
from linksieve.sources.outputs import to_csv_line

TLD_COLUMN = "tld_column"


def is_suffix_flag(name: str) -> bool:
    """Whether a name is that of a 0/1 column of the encoding."""
    return name.startswith("tld_") and name not in (
        TLD_COLUMN,
        "tld_index",
        "tld_length",
    )


def with_tld_column(rows: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Add ``tld_column``, which is 'tld_' and the lower-cased suffix; null for an unparsable URL."""
    name = F.concat(F.lit("tld_"), F.lower("_suffix"))
    return append_features(
        with_host_parts(rows, suffixes), {"tld_column": name}, rows.columns
    )


@dataclass(frozen=True)
class TldVocabulary:
    """Every ``tld_column`` of an input with its ``tld_index``, the zero-based position in sorted order."""

    entries: DataFrame
    size: int
    measured_bytes: int

    @classmethod
    def fit(cls, named: DataFrame) -> TldVocabulary:
        """Gather the vocabulary of rows from :func:`with_tld_column`."""
        entries = number_rows(
            named.select("tld_column").dropna().distinct(), ["tld_column"], "tld_index"
        )
        size, measured_bytes = entries.agg(
            F.count("*"), text_bytes("tld_column")
        ).first()
        return cls(
            entries.withColumn("tld_index", F.col("tld_index").cast("int")),
            size,
            measured_bytes,
        )

    def index(self, named: DataFrame) -> DataFrame:
        """Add ``tld_index``, the sparse form of the encoding; null for a suffix outside the vocabulary."""
        if fits_broadcast(self.measured_bytes):
            return join_lookup(named, F.broadcast(self.entries), ["tld_column"], hot=())
        return join_lookup(named, self.entries, ["tld_column"])

    def names(self) -> list[str]:
        """The column names in index order. Wildcard rules let them grow with the data, so their size is checked."""
        if not fits_broadcast(self.measured_bytes):
            raise InputError(
                f"{self.size} suffixes do not fit into one header; ask for the sparse form"
            )
        return [
            name
            for _, name in sorted(
                self.entries.select("tld_index", "tld_column").collect()
            )
        ]


def one_hot_columns(indexed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``tld_column`` and ``tld_index`` by one 0/1 column for each name of the vocabulary."""
    kept = _passthrough_columns(indexed, names)
    flags = (
        f"int(tld_index <=> {index}) AS {quoted(name)}"
        for index, name in enumerate(names)
    )
    return indexed.selectExpr(*map(quoted, kept), *flags)


def one_hot_vector(named: DataFrame, names: Sequence[str], vector: str) -> DataFrame:
    """Add the flags of :func:`one_hot_columns` as one sparse MLlib vector, from ``tld_column`` and without a job."""
    indexer = StringIndexerModel.from_labels(
        list(names), TLD_COLUMN, "_tld_place", handleInvalid="keep"
    )
    indexed = indexer.transform(named)
    # Null and unknown suffixes get the last index, and so no flag.
    encoder = OneHotEncoder(inputCol="_tld_place", outputCol=vector, dropLast=True)
    return encoder.fit(indexed).transform(indexed).drop("_tld_place")


def one_hot_csv_lines(
    indexed: DataFrame, names: Sequence[str]
) -> tuple[StructType, DataFrame]:
    """The schema and the CSV lines of :func:`one_hot_columns`.

    The zeros of a line are two runs of text, which costs a hundredth of evaluating a column for each.
    """
    kept = _passthrough_columns(indexed, names)
    index = F.col("tld_index")
    zero = F.lit(",0")
    flags = F.concat(
        F.repeat(zero, index), F.lit(",1"), F.repeat(zero, len(names) - 1 - index)
    )
    line = F.concat(to_csv_line(kept), F.coalesce(flags, F.repeat(zero, len(names))))
    fields = [
        *(indexed.schema[name] for name in kept),
        *(StructField(name, IntegerType()) for name in names),
    ]
    return StructType(fields), indexed.select(line.alias("line"))


def _passthrough_columns(indexed: DataFrame, names: Sequence[str]) -> list[str]:
    replaced = {"tld_column", "tld_index", *names}
    return [name for name in indexed.columns if name not in replaced]
