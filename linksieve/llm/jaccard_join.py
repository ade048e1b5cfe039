"""Near-duplicate grouping with a size-aware heavy-light set similarity join (Deng, Tao and Li 2018).

With shingles ordered by ascending frequency, two similar sets must share two shingles within short prefixes. The join
finds such prefixes in two ways. A *light* (short) prefix is expanded into its two-shingle subsets, which serve as
join keys. A *heavy* prefix scans the posting list of each of its shingles. The boundary between the two is chosen to
minimize the estimated cost. Candidate pairs that pass the positional filter (they match early enough in both sets to
still reach the required overlap) are then verified against the full sets.

Identical sets are deduplicated first. When only the groups are needed, the join avoids enumerating the pairs within a
group by running twice. The first pass compares entries only with the head of each posting list, which connects most
of every group in linear time. The second pass uses the full lists to find all remaining links between groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linksieve.llm.corpus import Corpus
from linksieve.llm.shingle_sets import build_frequency_ordered_sets, compute_set_digests
from linksieve.operators.columns import filter_computed
from linksieve.operators.components import find_connected_components
from linksieve.operators.joins import hot_keys_from_counts, hot_keys, join_lookup
from linksieve.scratch import Workspace, workspace

_SUBSET_SIZE = 2
# Cost relative to scanning one posting: a subset is shuffled three times, whereas a posting is only compared.
_SUBSET_COST = 3
# All subsets of a prefix are built in a single array, so longer prefixes are heavy regardless of estimated cost.
_MAX_LIGHT_PREFIX_LENGTH = 256
_POSTING_COLUMNS = ("position", "size", "doc_id", "reach", "is_heavy")


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct sets, each identified by its minimum id, and every document's representative id.

    ``pairs`` has ``doc_id`` < ``other_id``, ``n_common`` and ``jaccard``; ``members`` has ``doc_id`` and ``copy_of``.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    boundary: int | None = None,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of``.

    Two documents are linked when the Jaccard similarity of their shingle sets is at least ``threshold`` (inclusive).
    Text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the minimum id in the connected
    component, and ``copy_of`` is the minimum id with an identical set. ``boundary`` overrides the cost model's
    maximum light prefix length and only affects performance.

    Null or blank text has an empty set and matches nothing. Rows with the same id count as one document (see
    :meth:`Corpus.of`), rows with a null id are dropped, and other columns are ignored. Memory usage grows only with
    the longest text. Empty input returns an empty DataFrame.
    """
    return _compute_groups(Corpus.of(documents), threshold, shingle_words, boundary)


def similar_pairs(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    boundary: int | None = None,
) -> SimilarPairs:
    """Return all pairs linked by :func:`find_near_duplicate_groups`. A group of n documents yields up to n^2/2."""
    with workspace(documents.sparkSession, "similar-pairs") as space:
        join = _HeavyLightJoin(
            Corpus.of(documents), threshold, shingle_words, boundary, space
        )
        return SimilarPairs(
            space.result(join.pairs()),
            space.result(join.members.select("doc_id", "copy_of")),
        )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved. Rows with the same id are deduplicated, and rows with a null id are kept.
    """
    corpus = Corpus.of(documents)
    duplicates = _compute_groups(corpus, threshold, shingle_words).filter(
        "doc_id != component_id"
    )
    return corpus.rows.join(
        duplicates, corpus.rows["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def cheapest_boundary(costs: Sequence[tuple[int, int, int]]) -> int:
    """Return the cheapest maximum light prefix length, given (length, prefix count, scan cost) for each length.

    A light prefix adds the cost of enumerating its subsets but avoids scanning the postings of other light prefixes.
    """
    if not costs:
        return 0
    lengths, prefix_counts, scan_costs = np.array(sorted(costs), float).T
    light_fraction = np.cumsum(lengths * prefix_counts) / (lengths @ prefix_counts)
    savings = light_fraction * np.cumsum(scan_costs) - _SUBSET_COST * np.cumsum(
        prefix_counts * lengths * (lengths - 1) / 2
    )
    return int(lengths[savings.argmax()]) if savings.max() > 0 else 0


def _compute_groups(
    corpus: Corpus, threshold: float, shingle_words: int, boundary: int | None = None
) -> DataFrame:
    with workspace(corpus.rows.sparkSession, "near-duplicates") as space:
        join = _HeavyLightJoin(corpus, threshold, shingle_words, boundary, space)
        skewed_keys = hot_keys_from_counts(join.originals, ["copy_of"], F.col("copies"))
        groups = join_lookup(
            join.members,
            join.roots().toDF("copy_of", "root"),
            ["copy_of"],
            hot=skewed_keys,
        )
        return space.result(
            groups.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(root, copy_of) AS component_id",
                "copy_of",
            )
        )


def _mark_exact_duplicates(digests: DataFrame) -> DataFrame:
    counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    joined = join_lookup(
        digests,
        counts,
        ["digest"],
        hot=hot_keys_from_counts(counts, ["digest"], F.col("copies")),
    )
    return joined.selectExpr(
        "doc_id", "size", "if(size > 0, first, doc_id) AS copy_of", "copies"
    )


def _ceil_fraction(share: Fraction, size: Column) -> Column:
    """Compute ``ceil(share * size)`` using exact integer arithmetic."""
    return F.call_function(
        "div",
        size * share.numerator + (share.denominator - 1),
        F.lit(share.denominator),
    )


def _estimate_head_scan_costs(postings: DataFrame) -> DataFrame:
    """Return the posting lists that contain multiple sets, with the cost of scanning only the head of each."""
    list_stats = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("entries"))
        .filter("entries > 1")
    )
    return list_stats.selectExpr(
        "*",
        "0 AS least_size",
        "bigint(NULL) AS main_group",
        "1 AS main_cost",
        "1 AS cost",
    )


def _estimate_cross_group_scan_costs(postings: DataFrame) -> DataFrame:
    """Return the posting lists that span multiple groups, with their scan costs.

    ``main_cost`` applies to members of a list's largest group and ``cost`` to all others. ``least_size`` is the
    minimum size of a set that can be the smaller side of a pair.
    """
    group_stats = postings.groupBy("shingle", "group").agg(
        F.count("*").alias("entries"),
        F.expr("count_if(reach >= size) AS indexed"),
        F.expr("min(size) FILTER (WHERE reach_as_second >= size) AS least_size"),
    )
    list_stats = group_stats.groupBy("shingle").agg(
        F.count("*").alias("groups"),
        F.sum("entries").alias("entries"),
        F.min("least_size").alias("least_size"),
        F.max_by("group", "indexed").alias("main_group"),
        (F.sum("indexed") - F.max("indexed")).alias("main_cost"),
        F.sum("indexed").alias("cost"),
    )
    return list_stats.filter("groups > 1 AND least_size IS NOT NULL")


class _HeavyLightJoin:
    """Similarity self-join over the distinct shingle sets of a corpus."""

    def __init__(
        self,
        corpus: Corpus,
        threshold: float,
        shingle_words: int,
        boundary: int | None,
        space: Workspace,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self.similarity = Fraction(threshold).limit_denominator(10**6)
        self.boundary = boundary
        self.space = space
        self.members = space.step(
            _mark_exact_duplicates(
                space.step(compute_set_digests(corpus, shingle_words))
            )
        )
        self.originals = self.members.filter("doc_id = copy_of AND size > 0")
        self.sets = space.step(
            build_frequency_ordered_sets(
                corpus, self.originals, shingle_words, self.similarity
            )
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs, using a single pass that treats each set as its own group."""
        postings = self._postings(self.sets.withColumn("group", F.col("doc_id")))
        links = self._links(
            self._prefixes(postings, _estimate_cross_group_scan_costs(postings)),
            self._meet_other_groups,
        )
        return links.selectExpr(
            "least(group, other_group) AS doc_id",
            "greatest(group, other_group) AS other_id",
            "n_common",
            "jaccard",
        )

    def roots(self) -> DataFrame:
        """Map each non-root ``node`` to its ``root``, the minimum id in its connected component."""
        initial_postings = self._postings(
            self.sets.withColumn("group", F.col("doc_id"))
        )
        initial_roots = self._roots_of(
            self._links(
                self._prefixes(
                    initial_postings, _estimate_head_scan_costs(initial_postings)
                ),
                self._meet_heads,
            )
        )

        grouped = self.sets.join(initial_roots.toDF("doc_id", "root"), "doc_id", "left")
        postings = self._postings(
            grouped.withColumn("group", F.coalesce("root", "doc_id"))
        )
        merged_roots = self._roots_of(
            self._links(
                self._prefixes(postings, _estimate_cross_group_scan_costs(postings)),
                self._meet_other_groups,
            )
        )

        remapped = join_lookup(
            initial_roots, merged_roots.toDF("root", "new_root"), ["root"]
        )
        return remapped.select(
            "node", F.coalesce("new_root", "root").alias("root")
        ).union(merged_roots)

    def _roots_of(self, links: DataFrame) -> DataFrame:
        return find_connected_components(
            links.select("group", "other_group"), self.space
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Explode each prefix into one row per ``shingle``, with ``position`` offset by the unshared shingle count."""
        prefix_length = (
            F.size("shared")
            - _ceil_fraction(self.similarity, F.col("size"))
            + _SUBSET_SIZE
        )
        prefix = F.posexplode(F.slice("shared", 1, prefix_length.cast("int"))).alias(
            "place", "shingle"
        )
        unshared_count = (F.col("size") - F.size("shared")).alias("unshared")
        return (
            sets.select("*", unshared_count)
            .select("doc_id", "group", "size", "unshared", prefix)
            .selectExpr(
                "shingle", "doc_id", "group", "size", "unshared + place AS position"
            )
            .withColumns(
                {"reach": self._reach(), "reach_as_second": self._reach(earlier=1)}
            )
        )

    def _reach(self, earlier: int = 0) -> Column:
        """Return the maximum size of a matching set, given ``earlier`` shared shingles before this position."""
        max_overlap = F.col("size") - F.col("position") + earlier
        factor = 1 + 1 / self.similarity
        return F.call_function(
            "div", max_overlap * factor.numerator, F.lit(factor.denominator)
        ) - F.col("size")

    def _links(
        self, prefixes: DataFrame, match_entries: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return pairs of groups with similar sets, using ``match_entries`` to pair entries within each list."""
        matches = match_entries(self._entries(prefixes)).filter(
            "reach >= other.size AND other.reach >= size"
        )
        candidates = matches.selectExpr(
            "doc_id",
            "group",
            "size",
            "other.doc_id AS other_id",
            "other_group",
            "other.size AS other_size",
        )
        return self._verified(self.space.step(candidates.distinct()))

    def _prefixes(self, postings: DataFrame, list_stats: DataFrame) -> DataFrame:
        """Restrict each ``prefix`` to the shingles in ``list_stats`` and sum their scan costs."""
        list_stats = self.space.step(list_stats)
        skewed_keys = hot_keys_from_counts(list_stats, ["shingle"], F.col("entries"))
        filtered = join_lookup(
            postings, list_stats, ["shingle"], "inner", skewed_keys
        ).filter("reach_as_second >= least_size")
        prefix = F.sort_array(F.collect_list(F.struct("position", "shingle")))
        cost = F.when(
            F.col("group") == F.col("main_group"), F.col("main_cost")
        ).otherwise(F.col("cost"))
        per_set = filtered.groupBy("doc_id", "group", "size")
        return self.space.step(
            per_set.agg(prefix.alias("prefix"), F.sum(cost).alias("scan_cost"))
        )

    def _entries(self, prefixes: DataFrame) -> DataFrame:
        """Build the inverted index entries: one per prefix shingle, plus one per subset for light prefixes."""
        prefix, length = F.col("prefix"), F.size("prefix")
        boundary = self.boundary
        if boundary is None:
            by_length = prefixes.filter(length <= _MAX_LIGHT_PREFIX_LENGTH).groupBy(
                length
            )
            boundary = cheapest_boundary(
                by_length.agg(F.count("*"), F.sum("scan_cost")).collect()
            )
        # A set that can match on a single shingle could be missed by the subset join, so it must be heavy.
        is_heavy = (length > boundary) | (
            _ceil_fraction(self.similarity, F.col("size")) < _SUBSET_SIZE
        )

        def build_entry(*subset: Column) -> Column:
            key = F.xxhash64(*(item["shingle"] for item in subset)).alias("key")
            return F.struct(
                key,
                F.lit(len(subset)).alias("shingles"),
                subset[0]["position"].alias("position"),
            )

        def build_subset_entries(first: Column, index: Column) -> Column:
            return F.transform(
                F.slice(prefix, index + 2, length),
                lambda second: build_entry(first, second),
            )

        shingle_entries = F.transform(prefix, lambda item: build_entry(item))
        entries = F.when(is_heavy, shingle_entries).otherwise(
            F.concat(
                shingle_entries, F.flatten(F.transform(prefix, build_subset_entries))
            )
        )
        sets = prefixes.withColumns({"is_heavy": is_heavy, "entries": entries})
        exploded = sets.select(
            "doc_id", "group", "size", "is_heavy", F.inline("entries")
        )
        return exploded.withColumn("reach", self._reach())

    def _meet_heads(self, entries: DataFrame) -> DataFrame:
        """Pair each entry with its list's head: the set with the fewest rarer shingles, and so the most typical."""
        head = F.min(
            F.struct(
                F.struct(*_POSTING_COLUMNS).alias("other"),
                F.col("group").alias("other_group"),
            )
        ).alias("head")
        heads = (
            entries.filter("is_heavy OR shingles > 1")
            .groupBy("key")
            .agg(head)
            .select("key", "head.*")
        )
        return join_lookup(entries, heads, ["key"], "inner").filter(
            "group != other_group"
        )

    def _meet_other_groups(self, entries: DataFrame) -> DataFrame:
        """Pair each entry with the smaller sets in its posting list that are within its size bound.

        Entries are joined to per-group bounds first, which skips their own group and any group outside the bound.
        """
        other = F.struct(*_POSTING_COLUMNS).alias("other")
        # The larger set of a pair probes the index, so only index entries that can match a set of their own size.
        indexed = entries.filter("reach >= size").select(
            "key", F.col("group").alias("other_group"), other
        )
        group_bounds = indexed.groupBy("key", "other_group").agg(
            F.min("other.size").alias("least_size"),
            F.max("other.reach").alias("most_reach"),
        )
        skewed_keys = hot_keys(entries, ["key"], ["key", "group"])
        candidate_groups = join_lookup(
            entries, group_bounds, ["key"], "inner", skewed_keys
        ).filter(
            "group != other_group AND reach >= least_size AND size BETWEEN least_size AND most_reach"
        )
        matches = join_lookup(
            indexed, candidate_groups, ["key", "other_group"], "inner", skewed_keys
        )
        is_smaller = F.struct("other.size", "other.doc_id") < F.struct("size", "doc_id")
        return matches.filter(is_smaller).filter(
            "is_heavy OR other.is_heavy OR shingles > 1"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        skewed_keys = hot_keys(candidates, ["doc_id"], ["other_id"])
        sets = self.sets.select("doc_id", "shared")
        pairs = join_lookup(
            candidates,
            sets.toDF("other_id", "other_shared"),
            ["other_id"],
            "inner",
            skewed_keys,
        )
        pairs = join_lookup(pairs, sets, ["doc_id"], "inner", skewed_keys)
        overlap = F.col("n_common")
        size = F.col("size")
        other_size = F.col("other_size")
        with_overlap = pairs.withColumn(
            "n_common",
            F.size(F.array_intersect("shared", "other_shared")).cast("bigint"),
        )
        links = filter_computed(
            with_overlap,
            overlap >= _ceil_fraction(self.similarity, size + other_size - overlap),
        )
        jaccard = (overlap / (size + other_size - overlap)).alias("jaccard")
        return self.space.step(links.select("group", "other_group", overlap, jaccard))
