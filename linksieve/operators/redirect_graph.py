"""The redirect graph of registered domains: connected components and shortest paths to malicious domains.

Each iteration is materialized to shared storage, and the edges of high-degree vertices are salted to handle skew.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.functions.text import to_flag
from linksieve.operators.columns import filter_computed
from linksieve.operators.components import find_connected_components
from linksieve.operators.domains import SuffixList, with_probe_keys, with_address_domain
from linksieve.operators.joins import hot_keys, join_lookup
from linksieve.operators.sizing import fits_broadcast, text_bytes
from linksieve.scratch import Workspace, workspace

# Known paths are a union of one DataFrame per iteration. Compact it at this interval to keep query plans small.
_PASSES_PER_FOLD = 32


def build_redirect_edges(responses_df: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Return distinct ``(origin, target)`` edges between lowercase domains from the redirects of error-free fetches."""
    source_urls = F.col("hops.url")
    target_urls = F.array_append(
        F.slice(source_urls, 2, F.size(source_urls)), F.col("final_url")
    )
    hops_df = (
        responses_df.filter(F.col("error_kind").isNull() & (F.size(source_urls) > 0))
        .select(
            F.inline(F.arrays_zip(source_urls, target_urls)).alias(
                "sent_from", "sent_to"
            )
        )
        .transform(with_address_domain, F.col("sent_from"), suffixes, "origin")
        .transform(with_address_domain, F.col("sent_to"), suffixes, "target")
    )
    edges_df = hops_df.select(
        F.lower("origin").alias("origin"), F.lower("target").alias("target")
    )
    return filter_computed(edges_df, F.col("origin") != F.col("target")).distinct()


def domain_groups(edges_df: DataFrame) -> DataFrame:
    """Return each domain's group key, group size and degree (``neighbours``).

    Groups are the connected components of the undirected graph, keyed by their lexicographically smallest domain.
    """
    undirected_df = edges_df.select(
        F.greatest("origin", "target").alias("high"),
        F.least("origin", "target").alias("low"),
    )
    with workspace(edges_df.sparkSession, "domain-groups") as space:
        distinct_edges_df = space.step(undirected_df.distinct())
        roots_df = find_connected_components(distinct_edges_df, space).toDF(
            "domain", "root"
        )
        degrees_df = (
            distinct_edges_df.select(F.explode(F.array("high", "low")).alias("domain"))
            .groupBy("domain")
            .count()
        )
        members_df = degrees_df.join(roots_df, "domain", "left").select(
            "domain",
            F.coalesce("root", "domain").alias("group_key"),
            F.col("count").alias("neighbours"),
        )
        sizes_df = roots_df.groupBy(F.col("root").alias("group_key")).agg(
            (F.count("*") + 1).alias("group_size")
        )
        groups_df = join_lookup(
            members_df, sizes_df, ["group_key"], hot=hot_keys(roots_df, ["root"])
        )
        return space.result(
            groups_df.select("domain", "group_key", "group_size", "neighbours")
        )


def find_malicious_domains(cleaned_df: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Return each ``domain`` whose cleaned URLs all have label 1."""
    is_malicious = (F.col("label") == 1) & F.col("domain_key").isNotNull()
    by_domain = with_probe_keys(cleaned_df, suffixes).groupBy(
        F.col("domain_key").alias("domain")
    )
    return (
        by_domain.agg(F.bool_and(is_malicious).alias("is_malicious"))
        .filter("is_malicious")
        .select("domain")
    )


def risk_distances(edges_df: DataFrame, malicious_df: DataFrame) -> DataFrame:
    """Return each domain's nearest malicious domain and the hop count to it, or nulls if none is reachable.

    Ties go to the lexicographically smallest domain. Non-branching chains are first collapsed into single edges,
    in about log n iterations for n redirects. The edges are then materialized once, and each further iteration
    relaxes only the edges into the frontier: the domains whose path improved in the previous iteration.
    """
    with workspace(edges_df.sparkSession, "risk-distances") as space:
        edges_df = space.step(edges_df)
        domains_df = edges_df.select(
            F.explode(F.array("origin", "target")).alias("domain")
        ).distinct()
        destinations_df = space.step(
            domains_df.join(malicious_df, "domain", "left_semi")
        )
        # Outgoing edges of a malicious domain are never part of a shortest path.
        pruned_edges_df = edges_df.join(
            destinations_df.toDF("origin"), "origin", "left_anti"
        )
        paths_df = _find_shortest_paths(
            _collapse_chains(pruned_edges_df, space), destinations_df, space
        )
        return space.result(
            domains_df.join(paths_df, "domain", "left").select("domain", "way.*")
        )


def _collapse_chains(edges_df: DataFrame, space: Workspace) -> DataFrame:
    """Collapse non-branching chains into weighted ``(origin, target, length)`` edges.

    Each edge is extended while its target has exactly one outgoing edge, not counting the reverse edge.
    """
    origin = F.col("origin")
    min_successor = F.col("first_exit")
    max_successor = F.col("last_exit")
    successors_df = edges_df.groupBy(origin.alias("target")).agg(
        F.min("target").alias("first_exit"),
        F.max("target").alias("last_exit"),
        F.count("*").alias("exits"),
    )
    has_one_successor = (
        F.col("exits") - to_flag((min_successor == origin) | (max_successor == origin))
        == 1
    )
    next_edge = F.when(
        has_one_successor,
        F.array(
            "target",
            F.when(min_successor == origin, max_successor).otherwise(min_successor),
        ),
    )
    paths_df = join_lookup(edges_df, successors_df, ["target"]).select(
        F.array(origin, "target").alias("link"),
        "target",
        F.lit(1).alias("length"),
        next_edge.alias("next"),
    )
    paths_df, completed_dfs = space.step(paths_df), []
    # Pointer jumping: each iteration doubles the length of the open paths. If none completes, the rest are cyclic.
    while True:
        counts = dict(paths_df.groupBy(F.col("next").isNull()).count().collect())
        completed_dfs.append(paths_df.filter("next IS NULL"))
        if len(counts) < 2:
            return reduce(DataFrame.union, completed_dfs).selectExpr(
                "link[0] AS origin", "target", "length"
            )
        extensions_df = reduce(DataFrame.union, completed_dfs[:-1], paths_df).toDF(
            "next", "end", "further", "after"
        )
        joined_df = join_lookup(
            paths_df.filter("next IS NOT NULL"), extensions_df, ["next"], "inner"
        )
        paths_df = space.step(
            joined_df.selectExpr(
                "link", "end AS target", "length + further AS length", "after AS next"
            )
        )


def _find_shortest_paths(
    edges_df: DataFrame, destinations_df: DataFrame, space: Workspace
) -> DataFrame:
    """Return the shortest path for each ``domain`` that reaches a destination, as a (distance, destination) ``way``."""
    frontier_df = known = destinations_df.selectExpr(
        "domain", "struct(0 AS distance, domain AS nearest_malicious) AS way"
    )
    hot_targets = hot_keys(edges_df, ["target"])
    for iteration in count(1):
        frontier_bytes = frontier_df.agg(
            text_bytes(F.concat("domain", "way.nearest_malicious"))
        ).first()[0]
        if not frontier_bytes:
            break
        targets_df = frontier_df.withColumnRenamed("domain", "target")
        if fits_broadcast(frontier_bytes):
            frontier_edges_df = edges_df.join(F.broadcast(targets_df), "target")
        else:
            frontier_edges_df = join_lookup(
                edges_df, targets_df, ["target"], "inner", hot_targets
            )
        frontier_df = space.step(_improvements(frontier_edges_df, known))
        known = known.union(frontier_df)
        if iteration % _PASSES_PER_FOLD == 0:
            known = space.step(_min_path_per_domain(known))
    return _min_path_per_domain(known)


def _improvements(followed: DataFrame, known: DataFrame) -> DataFrame:
    """Relax the ``followed`` edges and return the paths that improve on every ``known`` path from the same origin."""
    extended_path = F.col("way").withField(
        "distance", F.col("way.distance") + F.col("length")
    )
    candidates_df = _min_path_per_domain(
        followed.select(F.col("origin").alias("domain"), extended_path.alias("way"))
    )
    is_dominated = (F.col("domain") == F.col("known_domain")) & (
        F.col("known_way") <= F.col("way")
    )
    return candidates_df.join(
        known.toDF("known_domain", "known_way"), is_dominated, "left_anti"
    )


def _min_path_per_domain(paths_df: DataFrame) -> DataFrame:
    return paths_df.groupBy("domain").agg(F.min("way").alias("way"))
