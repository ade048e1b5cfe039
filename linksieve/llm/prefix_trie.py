"""Build a prefix trie over conversation turns and count the tokens saved by computing each prefix only once.

Each turn is encoded as a 16-byte big-endian id, and each conversation as the concatenation of its turn ids, so text is
never shuffled. Identical conversations are aggregated, and the distinct keys are sorted and split into equal-sized
runs. Each run is built into an adaptive radix tree in its own task, so a common first turn or longer prefix causes no
skew.

Because the runs are sorted, a node spans multiple runs only if it is a prefix of the key just before or just after a
run. Each task receives those two boundary keys and emits partial counts for such nodes, which are then summed.

Long conversations are split into segments to bound the size of a run. Later segments form separate subtrees. Their
totals are propagated to the preceding segments, and each subtree is then attached to the node where its preceding
segment ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linksieve.llm import radix_tree
from linksieve.llm.turn_keys import (
    HASH_BYTES,
    SEGMENT_KEY_COLUMNS,
    TURN_BYTES,
    chain_segment_keys,
    split_into_segments,
)
from linksieve.operators.joins import join_lookup
from linksieve.operators.ranking import number_rows
from linksieve.scratch import Workspace, workspace

_NODE_ID_BYTES = 16

_DESCENDANT_COUNT_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_COUNT_COLUMNS = ("n_convs", "n_ends", *_DESCENDANT_COUNT_COLUMNS)
_NODE_COLUMNS = (
    "node_id",
    "parent_id",
    "depth",
    "conv_id",
    "parent_conv_id",
    "tokens",
    *_COUNT_COLUMNS,
)
_PARTIAL_NODE_SCHEMA = pa.schema(
    {"run": pa.int64(), "is_shared": pa.bool_(), "above": pa.int64()}
    | dict.fromkeys(_NODE_COLUMNS, pa.int64())
    | dict.fromkeys(("node_id", "parent_id"), pa.binary())
)
_ID_RANGE_BITS = 14
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in ``nodes`` per distinct prefix. ``ends`` maps each ``conv_id`` to its last ``node_id``.

    A node's conversations are those that start with its prefix. The columns of ``nodes`` are:

    - ``node_id``, ``parent_id`` and ``depth``: the node, its parent and the number of turns in the prefix;
    - ``conv_id`` and ``parent_conv_id``: the minimum conversation id of the node and of its parent;
    - ``tokens``: the token count of the prefix's last turn;
    - ``n_convs``, ``n_ends`` and ``n_children``: the number of conversations, of those ending here, and of children;
    - ``n_leaves`` and ``saved_tokens``: subtree totals including the node. Each node saves ``(n_convs - 1) * tokens``.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        tokens: Column | None = None,
        run_length: int = 4096,
        segment_turns: int = 128,
    ) -> PrefixTrie:
        """Build the trie from a table of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

        ``conversations`` may supply additional ``conv_id`` values, which end at the root if they have no turns.
        ``tokens`` must depend only on role and text, and defaults to the text's UTF-8 byte length. Each task holds
        ``run_length`` segments of at most ``segment_turns`` turns, regardless of conversation length. Neither setting
        affects the counts.

        Every row is a turn, including duplicates. Turns are ordered by ``turn``, nulls first, with ties broken by turn
        id. A null role or text is treated as empty, null tokens as 0, and rows with a null ``conv_id`` are dropped.
        Each turn takes 16 bytes regardless of text length. The root has no parent, and is omitted if there are no
        conversations.
        """
        if min(run_length, segment_turns) < 1:
            raise ValueError("run_length and segment_turns must be at least 1")
        tokens = F.octet_length("text") if tokens is None else tokens
        with workspace(turns.sparkSession, "prefix-trie") as scratch:
            segments = split_into_segments(
                turns, conversations, tokens, segment_turns, scratch
            )
            if segments.where("above > 0").isEmpty():
                segments = segments.withColumn("continues", F.lit(False))
                nodes = _build_nodes(segments, run_length, scratch)
            else:
                segments = scratch.step(chain_segment_keys(segments))
                nodes = _build_chained_nodes(
                    segments, run_length, segment_turns, scratch
                )
            ends = segments.where("NOT continues").select(
                "conv_id", _last_node_id().alias("node_id")
            )
            return cls(
                scratch.result(nodes.select(*_NODE_COLUMNS)), scratch.result(ends)
            )

    def end_digests(self) -> DataFrame:
        """Hash the sorted, comma-separated ids of the conversations ending at each ``node_id`` into ``ends_sha256``.

        Ids are first concatenated within small ranges. These chunks are then hashed incrementally, so the full list is
        never held in memory.
        """
        by_id_range = self.ends.groupBy(
            "node_id", F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")
        )
        chunks = by_id_range.agg(
            F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
        )
        sorted_chunks = chunks.repartition("node_id").sortWithinPartitions(
            "node_id", "range"
        )
        return sorted_chunks.mapInArrow(
            _compute_digests, "node_id binary, ends_sha256 string"
        )


@dataclass(slots=True)
class _PartialNode:
    """One run's partial aggregate for a trie node. A node that spans multiple runs is owned by the first of them."""

    parent: _PartialNode | None
    node_id: bytes
    depth: int
    tokens: int
    is_owned: bool
    goes_on: bool
    conv_id: int | None = None
    above: int = 0
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    @property
    def is_shared(self) -> bool:
        return self.goes_on or not self.is_owned

    @property
    def parent_id(self) -> bytes | None:
        return self.parent and self.parent.node_id

    @property
    def parent_conv_id(self) -> int | None:
        """The parent's minimum ``conv_id``. If the parent spans multiple runs, this is None until they are merged."""
        return (
            self.parent.conv_id if self.parent and not self.parent.is_shared else None
        )

    def close(self) -> None:
        """Add this node's own counts to those accumulated from its children, and propagate the totals to its parent."""
        self.n_leaves += self.n_convs == 0 and not self.goes_on
        self.n_convs += self.n_ends
        self.saved_tokens += (self.n_convs - self.is_owned) * self.tokens
        if parent := self.parent:
            parent.conv_id = (
                self.conv_id
                if parent.conv_id is None
                else min(parent.conv_id, self.conv_id)
            )
            parent.above = self.above
            parent.n_convs += self.n_convs
            parent.n_children += self.is_owned
            parent.n_leaves += self.n_leaves
            parent.saved_tokens += self.saved_tokens


def _build_nodes(segments: DataFrame, run_length: int, scratch: Workspace) -> DataFrame:
    """Build trie nodes from segment keys. Any descendant counts on a segment are added to its last node."""
    descendant_sums = (
        F.sum(name if name in segments.columns else F.lit(0)).alias(name)
        for name in _DESCENDANT_COUNT_COLUMNS
    )
    conv_counts = F.count_if("continues").alias("n_convs"), F.count_if(
        ~F.col("continues")
    ).alias("n_ends")
    distinct_keys = segments.groupBy("key", "above").agg(
        F.min("conv_id").alias("conv_id"), *conv_counts, *descendant_sums
    )
    return _merge_partial_nodes(
        scratch.step(
            _build_partial_nodes(
                number_rows(scratch.step(distinct_keys), ["key"], "place"), run_length
            )
        )
    )


def _build_chained_nodes(
    segments: DataFrame, run_length: int, segment_turns: int, scratch: Workspace
) -> DataFrame:
    """Build the full trie from chained segments, in a number of steps that is independent of its depth.

    The totals of each later segment's subtree are attributed to the minimum ``conv_id`` of the subtree's root. That
    conversation passes through every ancestor of the subtree, so each ancestor receives the totals exactly once.
    """
    is_later_segment = F.col("above") > 0
    is_subtree_root = is_later_segment & (F.col("depth") == 1)
    subtree_totals = _build_nodes(
        segments.where(is_later_segment), run_length, scratch
    ).where(is_subtree_root)
    segment_totals = segments.select(*SEGMENT_KEY_COLUMNS).join(
        subtree_totals.select(*SEGMENT_KEY_COLUMNS, "n_leaves", "saved_tokens"),
        SEGMENT_KEY_COLUMNS,
        "left",
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("above"))
    descendants_window = bottom_up_window.rowsBetween(Window.unboundedPreceding, -1)
    descendant_counts = segment_totals.select(
        *SEGMENT_KEY_COLUMNS,
        F.lag("n_leaves")
        .over(bottom_up_window)
        .isNotNull()
        .cast("bigint")
        .alias("n_children"),
        *(
            F.coalesce(F.sum(name).over(descendants_window), F.lit(0)).alias(name)
            for name in ("n_leaves", "saved_tokens")
        ),
    )
    segments_with_counts = scratch.step(
        segments.join(descendant_counts, SEGMENT_KEY_COLUMNS)
    )
    first_nodes, later_nodes = (
        _build_nodes(segments_with_counts.where(condition), run_length, scratch)
        for condition in (~is_later_segment, is_later_segment)
    )
    nodes = scratch.step(first_nodes.union(later_nodes.where("depth > 0")))

    parent_ids = segments.select(
        "conv_id", F.col("above") + segment_turns, _last_node_id()
    ).toDF(*SEGMENT_KEY_COLUMNS, "parent_id")
    parents = nodes.where(F.col("depth") == segment_turns).select("node_id", "conv_id")
    subtree_roots = (
        nodes.where(is_subtree_root)
        .drop("parent_id", "parent_conv_id")
        .join(parent_ids, SEGMENT_KEY_COLUMNS)
    )
    attached_roots = join_lookup(
        subtree_roots, parents.toDF("parent_id", "parent_conv_id"), ["parent_id"]
    )
    return (
        nodes.where(~is_subtree_root)
        .unionByName(attached_roots)
        .withColumn("depth", F.col("above") + F.col("depth"))
    )


def _last_node_id() -> Column:
    return F.unhex(F.substring(F.sha2("key", 256), 1, 2 * _NODE_ID_BYTES))


def _build_partial_nodes(numbered_keys: DataFrame, run_length: int) -> DataFrame:
    """Build the partial nodes of every run. A run's first and last keys are also replicated to the adjacent runs."""

    def build_run(table: pa.Table) -> pa.Table:
        keys = table.sort_by("place").to_pylist()
        run = keys[0]["run"]
        prev_key = keys.pop(0)["key"] if keys[0]["place"] // run_length < run else None
        next_key = (
            keys.pop()["key"]
            if keys and keys[-1]["place"] // run_length > run
            else None
        )
        partials = _partial_nodes_for_run(keys, prev_key, next_key) if keys else []
        columns = {
            name: [getattr(partial, name) for partial in partials]
            for name in _PARTIAL_NODE_SCHEMA.names[1:]
        }
        return pa.table({"run": [run] * len(partials)} | columns, _PARTIAL_NODE_SCHEMA)

    run_ids = F.expr(
        f"sequence(greatest(place - 1, 0) div {run_length}, (place + 1) div {run_length})"
    )
    by_run = numbered_keys.withColumn("run", F.explode(run_ids)).groupBy("run")
    return by_run.applyInArrow(build_run, from_arrow_schema(_PARTIAL_NODE_SCHEMA))


def _partial_nodes_for_run(
    keys: list[dict], prev_key: bytes | None, next_key: bytes | None
) -> list[_PartialNode]:
    """Build the radix tree of a sorted run and emit a partial node at every turn boundary."""
    root = radix_tree.Node(b"")
    for row in keys:
        radix_tree.insert(root, row["key"], row)
    # Longest common prefix (LCP), in bytes, of the tree's leftmost and rightmost paths with the adjacent runs' keys.
    left_lcp = (
        -1
        if prev_key is None
        else radix_tree.common_prefix_length(prev_key, keys[0]["key"])
    )
    right_lcp = (
        -1
        if next_key is None
        else radix_tree.common_prefix_length(next_key, keys[-1]["key"])
    )

    partials = [
        _PartialNode(
            None,
            hashlib.sha256().digest()[:_NODE_ID_BYTES],
            0,
            0,
            left_lcp < 0,
            right_lcp >= 0,
        )
    ]
    stack = [(root, partials[0], hashlib.sha256(), b"", left_lcp, right_lcp)]
    while stack:
        node, partial, prefix_hash, remainder, left_lcp, right_lcp = stack.pop()
        path = remainder + node.path
        prefix_hash = prefix_hash.copy()
        for end in range(TURN_BYTES, len(path) + 1, TURN_BYTES):
            turn_id = path[end - TURN_BYTES : end]
            depth = partial.depth + 1
            prefix_hash.update(turn_id)
            node_id = prefix_hash.digest()[:_NODE_ID_BYTES]
            tokens = int.from_bytes(turn_id[HASH_BYTES:], "big")
            partial = _PartialNode(
                partial,
                node_id,
                depth,
                tokens,
                depth * TURN_BYTES > left_lcp,
                depth * TURN_BYTES <= right_lcp,
            )
            partials.append(partial)
        if node.value:
            for name in (*SEGMENT_KEY_COLUMNS, *_COUNT_COLUMNS):
                setattr(partial, name, node.value[name])
        children = node.below()
        remainder = path[len(path) - len(path) % TURN_BYTES :]
        for child in children:
            child_lcps = left_lcp if child is children[0] else -1, (
                right_lcp if child is children[-1] else -1
            )
            stack.append((child, partial, prefix_hash, remainder, *child_lcps))
    for partial in reversed(partials):
        partial.close()
    return partials


def _merge_partial_nodes(partials: DataFrame) -> DataFrame:
    """Merge the partial aggregates of nodes that span multiple runs, and fill in their children's ``parent_conv_id``.

    The join key includes the run to avoid skew: a node's children stay distributed over as many tasks as built them.
    """
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    bounds = (
        F.min("conv_id").alias("conv_id"),
        F.min("run").alias("run"),
        F.max("run").alias("last_run"),
    )
    by_node = partials.where("is_shared").groupBy(
        "node_id", "parent_id", "depth", "tokens"
    )
    shared_nodes = by_node.agg(F.max("above").alias("above"), *bounds, *sums)
    parents = shared_nodes.select(
        "node_id", F.explode(F.sequence("run", "last_run")), "conv_id"
    )

    local_nodes = partials.where("NOT is_shared")
    is_unresolved = F.expr("depth > 0 AND parent_conv_id IS NULL")
    children = (
        local_nodes.where(is_unresolved)
        .drop("is_shared", "parent_conv_id")
        .unionByName(shared_nodes.drop("last_run"))
    )
    resolved = children.join(
        parents.toDF("parent_id", "run", "parent_conv_id"), ["parent_id", "run"], "left"
    )
    return (
        local_nodes.where(~is_unresolved)
        .select("above", *_NODE_COLUMNS)
        .union(resolved.select("above", *_NODE_COLUMNS))
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterable[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256()
        for index, (_, ids) in enumerate(chunks):
            hasher.update(f"{',' if index else ''}{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        {"node_id": node_id, "ends_sha256": hash_chunks(chunks)}
        for node_id, chunks in groupby(rows, itemgetter(0))
    )
    while output_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(output_rows)
