"""Encode conversations as keys of concatenated fixed-width, big-endian turn ids, so that texts are never shuffled.

Long conversations are split into segments, so that no row, group or task holds an entire one. The first turn id of
each later segment is hashed with a digest of the preceding segments. Equal keys then imply equal conversation prefixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linksieve.operators.ranking import number_in_groups
from linksieve.scratch import Workspace

# A turn id is 12 bytes of the SHA-256 of its role and text, followed by its token count.
HASH_BYTES, TURN_BYTES = 12, 16
# A segment is identified by its conversation and the number of preceding turns.
SEGMENT_KEY_COLUMNS = ["conv_id", "above"]
_HEX_DIGITS_PER_LONG = 15


def split_into_segments(
    turns: DataFrame,
    conversations: DataFrame | None,
    tokens: Column,
    segment_turns: int,
    scratch: Workspace,
) -> DataFrame:
    """Split each ``conv_id`` into segments of ``segment_turns`` turns, each with a turn offset (``above``) and ``key``.

    A conversation that appears only in ``conversations`` gets a single segment with an empty key.
    """
    conv_id = F.col("conv_id").cast("bigint")
    rows = turns.select(conv_id, "turn", _turn_id(tokens).alias("id"))
    if conversations is not None:
        rows = rows.unionByName(
            conversations.select(conv_id).distinct(), allowMissingColumns=True
        )
    rows = scratch.step(
        rows.filter(F.col("conv_id").isNotNull()).withColumn(
            "is_no_turn", F.col("id").isNull()
        )
    )
    numbered = number_in_groups(
        rows, ["conv_id"], ["is_no_turn", "turn", "id"], "place"
    )
    turn_offset = F.expr(
        f"if(is_no_turn, 0, (place - 1) div {segment_turns} * {segment_turns})"
    ).alias("above")
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "id")))
    key = F.unhex(
        F.array_join(F.transform(sorted_turns, lambda turn: F.hex(turn.id)), "")
    )
    return scratch.step(numbered.groupBy("conv_id", turn_offset).agg(key.alias("key")))


def chain_segment_keys(segments: DataFrame) -> DataFrame:
    """Chain each later segment's ``key`` to all preceding segments, and flag whether the conversation ``continues``.

    The per-conversation window processes only a digest of each segment, not the full key.
    """
    digest = F.sha2(
        F.concat(F.unhex(F.lpad(F.hex("above"), 16, "0")), "key"), 256
    ).alias("digest")
    conv_window = Window.partitionBy("conv_id").orderBy("above")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    digest_parts = (
        F.substring("digest", start, _HEX_DIGITS_PER_LONG)
        for start in (1, 1 + _HEX_DIGITS_PER_LONG)
    )
    prefix_digest = F.concat_ws(
        ":",
        *(
            F.bit_xor(F.conv(part, 16, 10).cast("bigint")).over(preceding_window)
            for part in digest_parts
        ),
        "above",
    )
    continues = F.lead("above").over(conv_window).isNotNull()
    prefixes = segments.select(*SEGMENT_KEY_COLUMNS, digest).select(
        *SEGMENT_KEY_COLUMNS, prefix_digest.alias("stem"), continues.alias("continues")
    )

    chained_hash = F.sha2(
        F.concat(F.substring("key", 1, TURN_BYTES), F.col("stem").cast("binary")), 256
    )
    chained_key = F.concat(
        F.substring(F.unhex(chained_hash), 1, HASH_BYTES),
        F.substr("key", F.lit(HASH_BYTES + 1)),
    )
    key = F.when(F.col("above") > 0, chained_key).otherwise(F.col("key")).alias("key")
    return segments.join(prefixes, SEGMENT_KEY_COLUMNS).select(
        *SEGMENT_KEY_COLUMNS, key, "continues"
    )


def _turn_id(tokens: Column) -> Column:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    content_hash = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    token_count_hex = F.lpad(
        F.hex(F.coalesce(tokens.cast("bigint"), F.lit(0))),
        2 * (TURN_BYTES - HASH_BYTES),
        "0",
    )
    return F.unhex(
        F.concat(F.substring(content_hash, 1, 2 * HASH_BYTES), token_count_hex)
    )
