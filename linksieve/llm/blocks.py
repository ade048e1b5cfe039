"""Shuffle small entries as compressed blocks.

One Spark row per shingle or window would be several times larger than its data. Instead, each task packs all of a
batch's entries for one bucket into a single row. With millions of buckets those blocks would be nearly empty, so
entries are then shuffled in two or three hops, each of which narrows the range of buckets that a block covers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from linksieve.llm.arrays import lengths_to_offsets, find_runs

BLOCK_SCHEMA = "bucket int, numbers binary, payload binary"
MAX_FAN_OUT = 4096

Blocks = pa.Table | pa.RecordBatch


@dataclass(frozen=True)
class Exchange:
    """A shuffle plan that routes entries to buckets. Each entry has one 64-bit value per column and an optional payload.

    ``widths`` holds the number of adjacent buckets that share a block at each hop.
    """

    columns: int
    widths: tuple[int, ...]

    @classmethod
    def to(cls, num_buckets: int, columns: int) -> Exchange:
        """Create an exchange with the fewest hops needed for ``num_buckets``."""
        num_hops = max(math.ceil(math.log(num_buckets, MAX_FAN_OUT)), 1)
        fan_out = math.ceil(num_buckets ** (1 / num_hops))
        return cls(
            columns,
            tuple(
                fan_out**remaining_hops for remaining_hops in reversed(range(num_hops))
            ),
        )

    def pack(
        self,
        bucket_ids: np.ndarray,
        columns: Sequence[np.ndarray],
        payloads: Sequence[bytes] = (),
        hop: int = 0,
    ) -> pa.RecordBatch:
        """Pack entries into blocks. The first column is delta-encoded, so sorting by it improves compression."""
        if self.widths[hop] == 1:
            return _compress_blocks(bucket_ids, columns, payloads)
        bucket_offsets = bucket_ids % self.widths[hop]
        payload_lengths = (
            np.fromiter(map(len, payloads), np.int64)
            if payloads
            else np.zeros_like(bucket_offsets)
        )
        return _compress_blocks(
            bucket_ids - bucket_offsets,
            (*columns, bucket_offsets, payload_lengths),
            payloads,
        )

    def grouped(self, blocks_df: DataFrame) -> GroupedData:
        """Shuffle packed blocks through the remaining hops and group them by bucket."""
        for hop, width in enumerate(self.widths[:-1], start=1):
            # Salt each range of ``width`` buckets into ``width`` groups, so no group is larger than a bucket.
            salted_groups = blocks_df.withColumn(
                "lane", F.spark_partition_id() % width
            ).groupBy("bucket", "lane")
            blocks_df = salted_groups.applyInArrow(self._relay(hop), BLOCK_SCHEMA)
        return blocks_df.groupBy("bucket")

    def numbers(self, blocks: Blocks) -> np.ndarray:
        """Decode a bucket's blocks into a signed integer matrix of shape ``(columns, entries)``."""
        return _decode_numbers(blocks, self.columns)

    @staticmethod
    def payloads(blocks: Blocks) -> bytes:
        """Return the concatenated payloads, in the same entry order as :meth:`numbers`."""
        return b"".join(_decompress_column(blocks["payload"]))

    def _relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        def repack(blocks: pa.Table) -> pa.Table:
            values = _decode_numbers(blocks, self.columns + 2)
            data = self.payloads(blocks)
            order = np.argsort(values[0])
            offsets = lengths_to_offsets(values[-1]).tolist()
            payloads = (
                [data[offsets[index] : offsets[index + 1]] for index in order.tolist()]
                if data
                else ()
            )
            *columns, bucket_offsets, _ = values[:, order]
            return pa.table(
                self.pack(
                    blocks["bucket"][0].as_py() + bucket_offsets, columns, payloads, hop
                )
            )

        return repack


def _compress_blocks(
    buckets: np.ndarray, columns: Sequence[np.ndarray], payloads: Sequence[bytes]
) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    values = np.stack([column[order].astype("<i8", copy=False) for column in columns])
    payloads = [payloads[index] for index in order.tolist()] if payloads else []
    compress = zstandard.ZstdCompressor(level=1).compress
    starts, lengths = find_runs(buckets[order])
    packed_values, packed_payloads = [], []
    for start, end in zip(starts.tolist(), (starts + lengths).tolist()):
        block = values[:, start:end].copy()
        block[0, 1:] -= values[0, start : end - 1]
        # Group bytes by significance (byte shuffle), so unused high bytes compress to almost nothing.
        packed_values.append(
            compress(
                block.view(np.uint8)
                .reshape(len(block), -1, 8)
                .transpose(0, 2, 1)
                .copy()
            )
        )
        packed_payloads.append(
            compress(b"".join(payloads[start:end])) if payloads else None
        )
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[order[starts]], pa.int32()),
            "numbers": pa.array(packed_values, pa.binary()),
            "payload": pa.array(packed_payloads, pa.binary()),
        }
    )


def _decode_numbers(blocks: Blocks, columns: int) -> np.ndarray:
    decoded_blocks = [np.empty((columns, 0), np.int64)]
    for buffer in _decompress_column(blocks["numbers"]):
        byte_planes = (
            np.frombuffer(buffer, np.uint8).reshape(columns, 8, -1).swapaxes(0, 1)
        )
        block = np.stack(byte_planes, axis=2).view("<i8").reshape(columns, -1)
        np.cumsum(block[0], out=block[0])
        decoded_blocks.append(block)
    return np.concatenate(decoded_blocks, axis=1)


def _decompress_column(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, column.drop_null().to_pylist())
