import pyarrow as pa
import pytest

from linksieve.llm import blocks
from linksieve.llm.batches import map_batches
from linksieve.llm.blocks import BLOCK_SCHEMA, Exchange


def test_shuffle_stage_count_grows_with_bucket_count():
    assert [
        len(Exchange.to(num_buckets, 1).widths)
        for num_buckets in (1, 4096, 4097, 30_000_000)
    ] == [1, 1, 2, 3]


@pytest.mark.parametrize("fan_out", [4096, 5])
def test_routes_each_entry_to_its_bucket_exactly_once(spark, monkeypatch, fan_out):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    exchange = Exchange.to(101, columns=2)

    def scatter(values):
        yield exchange.pack(
            values.to_numpy() % 101, (values.to_numpy(), ~values.to_numpy())
        )

    def gather(bucket):
        values, complements = exchange.numbers(bucket)
        is_correct = (values % 101 == bucket["bucket"][0].as_py()) & (
            complements == ~values
        )
        return pa.table({"value": values, "is_right": is_correct})

    values_df = spark.range(5000, numPartitions=3).selectExpr("xxhash64(id) AS value")
    buckets = exchange.grouped(map_batches(values_df, scatter, BLOCK_SCHEMA))
    result_df = buckets.applyInArrow(gather, "value bigint, is_right boolean")
    assert sorted(result_df.collect()) == sorted(
        values_df.selectExpr("value", "true").collect()
    )
