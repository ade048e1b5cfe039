import os
import random
from itertools import product

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from linksieve.errors import InputError
from linksieve.llm import queries
from linksieve.llm.bpe_stream import MergeRules, StreamingMerger
from linksieve.llm.tokenization import (
    StreamEncoder,
    Tokenizer,
    decode,
    decode_stream,
    encode,
    round_trip,
)
from tests.helpers import assert_rows
from tests.llm.brute_force import sha256
from tests.llm.support import data_folder, read_fixture_rows, table

TEXT_FRAGMENTS = [
    *" \n\t'aslrve1!é\xa0\x85\x1c\x00中²😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|end",
    "-" * 70,
    "ab" * 200,
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def streamed(encoder, chunks):
    return np.frombuffer(b"".join(encoder.encode(chunks)), np.int32).tolist()


def test_streaming_encode_matches_hugging_face_for_any_chunk_size(tokenizer, library):
    rng = random.Random(0)
    encoder = StreamEncoder(tokenizer)
    for _ in range(1500):
        text, chunk_size = "".join(
            rng.choices(TEXT_FRAGMENTS, k=rng.randrange(20))
        ), rng.choice([1, 2, 3, 7, 50, 1000])
        chunks = [
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        ]
        assert (
            streamed(encoder, chunks)
            == library.encode(text, add_special_tokens=False).ids
        ), (text, chunk_size)


def test_unicode_character_classes_match_hugging_face(tokenizer, library):
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert (
        streamed(StreamEncoder(tokenizer), [text])
        == library.encode(text, add_special_tokens=False).ids
    )


def test_lookahead_is_sufficient_for_random_merge_rules():
    rng = random.Random(1)
    for _ in range(60):
        tokens, rules = [b"a", b"b"], []
        for _ in range(rng.randrange(1, 7)):
            rules.append(
                rng.choice(
                    [
                        pair
                        for pair in product(tokens, tokens)
                        if b"".join(pair) not in tokens
                    ]
                )
            )
            tokens.append(b"".join(rules[-1]))
        merges = MergeRules.of(rules)
        for _ in range(20):
            word, merger = b"".join(rng.choices(tokens, k=30)), StreamingMerger(merges)
            emitted = [symbol for byte in word for symbol in merger.push(bytes([byte]))]
            assert emitted + merger.finish() == merges.merge(word)


def test_lookahead_equals_longest_merge_chain():
    assert MergeRules.of([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]).lookahead == 3
    assert MergeRules.of([(b"a", b"b"), (b"b", b"c"), (b"c", b"d")]).lookahead == 1
    with pytest.raises(ValueError, match="earlier tokens"):
        MergeRules.of([(b"ab", b"c")])


def test_merger_uses_constant_memory_for_unbounded_word(tokenizer):
    merger = StreamingMerger(MergeRules(*tokenizer.merges))
    for _ in range(200):
        assert (
            merger.push(b"thelongestword" * 40)
            and len(merger.pending) < 2 * merger.merges.lookahead
        )


def test_streaming_decode_matches_hugging_face(tokenizer, library):
    rng = random.Random(2)
    for _ in range(500):
        token_ids = np.array(
            [rng.randrange(rng.choice([256, 256, 50_300])) for _ in range(12)]
        )
        chunks = np.array_split(token_ids, rng.randrange(1, 13))
        decoded = "".join(
            decode_stream(chunks, tokenizer.token_bytes, tokenizer.token_offsets)
        )
        assert decoded == library.decode(token_ids.tolist(), skip_special_tokens=False)


def test_edge_case_rows(spark, tokenizer, library):
    texts = [
        None,
        "",
        " ",
        "a<|endoftext|> b",
        "same",
        "same",
        "x" * 150_000,
        "é😀 word's\n\n" * 20_000,
    ]
    documents_df = table(spark, [(None, text) for text in texts]).withColumns(
        {"TOKEN_IDS": F.lit(1), "computed": F.lit(2)}
    )
    result_df = decode(encode(documents_df, tokenizer), tokenizer)
    assert result_df.columns == [
        "doc_id",
        "text",
        "computed",
        "token_ids",
        "decoded_text",
    ]
    expected = [
        {"text": text, "computed": 2, "decoded_text": text or ""} for text in texts
    ]
    expected = [
        row | {"token_ids": library.encode(row["decoded_text"]).ids} for row in expected
    ]
    assert_rows(result_df, expected)
    assert_rows(round_trip(documents_df, tokenizer), expected)


def test_decode_handles_invalid_ids_and_empty_table(spark, tokenizer):
    token_ids_df = table(
        spark, [(None,), ([],), ([64, None, -5, 10**6, 65],)], "token_ids array<int>"
    )
    assert [row.decoded_text for row in decode(token_ids_df, tokenizer).collect()] == [
        "",
        "",
        "ab",
    ]
    assert decode(encode(table(spark, []), tokenizer), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="not a plain byte-level"):
        Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_round_trip_query(spark, library):
    result_df = queries.token_round_trip(spark, data_folder())
    expected = []
    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    for doc_id, text in read_fixture_rows("documents", "doc_id", "text"):
        token_ids = library.encode(text, add_special_tokens=False).ids
        digests = sha256(",".join(map(str, token_ids))), sha256(
            library.decode(token_ids, skip_special_tokens=False)
        )
        expected.append(
            dict(zip(result_df.columns, (doc_id, len(token_ids), *digests)))
        )
    assert_rows(result_df, expected)
