"""Tests comparing the tree-reduction BPE tokenizer with tiktoken, which encodes each text in a single pass."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    Tokenizer,
    with_decoded_bytes,
    with_token_ids,
)
from lapsewatch.schema import InputError
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "'s", "'ll", "'", "a", "aa", "the", "é", "😀", "12", "==", "\x1c"]
)


def reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
    ) as ranks_file:
        return reference_encoder(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, ranks_file)
            }
        )


@pytest.fixture(scope="module")
def tokenizers():
    return [Tokenizer.load(leaf_size=size) for size in (1, 3, 2_048)]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    text=st.lists(
        FRAGMENTS | st.text(st.characters(max_codepoint=0x52F), max_size=5), max_size=40
    ).map("".join)
)
def test_all_leaf_sizes_match_tiktoken_and_round_trip(tokenizers, expected, text):
    for tokenizer in tokenizers:
        ids = tokenizer.encode(text)
        assert ids.tolist() == expected(text)
        assert tokenizer.decode(ids) == text.encode()


@pytest.mark.parametrize("unit", ["a", " ", "ab", "=", "0", "語", "\n"])
def test_long_repeated_text_matches_tiktoken_across_leaf_boundaries(
    tokenizers, expected, unit
):
    text = "x" + unit * 10_003 + "y"
    assert tokenizers[-1].encode(text).tolist() == expected(text)


def test_matches_tiktoken_with_arbitrary_rank_order():
    rng = random.Random(2)
    for _ in range(40):
        tokens = dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(15)
        )
        ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
        tokenizer = Tokenizer(ranks, leaf_size=2)
        reference = reference_encoder(ranks)
        for text in (
            "".join(rng.choices("aaabbb.", k=rng.randrange(50))) for _ in range(20)
        ):
            assert tokenizer.encode(text).tolist() == reference(text)


def test_rejects_invalid_vocabularies():
    with pytest.raises(InputError, match="256 bytes"):
        Tokenizer({b"a": 0})
    with pytest.raises(InputError, match="gaps"):
        Tokenizer(BYTE_RANKS | {b"ab": 300})


def test_round_trips_edge_case_rows_and_long_text(spark, expected):
    tokenizer = Tokenizer.load()
    rows = [*EDGE_CASE_ROWS, (1, "It's <|endoftext|> long. " * 60_000)]
    encoded_df = with_token_ids(
        with_conflicting_columns(documents(spark, rows), "token_ids"), tokenizer
    )
    decoded_rows = with_decoded_bytes(encoded_df, tokenizer).collect()
    assert [(row.doc_id, row.text) for row in decoded_rows] == rows
    for row in decoded_rows:
        assert (
            row.token_ids == expected(row.text or "")
            and row.decoded == (row.text or "").encode()
        )
        assert_conflicting_columns_preserved(row)
    assert with_token_ids(documents(spark, []), tokenizer).collect() == []


def test_decode_handles_null_and_unknown_ids(spark):
    encoded_df = spark.createDataFrame(
        [(None,), ([104, 105],), ([104, None],), ([999],), ([-1],)],
        "token_ids array<int>",
    )
    decoded_rows = with_decoded_bytes(
        encoded_df.coalesce(1), Tokenizer(BYTE_RANKS, leaf_size=1)
    ).collect()
    assert [row.decoded for row in decoded_rows] == [b"", b"hi", None, None, None]


def test_token_digests_hashes_ids_and_decoded_bytes(spark, small_dir, expected):
    def compute_digests(text):
        ids = expected(text)
        return len(ids), *(
            hashlib.sha256(data.encode()).hexdigest()
            for data in (" ".join(map(str, ids)), text)
        )

    expected_rows = [
        (row.doc_id, *compute_digests(row.text))
        for row in queries.load(spark, small_dir, "documents").collect()
    ]
    assert_same_rows(queries.token_digests(spark, small_dir).collect(), expected_rows)
