"""Byte-level BPE as a tree reduction: encode each half independently, then re-encode the boundary between them.

A pre-tokenization regex splits the text into pieces, and merges never cross piece boundaries. The tree splits the
text without regard to pieces, so a split point may fall inside one. Repairing it relies on this invariant: a token
sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes. If
re-encoding a window around the split point leaves its first and last tokens unchanged, every adjacent pair comes from
the left half, the window or the right half. All three are valid encodings, so no token outside the window can change.
"""

import base64
import heapq
import os
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lapsewatch.llm.batches import ColumnBatch, build_list_array, with_computed_columns
from lapsewatch.schema import InputError

# GPT-2 pre-tokenization pattern: English contractions, then runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Every task gets a copy of the vocabulary. This limit allows about two million tokens.
MAX_RANKS_BYTES = 32 << 20
LEAF_SIZE = 2_048

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 32


class EncodedSegment(NamedTuple):
    """The encoding of a text segment. Segments form a monoid with identity ``EncodedSegment([], b"", None)``.

    ``body`` holds the packed token ids of the complete pieces, which are final. ``head`` and ``tail`` encode the
    partial pieces at either end. A segment inside a single piece has only a ``head``, and its ``tail`` is None.
    """

    head: list[int]
    body: bytes
    tail: list[int] | None


class _PieceCache(dict):
    """Bounded cache of packed token ids, keyed by piece."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece)
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


class Tokenizer:
    """Byte-level BPE tokenizer in which a token's id is also its merge rank. Special tokens are not supported."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_size: int = LEAF_SIZE,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise InputError("the ranks of a vocabulary must run from 0 without gaps")
        self._ranks = dict(ranks)
        self._tokens = np.array(sorted(ranks, key=ranks.get), object)
        self._pattern = regex.compile(pattern)
        self._leaf_size = leaf_size
        self._pieces = _PieceCache(self._encode_piece)

    @classmethod
    def load(
        cls,
        path: str | None = None,
        pattern: str = SPLIT_PATTERN,
        leaf_size: int = LEAF_SIZE,
    ) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Defaults to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        if os.path.getsize(path) > MAX_RANKS_BYTES:
            raise InputError(
                f"{path} is larger than {MAX_RANKS_BYTES} bytes, too large to send to every task"
            )
        with open(path, "rb") as ranks_file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, map(bytes.split, ranks_file))
            }
        return cls(ranks, pattern, leaf_size)

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` into token ids."""
        pieces = self._pattern.findall(text, concurrent=False)
        offsets = list(accumulate(map(len, pieces), initial=0))
        if offsets[-1] < len(text):
            text = "".join(pieces)

        def encode_segment(start: int, end: int) -> EncodedSegment:
            if end - start > self._leaf_size:
                middle = (start + end) // 2
                return self.join(
                    encode_segment(start, middle), encode_segment(middle, end)
                )
            first = bisect_left(offsets, start)
            last = bisect_right(offsets, end) - 1
            if first > last:
                return EncodedSegment(self._merge(text[start:end].encode()), b"", None)
            head = text[start : offsets[first]].encode()
            tail = text[offsets[last] : end].encode()
            body = b"".join(map(self._pieces.__getitem__, pieces[first:last]))
            return EncodedSegment(self._merge(head), body, self._merge(tail))

        return np.frombuffer(encode_segment(0, len(text)).body, np.int32)

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode ``ids`` into bytes, or return None if any id is out of vocabulary."""
        if len(ids) <= self._leaf_size:
            all_in_vocab = ((ids >= 0) & (ids < len(self._tokens))).all()
            return self._bytes_of(ids) if all_in_vocab else None
        halves = [self.decode(ids[: len(ids) // 2]), self.decode(ids[len(ids) // 2 :])]
        return None if None in halves else b"".join(halves)

    def join(self, left: EncodedSegment, right: EncodedSegment) -> EncodedSegment:
        """Combine two adjacent encoded segments. This is the monoid's associative operation."""
        if left.tail is None:
            return right._replace(head=self._mend(left.head, right.head))
        boundary_ids = self._mend(left.tail, right.head)
        if right.tail is None:
            return left._replace(tail=boundary_ids)
        return EncodedSegment(
            left.head,
            left.body
            + self._pack(self._bytes_of(boundary_ids), boundary_ids)
            + right.body,
            right.tail,
        )

    def _mend(self, left: list[int], right: list[int]) -> list[int]:
        """Re-encode a window around the boundary, doubling its width until the outermost tokens are unchanged."""
        width = 1
        while left and right:
            window = left[-width:] + right[:width]
            reencoded = self._merge(self._bytes_of(window))
            if (width >= len(left) or reencoded[0] == window[0]) and (
                width >= len(right) or reencoded[-1] == window[-1]
            ):
                return left[:-width] + reencoded + right[width:]
            width *= 2
        return left + right

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        return self._pack(data, [] if data in self._ranks else self._merge(data))

    def _pack(self, piece: bytes, merged_ids: list[int]) -> bytes:
        """Pack a complete piece's final ids. An in-vocabulary piece is one token, even if no merges produce it."""
        return array(
            "i", [self._ranks[piece]] if piece in self._ranks else merged_ids
        ).tobytes()

    def _bytes_of(self, ids: np.ndarray | list[int]) -> bytes:
        return b"".join(self._tokens[ids].tolist())

    def _merge(self, data: bytes) -> list[int]:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
        get_rank, size = self._ranks.get, len(data)
        # Tokens are indexed by start offset. ends[start] is the end offset, or 0 once merged into the previous token.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2], -1)) >= 0
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end], -1)) >= 0:
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(data[start : ends[end]], -1)) >= 0:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return [get_rank(data[start:end]) for start, end in enumerate(ends) if end]


def with_token_ids(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    keep_text: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids``, the encoding of each row's full ``text``, without a shuffle.

    With ``round_trip``, the same pass also decodes the ids into the binary column ``decoded``. Null or empty text
    yields an empty array. Rows are encoded independently, so null document ids and duplicates need no special handling.
    """

    def encode_batch(texts: pa.Array) -> ColumnBatch:
        ids_per_doc = [tokenizer.encode(text or "") for text in texts.to_pylist()]
        ids = build_list_array(
            np.concatenate(ids_per_doc),
            np.array([len(token_ids) for token_ids in ids_per_doc]),
        )
        return {"token_ids": ids} | (_decode(tokenizer, ids) if round_trip else {})

    fields_ddl = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return with_computed_columns(
        docs, "text", encode_batch, fields_ddl, keep_source=keep_text
    )


def with_decoded_bytes(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``: empty for a null or empty list, null if an id is null or unknown."""
    return with_computed_columns(
        encoded, "token_ids", lambda ids: _decode(tokenizer, ids), "decoded binary"
    )


def _decode(tokenizer: Tokenizer, ids: pa.ListArray) -> ColumnBatch:
    end_offsets = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    return {
        "decoded": [
            tokenizer.decode(token_ids)
            for token_ids in np.split(
                ids.flatten().fill_null(-1).to_numpy(), end_offsets[:-1]
            )
        ]
    }
