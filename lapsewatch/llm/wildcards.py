"""Match many glob patterns at once with a bit-parallel Shift-And automaton."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from lapsewatch.llm.batches import flatten_utf8
from lapsewatch.schema import InputError

# Each state needs 64 bytes of masks, which are copied to every task. This limit caps them at 32 MB.
MAX_STATES = 1 << 19

_BLOCK_WORDS = 1 << 17
_GLOB_TOKEN_PATTERN = re.compile(r"\\.|\*\*|.", re.DOTALL)
_BYTE_VALUES = np.arange(256)
_IS_UTF8_CONTINUATION = _BYTE_VALUES >> 6 == 0b10
_NOT_SLASH = _BYTE_VALUES != ord("/")
_ONE, _TOP_BIT = np.uint64(1), np.uint64(63)


def escape(text: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches ``text`` literally."""
    return re.sub(r"([\\*?])", r"\\\1", text)


class WildcardAutomaton:
    """Full-string matcher for glob patterns, with all their states packed into one bit vector of 64-bit words.

    ``**`` matches any sequence of characters, ``*`` any sequence without a slash, and ``?`` one non-slash character.
    A backslash escapes the next character.

    A pattern has one bit for its start state and one for each byte it consumes. Each input byte shifts the active
    bits up by one where its ``advance`` mask allows, and also keeps them in place where its ``stay`` mask allows.
    """

    def __init__(self, patterns: Sequence[str]):
        num_states = sum(len(pattern.encode()) + 1 for pattern in patterns)
        if num_states > MAX_STATES:
            raise InputError(
                f"the patterns need up to {num_states} states, and one automaton holds {MAX_STATES}"
            )
        num_words = num_states // 64 + 1
        self._advance, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._final = np.zeros((2, num_words), np.uint64)
        final_bits = [-1]
        for pattern in patterns:
            final_bits.append(self._add(pattern, final_bits[-1] + 1))
        self._ends = np.array(final_bits[1:])

    def _add(self, pattern: str, bit: int) -> int:
        """Compile ``pattern`` into the masks starting at ``bit``, and return the bit of its accepting state."""

        def set_bit(masks: np.ndarray, *indices: np.ndarray | int) -> None:
            masks[(*indices, bit // 64)] |= np.uint64(1 << bit % 64)

        set_bit(self._initial)
        for token in _GLOB_TOKEN_PATTERN.findall(pattern):
            if token in ("*", "**"):
                set_bit(self._stay, _NOT_SLASH if token == "*" else _BYTE_VALUES)
            elif token == "?":
                bit += 1
                set_bit(self._advance, _NOT_SLASH & ~_IS_UTF8_CONTINUATION)
                set_bit(self._stay, _IS_UTF8_CONTINUATION)
            else:
                for byte in token[-1].encode():
                    bit += 1
                    set_bit(self._advance, byte)
        set_bit(self._final)
        return bit

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1. Nulls are treated as empty strings."""
        data, offsets = flatten_utf8(strings.fill_null(""))
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(strings), np.int32)
        block_rows = _BLOCK_WORDS // len(self._initial)
        for block in np.split(
            longest_first, range(block_rows, len(strings), block_rows)
        ):
            matches[block] = self._first_accepting(
                self._run(data, offsets[block], lengths[block])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Process all strings in lockstep and return their end states. ``lengths`` must be in descending order."""
        states = np.tile(self._initial, (len(starts), 1))
        for pos, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            active = states[:num_active]
            input_bytes = data[starts[:num_active] + pos]
            shifted = active << _ONE
            shifted[:, 1:] |= active[:, :-1] >> _TOP_BIT
            active[:] = (
                shifted & self._advance[input_bytes] | active & self._stay[input_bytes]
            )
        return states

    def _first_accepting(self, states: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(
            (states & self._final).astype("<u8").view(np.uint8),
            axis=1,
            bitorder="little",
        )
        return np.where(
            bits.any(axis=1), np.searchsorted(self._ends, bits.argmax(axis=1)), -1
        )
