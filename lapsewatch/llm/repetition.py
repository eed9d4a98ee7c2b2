"""Quality filters based on duplicate word n-grams and duplicate lines within a document."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import ColumnBatch, with_computed_columns
from lapsewatch.llm.frames import pack_rows, unpack_rows
from lapsewatch.llm.ngrams import (
    WordArrays,
    hash_strings,
    mix64,
    extend_rolling_hash,
    split_words,
)

# Maximum fraction of characters in duplicate n-grams (keyed by n) and duplicate lines (Rae et al. 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

_SYMBOL_PATTERN = "[#*$%&|<>]"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_repetition_verdict(
    docs: DataFrame,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
) -> DataFrame:
    """Add repetition metrics and pass/fail flags computed over each full ``text``, without a shuffle.

    - ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their total code points;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``dup_line_share``: the fraction of characters in non-blank lines that belong to those duplicates;
    - ``n_repeat_words``: the number of words in any repeated five-word window, including its first occurrence;
    - ``dup_<n>gram_share``: the fraction of ``word_chars`` in n-grams that repeat an earlier one, counting each word once;
    - ``base_failed``: true if there are fewer than ten words, or ``n_repeat_words`` exceeds 20% of them;
    - ``kept``: true if ``base_failed`` is false and no fraction exceeds its limit.

    A null or empty text scores 0 on every metric and is not kept. Rows are evaluated independently, so null ids and
    duplicate rows need no special handling.
    """
    lengths = sorted({REPEAT_WINDOW, *ngram_limits})
    share_columns = ["dup_line_share", *(f"dup_{n}gram_share" for n in lengths)]
    metrics_schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in share_columns),
        ]
    )
    metrics_df = with_computed_columns(
        docs,
        "text",
        partial(_compute_repetition_metrics, lengths=lengths),
        metrics_schema,
    )

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    ngram_violations = [
        F.col(f"dup_{n}gram_share") > limit for n, limit in ngram_limits.items()
    ]
    is_repetitive = reduce(or_, ngram_violations, F.col("dup_line_share") > line_limit)
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )


def drop_repetitive(
    docs: DataFrame,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`with_repetition_verdict`, with their original columns."""
    scored_df = with_repetition_verdict(
        pack_rows(docs, text=F.col("text")), ngram_limits, line_limit
    )
    return unpack_rows(scored_df.filter("kept"))


def _compute_repetition_metrics(texts: pa.Array, lengths: Sequence[int]) -> ColumnBatch:
    texts = texts.fill_null("")
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.strings).to_numpy()

    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    line_text_indices, line_lengths, is_repeat_line = _lines(texts)
    word_chars = sum_by_text(words.text, word_lengths)
    metrics = {
        "n_words": sum_by_text(words.text),
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN),
        "n_dup_lines": sum_by_text(line_text_indices, is_repeat_line),
        "dup_line_share": sum_by_text(line_text_indices, line_lengths * is_repeat_line)
        / sum_by_text(line_text_indices, line_lengths).clip(1),
    }
    for n, starts, is_repeat in _find_duplicate_ngrams(words, lengths):
        repeat_mask = _build_coverage_mask(starts[is_repeat], n, len(word_lengths))
        metrics[f"dup_{n}gram_share"] = sum_by_text(
            words.text[repeat_mask], word_lengths[repeat_mask]
        ) / word_chars.clip(1)
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_by_text(
                words.text[_build_coverage_mask(starts, n, len(word_lengths))]
            )
    return metrics


def _find_duplicate_ngrams(
    words: WordArrays, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the start offsets of n-grams duplicated within a text, and a mask of the non-first occurrences.

    Hashes are seeded with the text index, so a single sort handles the whole batch. Only duplicated n-grams are
    extended to the next length, since a unique n-gram cannot be the prefix of a longer duplicate.
    """
    starts = np.arange(len(words.text))
    hashes = mix64(words.text)
    for n in range(1, max(lengths) + 1):
        in_bounds = starts + n <= words.text_end[starts]
        starts = starts[in_bounds]
        hashes = extend_rolling_hash(hashes[in_bounds], words.hashes[starts + n - 1])
        if n in lengths:
            is_duplicated, is_repeat = _flag_duplicates(hashes)
            starts = starts[is_duplicated]
            hashes = hashes[is_duplicated]
            yield n, starts, is_repeat[is_duplicated]


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's text index, its length, and whether it repeats an earlier line in that text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines_by_text.flatten()), "")
    lines = lines_by_text.flatten().filter(is_non_blank)
    text_indices = pc.list_parent_indices(lines_by_text).filter(is_non_blank).to_numpy()
    _, is_repeat = _flag_duplicates(
        extend_rolling_hash(mix64(text_indices), hash_strings(lines))
    )
    return text_indices, pc.utf8_length(lines).to_numpy(), is_repeat


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: hashes that occur more than once, and occurrences after the first."""
    _, first_indices, inverse, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1, first_indices[inverse] != np.arange(len(hashes))


def _build_coverage_mask(starts: np.ndarray, n: int, word_count: int) -> np.ndarray:
    covered = np.zeros(word_count, bool)
    for offset in range(n):
        covered[starts + offset] = True
    return covered
