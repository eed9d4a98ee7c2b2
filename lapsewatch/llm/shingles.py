"""Find the word shingles that occur in more than one text, ordered by ascending document frequency.

A shingle is a 56-bit hash. Its *rank* stores a log-scale frequency class in the higher bits, so sorting by rank puts
rare shingles first. For counting, shingles are shuffled in arrays grouped by batch slice and hash range.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import sum_or_zero
from lapsewatch.llm.batches import (
    ColumnBatch,
    build_list_array,
    map_batches,
    slice_batch,
)
from lapsewatch.llm.ngrams import hash_strings, mix64, extend_rolling_hash, split_words
from lapsewatch.runtime import checkpoint

# Target number of shingles that a task counts at a time.
SHINGLES_PER_BUCKET = 4_000_000
# A shingle known to be in at least this many texts is hot: it is counted map-side and never shuffled to one bucket.
HOT_SHINGLE_TEXT_THRESHOLD = 1_000
# Caps the hot shingle broadcast at 16 MB. Any shingle beyond the cap makes up under a millionth of all occurrences.
MAX_HOT_SHINGLES = 1_000_000

_HASH_BITS = 56
_CLASSES_PER_DOUBLING = 3


class SharedShingles(NamedTuple):
    """Per ``text_key``, the shingle set ``size`` (``sizes``) and the sorted shared shingle ``ranks`` (``shared``)."""

    sizes: DataFrame
    shared: DataFrame


def find_shared_shingles(
    texts: DataFrame,
    width: int,
    bucket_shingles: int = SHINGLES_PER_BUCKET,
    heavy_texts: int = HOT_SHINGLE_TEXT_THRESHOLD,
) -> SharedShingles:
    """Find and rank the shared shingles of ``texts``, which has one ``text_key`` and ``text`` row per distinct text.

    The first pass computes set sizes and detects hot shingles by summing the counts of those repeated within a slice.
    The second pass partitions all other shingles into buckets by hash, where they are counted exactly.
    """
    stats_schema = (
        "text_key binary, size long, recurring array<long>, times array<long>"
    )
    stats = checkpoint(
        map_batches(texts, partial(_compute_shingle_stats, width=width), stats_schema)
    )
    heavy = (
        stats.select(F.inline(F.arrays_zip("recurring", "times")))
        .groupBy("recurring")
        .agg(F.sum("times").alias("times"))
        .filter(F.col("times") >= heavy_texts)
        .orderBy(F.desc("times"), "recurring")
        .limit(MAX_HOT_SHINGLES)
    )
    heavy = texts.sparkSession.sparkContext.broadcast(heavy.toArrow().combine_chunks())
    buckets = stats.agg(sum_or_zero("size")).first()[0] // bucket_shingles + 1

    bucket_fn = partial(_bucket_shingles, width=width, buckets=buckets, heavy=heavy)
    postings = map_batches(
        texts,
        bucket_fn,
        "bucket int, postings array<struct<text_key: binary, shingles: array<long>>>",
    )
    grouped = postings.repartitionById(buckets, "bucket").groupBy("bucket")
    ranked = grouped.applyInArrow(
        lambda bucket: _rank_shared_shingles(bucket, heavy.value),
        "text_key binary, rank long",
    )
    shared = ranked.groupBy("text_key").agg(
        F.sort_array(F.collect_list("rank")).alias("ranks")
    )
    return SharedShingles(stats.select("text_key", "size"), shared)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles, sorted by row and then hash.

    A text with fewer than ``width`` words forms a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    positions = np.arange(len(words.text))
    starts = positions[
        (positions + width <= words.text_end) | (np.diff(words.text, prepend=-1) != 0)
    ]
    text_idx = words.text[starts]
    ends = words.text_end[starts]
    hashes = words.hashes[starts]
    for step in range(1, width):
        hashes = np.where(
            starts + step < ends,
            extend_rolling_hash(hashes, words.hashes.take(starts + step, mode="clip")),
            hashes,
        )
    shingles = (mix64(hashes) >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
    for start, end in pairwise([*_find_run_starts(text_idx), len(text_idx)]):
        shingles[start:end].sort()
    distinct_idx = _find_run_starts(text_idx, shingles)
    return text_idx[distinct_idx], shingles[distinct_idx]


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows. Column values must be non-negative."""
    return np.flatnonzero(
        np.any([np.diff(column, prepend=-1) != 0 for column in columns], axis=0)
    )


def _compute_shingle_stats(batch: pa.RecordBatch, width: int) -> Iterator[ColumnBatch]:
    """Yield each text's shingle set size. The first row of a slice also holds that slice's repeated shingle counts."""
    for batch_slice in slice_batch(batch, "text"):
        text_idx, shingles = _build_shingle_sets(batch_slice.column("text"), width)
        values, counts = np.unique(shingles, return_counts=True)
        is_repeated = counts > 1
        list_lengths = np.where(np.arange(len(batch_slice)) == 0, is_repeated.sum(), 0)
        yield {
            "text_key": batch_slice.column("text_key"),
            "size": np.bincount(text_idx, minlength=len(batch_slice)),
            "recurring": build_list_array(values[is_repeated], list_lengths),
            "times": build_list_array(counts[is_repeated], list_lengths),
        }


def _bucket_shingles(
    batch: pa.RecordBatch, width: int, buckets: int, heavy: Broadcast
) -> Iterator[ColumnBatch]:
    """Yield one row of postings per slice and bucket. Hot shingles are bucketed by text key to avoid skew."""
    for batch_slice in slice_batch(batch, "text"):
        keys = batch_slice.column("text_key")
        text_idx, shingles = _build_shingle_sets(batch_slice.column("text"), width)
        text_buckets = (hash_strings(keys) % np.uint64(buckets)).astype(np.int64)
        is_hot = _lookup_counts(shingles, *heavy.value.columns) > 0
        bucket = np.where(
            is_hot,
            text_buckets[text_idx],
            shingles // ((1 << _HASH_BITS) // buckets + 1),
        ).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        text_idx = text_idx[order]
        shingles = shingles[order]
        starts = _find_run_starts(bucket, text_idx)
        shingle_lists = build_list_array(
            shingles, np.diff(starts, append=len(shingles))
        )
        postings = pa.StructArray.from_arrays(
            [keys.take(text_idx[starts]), shingle_lists], ["text_key", "shingles"]
        )
        offsets = _find_run_starts(bucket[starts])
        yield {
            "bucket": bucket[starts[offsets]],
            "postings": build_list_array(
                postings, np.diff(offsets, append=len(starts))
            ),
        }


def _rank_shared_shingles(bucket: pa.Table, heavy: pa.Table) -> pa.Table:
    """Return a ``(text_key, rank)`` row for each shingle occurrence in this bucket that is shared with another text."""
    keys, shingle_lists = bucket.column("postings").combine_chunks().flatten().flatten()
    shingles = shingle_lists.flatten().to_numpy()
    ordered = np.sort(shingles)
    duplicates, duplicate_counts = np.unique(
        ordered[1:][ordered[1:] == ordered[:-1]], return_counts=True
    )
    # Hot shingles are spread across buckets, so use the broadcast count to get the same rank in every bucket.
    hot_counts = _lookup_counts(shingles, *heavy.columns)
    frequency = np.where(
        hot_counts > 0,
        hot_counts,
        _lookup_counts(shingles, duplicates, duplicate_counts + 1),
    )
    shared_idx = np.flatnonzero(frequency)
    frequency_classes = (_CLASSES_PER_DOUBLING * np.log2(frequency[shared_idx])).astype(
        np.int64
    )
    text_keys = keys.take(
        np.searchsorted(np.cumsum(shingle_lists.value_lengths()), shared_idx, "right")
    )
    return pa.table(
        {
            "text_key": text_keys,
            "rank": frequency_classes << _HASH_BITS | shingles[shared_idx],
        }
    )


def _lookup_counts(
    shingles: np.ndarray, lookup_keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the count of each shingle, or 0 if it is not in ``lookup_keys``."""
    return (
        pc.take(counts, pc.index_in(shingles, pa.array(np.asarray(lookup_keys))))
        .fill_null(0)
        .to_numpy()
    )
