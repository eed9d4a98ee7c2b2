"""Remove exact and near-duplicate lines from a corpus using an exact set-similarity join.

Each line is represented by its set of words, split on ASCII whitespace and compared without normalization. With every
set sorted by ascending word frequency, similar lines must share a word in their prefixes, so only the prefixes are
joined. Length, positional and bitmap filters prune the candidate pairs, and the rest are verified against their text.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.expressions import bind_once
from lapsewatch.llm.frames import (
    ROW_COLUMN,
    pack_rows,
    cached_meanwhile,
    id_sort_key,
    stored_meanwhile,
    unpack_rows,
)
from lapsewatch.llm.similarity import JaccardThreshold
from lapsewatch.operators.joins import broadcast_if_small, null_safe_join
from lapsewatch.operators.reshaping import union_all
from lapsewatch.runtime import checkpoint

PERCENT = 80
# Minimum number of hash buckets for word counts. Fewer make the frequency order coarser, which is slower but exact.
RARITY_BUCKETS = 1 << 20
# A MinHash bucket with at least this many lines (sharing two rare words) is likely a group of near-duplicates.
CROWD = 8
# Number of hub lines per large bucket that other lines are compared with first. Affects performance, never results.
HUBS_PER_CROWD = 8
# A word that occurs in more lines than this may be a skewed join key, with too many prefix entries for one task.
FREQUENT = 10_000

_WORD = r"\S+"
_RARE_SPACE = r"[\t\x0b\x0c\r]"
_DOCUMENT = ["doc_id", "text_hash"]
# A token is a word hash with a log-scale frequency class in its high bits, so tokens sort from rare to frequent.
_CLASS_BITS, _HASH_BITS = 8, 56
_CLASSES_PER_DOUBLING = 3
# Count 16 adjacent buckets per row to keep each task's hash table and shuffle output small.
_LANE_BITS = 4
# A bitmap filters poorly once a set exceeds about twice its bit count, so long lines also get a 256-bit one.
_FINE_BITMAP_FROM = 96
# Once a word occurs in this many lines, comparing all pairs costs more than shuffling a few of their entries twice.
_BANDS_FROM = 64
# Each multiple of this many words adds one prefix token and one required match, pruning pairs of very long lines.
_WORDS_PER_EXTRA_MEETING = 128


def remove_duplicate_lines(
    docs: DataFrame, percent: int = PERCENT, rarity_buckets: int = RARITY_BUCKETS
) -> DataFrame:
    """Remove lines from ``text`` that are at least ``percent``% similar to an earlier line; add ``n_lines_removed``.

    Lines are split on line feeds and ordered by ``doc_id``, nulls last, and then by position. The earlier line may be
    in the same document, and counts even if it is removed itself. Lines without words are kept, as are null and empty
    texts. Different texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result.
    """
    threshold = JaccardThreshold(percent)
    with _materialize_line_sets(docs, threshold, rarity_buckets) as lines:
        exact_duplicates = checkpoint(_find_exact_duplicates(lines))
        distinct_lines = lines.join(
            broadcast_if_small(exact_duplicates.select("line")), "line", "left_anti"
        )
        duplicates = (
            exact_duplicates.filter("later")
            .select("place")
            .union(_find_near_duplicates(docs, distinct_lines, threshold))
        )
        removals = checkpoint(
            duplicates.select("place.*")
            .groupBy(*_DOCUMENT)
            .agg(F.collect_set("number").alias("removed"))
        )

    packed = pack_rows(docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))
    packed = null_safe_join(packed, broadcast_if_small(removals), _DOCUMENT, "left")

    def rebuild_text(doc_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "removed"
        )
        return F.array_join(F.transform(retained_indices, lambda i: doc_lines[i]), "\n")

    text = F.col(ROW_COLUMN)["text"]
    is_unchanged = F.col("removed").isNull()
    new_text = F.when(is_unchanged, text).otherwise(
        bind_once(F.split(text, "\n"), rebuild_text)
    )
    return unpack_rows(
        packed,
        text=new_text,
        n_lines_removed=F.when(is_unchanged, 0)
        .otherwise(F.size("removed"))
        .cast("long"),
    )


def _pieces(column_name: str) -> Column:
    """Split a line into words and possibly empty strings. Most lines can be split on spaces, 3x faster than a regex."""
    line = F.col(column_name)
    return F.when(
        line.rlike(_RARE_SPACE), F.regexp_extract_all(line, F.lit(_WORD), 0)
    ).otherwise(F.split(line, " "))


def _split_line_words(column_name: str) -> Column:
    """Split the line in the given column into non-empty words."""
    return F.array_remove(_pieces(column_name), "")


def _place() -> Column:
    """Return a line's position in the corpus as a sortable struct."""
    return id_sort_key("doc_id", "text_hash", "number").alias("place")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per line, with its document key, ``number`` and distinct word ``hashes``."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = lines.select(
        *_DOCUMENT, F.posexplode(F.split("text", "\n")).alias("number", "words")
    )
    hashes = F.array_distinct(
        F.transform(_pieces("words"), lambda word: F.xxhash64(word))
    )
    return lines.select(
        *_DOCUMENT,
        "number",
        F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("hashes"),
    )


def _build_rarity_masks(lines: DataFrame, bucket_bits: int) -> Column:
    """Count words by bucket (the leading bits of their hash) and return an array with one XOR mask per bucket.

    Each mask replaces the first byte of a hash with its bucket's frequency class. The array is a scalar subquery
    because a literal would allocate one object per bucket and be embedded in every query plan.
    """
    lanes = range(1 << _LANE_BITS)
    row_bits = bucket_bits - _LANE_BITS
    words = lines.select(F.explode("hashes").alias("word"))
    lane = F.shiftrightunsigned("word", 64 - bucket_bits).bitwiseAND(lanes[-1])
    words = words.select(
        F.shiftrightunsigned("word", 64 - row_bits).alias("id"), lane.alias("lane")
    )
    sparse_counts = words.groupBy("id").agg(
        *[F.count(F.when(F.col("lane") == n, 1)).alias(f"count_{n}") for n in lanes]
    )
    dense_counts = (
        lines.sparkSession.range(1 << row_bits)
        .join(sparse_counts, "id", "left")
        .fillna(0)
    )

    def build_mask(count: Column) -> Column:
        frequency_class = F.least(
            F.floor(_CLASSES_PER_DOUBLING * F.log2(count + 1)), F.lit(127)
        )
        return F.shiftleft(
            frequency_class.bitwiseXOR(F.shiftright("id", row_bits - _CLASS_BITS)),
            _HASH_BITS,
        )

    mask_rows = F.struct(
        "id", F.array(*[build_mask(F.col(f"count_{n}")) for n in lanes]).alias("masks")
    )
    mask_rows = dense_counts.select(mask_rows.alias("row"))
    return mask_rows.agg(
        F.flatten(F.sort_array(F.collect_list("row"))["masks"]).alias("by_bucket")
    ).scalar()


@contextmanager
def _materialize_line_sets(
    docs: DataFrame, threshold: JaccardThreshold, rarity_buckets: int
) -> Iterator[DataFrame]:
    """Materialize :func:`_build_line_sets`, tokenizing once and unpersisting the word hashes before the joins start."""
    with ExitStack() as caches:
        line_sets = _build_line_sets(
            docs,
            threshold,
            rarity_buckets,
            lambda df: caches.enter_context(cached_meanwhile(df)),
        )
        with stored_meanwhile(line_sets, "lines") as lines:
            caches.close()
            yield lines


def _build_line_sets(
    docs: DataFrame,
    threshold: JaccardThreshold,
    rarity_buckets: int,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return each non-blank line's ``line`` id and position, and its word set's ``size``, hash, bitmaps and ``prefix``.

    The word hashes are read twice, for counting and for sorting, so they are first passed to ``keep`` for caching.
    Spark interprets lambdas per element, so the lambdas over words are kept as few and as short as possible.
    """
    bucket_bits = max((rarity_buckets - 1).bit_length(), _CLASS_BITS + _LANE_BITS)

    def apply_masks(masks: Column) -> Column:
        def to_token(word_hash: Column) -> Column:
            return word_hash.bitwiseXOR(
                F.coalesce(
                    masks[F.shiftrightunsigned(word_hash, 64 - bucket_bits)], F.lit(0)
                )
            )

        return F.transform("hashes", to_token)

    hashed_lines = keep(_hash_lines(docs))
    empty_array = F.array_repeat(F.lit(0).cast("long"), 0)
    line_sets = hashed_lines.withColumn("line", F.monotonically_increasing_id()).filter(
        F.size("hashes") > 0
    )
    # A lambda cannot reference a subquery, so use a column. It is used only once, so it is inlined, not copied per row.
    line_sets = line_sets.withColumn(
        "classes", _build_rarity_masks(hashed_lines, bucket_bits)
    )
    # The masks are never null. Coalescing tells Spark so, which lets it sort the tokens as primitives.
    tokens = F.sort_array(bind_once(F.coalesce("classes", empty_array), apply_masks))
    line_sets = line_sets.withColumns(
        {"size": F.size("hashes").cast("long"), "tokens": tokens}
    ).drop("classes")

    size = F.col("size")
    prefix_length = (
        size - threshold.least_overlap(size) + 1 + _extra_required_matches(size)
    )
    # A line so short that one extra word would put it below the threshold can only have exact duplicates.
    prefix_length = F.when(
        threshold.reached(size, size, size + 1), prefix_length
    ).otherwise(0)
    line_sets = _with_bitmaps(line_sets).select(
        "line",
        *_DOCUMENT,
        "number",
        size,
        F.xxhash64("tokens").alias("set_hash"),
        "bitmap",
        "fine",
        F.slice("tokens", 1, prefix_length.cast("int")).alias("prefix"),
    )
    return line_sets.withColumn("crowd", _prefix_minhash(F.col("prefix")))


def _with_bitmaps(line_sets: DataFrame) -> DataFrame:
    """Add a 64-bit ``bitmap`` and, for large sets, a 4 x 64-bit ``fine`` bitmap. Each token flips one bit in each."""
    empty_bitmap = F.lit(0).cast("long")
    boundaries = [0, 64, 128, 192, 256]
    is_large = F.col("size") >= _FINE_BITMAP_FROM

    def flip_bit(bits: Column, index: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), index)
        )

    # Add each boundary twice as a sentinel: it can be found among the sorted bit indices, and its two flips cancel out.
    bit_indices = F.concat(
        F.transform("tokens", lambda token: token.bitwiseAND(255).cast("int")),
        F.lit(2 * boundaries),
    )
    line_sets = line_sets.withColumn(
        "places", F.when(is_large, F.sort_array(bit_indices))
    )
    starts = [
        F.array_position("places", boundary).cast("int") for boundary in boundaries
    ]
    line_sets = line_sets.withColumn(
        "quarters",
        F.array(
            *[F.slice("places", start, end - start) for start, end in pairwise(starts)]
        ),
    )
    fine = F.array(
        *[F.aggregate(F.col("quarters")[n], empty_bitmap, flip_bit) for n in range(4)]
    )
    coarse = F.aggregate(
        "tokens",
        empty_bitmap,
        lambda bits, token: flip_bit(bits, token.bitwiseAND(63).cast("int")),
    )
    bitmap = F.when(
        is_large, F.expr("fine[0] ^ fine[1] ^ fine[2] ^ fine[3]")
    ).otherwise(coarse)
    return line_sets.withColumn("fine", F.when(is_large, fine)).withColumn(
        "bitmap", bitmap
    )


def _prefix_minhash(prefix: Column) -> Column:
    """Compute a MinHash over the token bigrams of a prefix. Near-duplicates usually collide; other lines rarely do."""
    bigram_hashes = F.zip_with(
        prefix, F.slice(prefix, 2, F.size(prefix)), lambda a, b: F.xxhash64(a, b)
    )
    return F.array_min(
        F.slice(bigram_hashes, 1, F.greatest(F.size(prefix) - 1, F.lit(1)))
    )


def _extra_required_matches(size: Column) -> Column:
    return F.call_function("div", size, F.lit(_WORDS_PER_EXTRA_MEETING))


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return all but the first line of each word set. ``later`` is false for that same line in a duplicate row."""
    # Finding the first line of a group requires a sort, so filter out unique lines with a cheap count beforehand.
    duplicate_hashes = checkpoint(
        lines.groupBy("set_hash").count().filter("count > 1").select("set_hash")
    )
    lines = lines.join(broadcast_if_small(duplicate_hashes), "set_hash", "left_semi")
    set_keys = ["set_hash", "size", "bitmap"]
    first_lines = lines.groupBy(*set_keys).agg(
        F.min(F.struct(_place(), "line")).alias("first"), F.count("*").alias("lines")
    )
    first_lines = checkpoint(first_lines.filter("lines > 1").drop("lines"))
    duplicates = lines.join(broadcast_if_small(first_lines), set_keys).filter(
        "line != first.line"
    )
    return duplicates.select(
        "line", _place(), (_place() != F.col("first.place")).alias("later")
    )


def _find_near_duplicates(
    docs: DataFrame, lines: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the positions of ``lines`` that are similar to an earlier line. Their word sets must be distinct.

    One match is enough, so pairs within a near-duplicate group need not be enumerated: lines are first compared with
    a few early hub lines, and those that match are marked ``settled`` and skip further searching. Prefixes are then
    matched with a regular join on rare words and a tiled join on frequent words.
    """
    is_candidate = _passes_candidate_filters(threshold)
    is_later = F.col("a.place") > F.col("b.place")
    hubs = broadcast_if_small(checkpoint(_select_hub_entries(lines)))
    hub_matches = (
        _explode_prefix_entries(lines)
        .alias("a")
        .join(hubs.alias("b"), "token")
        .filter(is_candidate & is_later)
    )
    hub_pairs = _select_candidate_pairs(hub_matches)
    hub_duplicates = checkpoint(_verify_candidates(docs, lines, hub_pairs, threshold))

    line_status = (
        _ends(hub_pairs)
        .withColumn("settled", F.lit(False))
        .union(hub_duplicates.select("line", F.lit(True)))
    )
    line_status = checkpoint(
        line_status.groupBy("line").agg(F.max("settled").alias("settled"))
    )
    entries = _explode_prefix_entries(
        lines.join(broadcast_if_small(line_status), "line", "left"), "doc_id", "settled"
    )
    # Only lines in a hub pair have enough candidates to justify shuffling their previous token.
    entries = entries.withColumn(
        "previous", F.when(F.col("settled").isNotNull(), F.col("previous"))
    )
    is_frequent = _has_min_line_frequency(FREQUENT)
    rare = entries.filter(~is_frequent)
    frequent = checkpoint(entries.filter(is_frequent))
    frequent_matches = threshold.meetings(
        frequent.filter("settled IS NOT TRUE"), frequent
    ).filter(is_candidate & is_later)
    is_redundant = F.expr(
        "(a.settled AND a.doc_id > b.doc_id OR b.settled AND b.doc_id > a.doc_id) IS TRUE"
    )
    rare_matches = _join_entries_by_size(
        _assign_size_bands(rare, threshold), threshold
    ).filter(is_candidate & ~is_redundant)
    return hub_duplicates.union(
        _verify_candidates(
            docs,
            lines,
            _select_candidate_pairs(rare_matches, frequent_matches),
            threshold,
        )
    ).select("place")


def _has_min_line_frequency(min_lines: int) -> Column:
    """Check whether an entry's ``token`` occurs in roughly ``min_lines`` lines or more."""
    return (
        F.col("token")
        >= int(_CLASSES_PER_DOUBLING * math.log2(min_lines)) << _HASH_BITS
    )


def _assign_size_bands(entries: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Salt the tokens of common words with a size band so that lines of very different sizes are never joined.

    Two lines join in the band of the longer one. A band is wider than the range of sizes one line can match, so each
    entry is assigned to its own band, and also to the next if its longest possible match falls there.
    """
    size = F.col("size")
    max_size_ratio = 100 / threshold.percent

    def size_band(word_count: Column) -> Column:
        return F.floor(F.log(word_count) / math.log(1.25 * max_size_ratio))

    scaled_size_bound = (100 + threshold.percent) * F.least(
        "rest", size
    ) - threshold.percent * size
    max_match_size = F.greatest(
        F.call_function("div", scaled_size_bound, F.lit(threshold.percent)), size
    )
    is_common = _has_min_line_frequency(_BANDS_FROM)
    band_offsets = F.when(
        is_common & (size_band(max_match_size) > size_band(size)), F.lit([0, 1])
    ).otherwise(F.lit([0]))
    salted_token = F.col("token").bitwiseXOR(
        F.when(is_common, size_band(size) + F.col("step")).otherwise(0)
    )
    return (
        entries.withColumn("step", F.explode(band_offsets))
        .withColumn("token", salted_token)
        .drop("step")
    )


def _join_entries_by_size(entries: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Self-join ``entries`` on token, returning each pair once with the shorter line as ``a``.

    The shorter line's entry must be early enough in its prefix to match a set of the same size. This avoids most
    comparisons, since the later entries hold the most common words.
    """
    partitioned = entries.repartition("token")
    size = F.col("size")
    # Filter with explode: a regular filter would be pushed below the shuffle, so the two sides could not reuse it.
    position_filter = F.explode(
        F.when(threshold.reached(F.col("rest"), size, size), F.lit([True]))
    )
    early_entries = partitioned.withColumn("early", position_filter).drop("early")
    is_shorter = F.expr("a.size < b.size OR a.size = b.size AND a.line < b.line")
    return (
        early_entries.alias("a")
        .join(partitioned.alias("b"), "token")
        .filter(is_shorter)
    )


def _select_candidate_pairs(*match_dfs: DataFrame) -> DataFrame:
    """Return the distinct line pairs ``(a, b)`` with as many prefix token matches as their size requires."""
    pair_columns = [
        F.least("a.line", "b.line"),
        F.greatest("a.line", "b.line"),
        _extra_required_matches(F.least("a.size", "b.size")),
    ]
    matches = union_all(
        df.select(*pair_columns).toDF("a", "b", "extra") for df in match_dfs
    )
    return checkpoint(
        matches.groupBy("a", "b", "extra")
        .count()
        .filter("count > extra")
        .select("a", "b")
    )


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("line"))


def _explode_prefix_entries(lines: DataFrame, *extra_columns: str) -> DataFrame:
    size = F.col("size")
    prefix = F.posexplode("prefix").alias("at", "token")
    exploded = lines.select(
        "line", _place(), size, "bitmap", "fine", *extra_columns, "prefix", prefix
    )
    position_columns = {
        "rest": size - F.col("at") + _extra_required_matches(size),
        "previous": F.get("prefix", F.col("at") - 1),
    }
    return exploded.withColumns(position_columns).drop("at", "prefix")


def _select_hub_entries(lines: DataFrame) -> DataFrame:
    """Return prefix entries for a few early lines of each large bucket, at most ``HUBS_PER_CROWD`` per token."""

    def select_earliest(df: DataFrame, key: str, position: Column) -> DataFrame:
        salted_groups = df.groupBy(key, F.pmod(F.hash(position), F.lit(HUBS_PER_CROWD)))
        return salted_groups.agg(
            F.min_by(F.struct(*df.columns), position).alias("hub")
        ).select("hub.*")

    large_buckets = checkpoint(
        lines.groupBy("crowd").count().filter(F.col("count") >= CROWD).select("crowd")
    )
    hubs = select_earliest(
        lines.join(broadcast_if_small(large_buckets), "crowd"), "crowd", _place()
    )
    return select_earliest(_explode_prefix_entries(hubs), "token", F.col("place"))


def _passes_candidate_filters(threshold: JaccardThreshold) -> Column:
    """Check whether entries ``a`` and ``b`` pass the length, positional and bitmap filters.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference. Pairs
    that already matched on the previous token are skipped, unless their matches need to be counted.
    """

    def hamming_distance(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b))

    def within_bound(distance: Column) -> Column:
        total_size = F.col("a.size").cast("long") + F.col("b.size")
        return (100 + threshold.percent) * distance <= (
            100 - threshold.percent
        ) * total_size

    fine_distance = F.coalesce(
        sum(hamming_distance(F.col("a.fine")[n], F.col("b.fine")[n]) for n in range(4)),
        F.lit(0),
    )
    is_new = F.expr("(a.previous = b.previous) IS NOT TRUE") | (
        _extra_required_matches(F.least("a.size", "b.size")) > 0
    )
    return (
        within_bound(hamming_distance(F.col("a.bitmap"), F.col("b.bitmap")))
        & threshold.may_link()
        & within_bound(fine_distance)
        & is_new
    )


def _verify_candidates(
    docs: DataFrame, lines: DataFrame, pairs: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Verify ``pairs`` against their text and return the ``line`` and ``place`` of the later line in each match."""
    lines_by_doc = lines.join(
        broadcast_if_small(_ends(pairs)), "line", "left_semi"
    ).groupBy(*_DOCUMENT)
    lines_by_doc = checkpoint(
        lines_by_doc.agg(F.collect_list(F.struct("line", "number")).alias("wanted"))
    )

    def attach_text(doc_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda line: line.withField("text", doc_lines[line["number"]])
        )

    source_docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    source_docs = null_safe_join(
        source_docs, broadcast_if_small(lines_by_doc), _DOCUMENT
    )
    line_texts = source_docs.select(
        *_DOCUMENT, F.inline(bind_once(F.split("text", "\n"), attach_text))
    ).distinct()
    size = F.size(F.array_distinct(_split_line_words("text"))).cast("long")
    line_texts = checkpoint(
        line_texts.select("line", _place(), "text", size.alias("size"))
    )
    for side in ("a", "b"):
        side_exprs = [
            f"line {side}",
            f"struct(place, line) {side}_end",
            f"text {side}_text",
            f"size {side}_size",
        ]
        pairs = pairs.join(line_texts.selectExpr(*side_exprs), side)

    a_size, b_size = F.col("a_size"), F.col("b_size")
    overlap = (
        a_size
        + b_size
        - F.size(
            F.array_union(_split_line_words("a_text"), _split_line_words("b_text"))
        )
    )
    similar_pairs = pairs.filter(threshold.reached(overlap, a_size, b_size))
    return similar_pairs.select(F.greatest("a_end", "b_end").alias("end")).select(
        "end.*"
    )
