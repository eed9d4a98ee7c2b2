"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from lapsewatch.llm import line_dedup, queries
from lapsewatch.llm.line_dedup import remove_duplicate_lines
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    random_words,
    is_similar,
    with_conflicting_columns,
)


def brute_force_dedup(rows, percent=80):
    seen_word_sets, result = [], []
    for doc_id, text in sorted(rows):
        kept_lines = []
        for line in text.split("\n"):
            words = set(WORD_PATTERN.findall(line))
            if not any(is_similar(words, other, percent) for other in seen_word_sets):
                kept_lines.append(line)
            seen_word_sets.append(words)
        result.append(
            (doc_id, "\n".join(kept_lines), text.count("\n") + 1 - len(kept_lines))
        )
    return result


def generate_near_duplicate_rows(seed):
    """Generate small and large clusters of lines of varying length, with similarity above and below the threshold."""
    rng, lines = random.Random(seed), ["", " ", "\t"]
    for length, max_cluster_size in [
        (2, 9),
        (4, 20),
        (5, 20),
        (12, 80),
        (40, 60),
        (130, 12),
        (190, 12),
        (900, 6),
        (30_000, 3),
    ]:
        for cluster_size in (2, max_cluster_size):
            original = random_words(rng, length, 10**6)
            lines += [
                " ".join(
                    apply_random_edits(rng, original, rng.randrange(length // 4 + 2))
                )
                for _ in range(cluster_size)
            ]
    lines += [
        rng.choice(" \t").join(random_words(rng, rng.randrange(3, 12), 12))
        for _ in range(200)
    ]
    rng.shuffle(lines)
    return [
        (doc_id, "\n".join(lines[doc_id::70])) for doc_id in rng.sample(range(70), 70)
    ]


@pytest.mark.parametrize(
    ("percent", "buckets", "frequent"), [(80, 1 << 16, 10_000), (60, 1 << 12, 40)]
)
def test_deduplication_matches_brute_force(
    spark, like_a_cluster, monkeypatch, percent, buckets, frequent
):
    monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
    rows = generate_near_duplicate_rows(percent)
    actual = remove_duplicate_lines(documents(spark, rows), percent, buckets).collect()
    assert_same_rows(actual, brute_force_dedup(rows, percent))


def test_handles_edge_case_rows_ties_and_threshold_boundary(spark):
    rows = [
        (2, "a b c d e\n\nx y z\nb c d e f g"),
        (1, "a b c d\n\nx y z w\nz y x w"),
        (3, "a b c d e f"),
    ]
    rows += [*EDGE_CASE_ROWS, (9999, "a text that has lost its id along the way")]
    actual = remove_duplicate_lines(
        with_conflicting_columns(documents(spark, rows), "removed", "line"),
        rarity_buckets=64,
    ).collect()
    expected = [
        (2, "\nx y z\nb c d e f g", 1),
        (1, "a b c d\n\nx y z w", 1),
        (3, "", 1),
        (None, "", 1),
    ]
    expected += [(doc_id, text, 0) for doc_id, text in rows[3:] if doc_id or not text]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines_removed) for row in actual], expected
    )
    assert_conflicting_columns_preserved(actual[0], "removed", "line")


def test_job_matches_brute_force(spark, small_dir):
    rows = (
        queries.load(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.deduplicated_lines(spark, small_dir).collect(), brute_force_dedup(rows)
    )


def test_word_frequencies_are_not_inlined_in_plan_or_copied_per_row(spark):
    docs_df = documents(spark, [(1, "a b c d e\nb c d e f")])
    plan = get_physical_plan(
        line_dedup._build_line_sets(
            docs_df, line_dedup.JaccardThreshold(80), line_dedup.RARITY_BUCKETS
        )
    )
    assert len(plan) < 50_000
    assert "classes#" not in plan


def test_splits_words_on_ascii_whitespace_only(spark):
    lines = [
        "",
        "  ",
        " a  b ",
        *(f"a{space}b c{space}" for space in "\t\x0b\x0c\r\x1c\x85\xa0\u2003"),
    ]
    actual = (
        documents(spark, list(enumerate(lines)))
        .select("doc_id", line_dedup._split_line_words("text"))
        .collect()
    )
    assert [words for _, words in sorted(actual)] == list(
        map(WORD_PATTERN.findall, lines)
    )


def test_join_uses_only_leading_entries_of_shorter_line_and_reuses_shuffle(
    spark, like_a_cluster
):
    rows = [
        (1, 7, 20, 20),
        (2, 7, 20, 20),
        (3, 7, 20, 16),
        (4, 7, 22, 18),
        (5, 7, 19, 16),
        (6, 8, 20, 20),
    ]
    entries_df = spark.createDataFrame(
        rows, "line LONG, token LONG, size LONG, rest LONG"
    )
    candidates_df = line_dedup._join_entries_by_size(
        entries_df, line_dedup.JaccardThreshold(80)
    )
    candidates_df = candidates_df.select("a.line", "b.line", "a.rest", "b.rest")
    assert sorted(row[:2] for row in candidates_df.collect()) == [
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 3),
        (2, 4),
    ]
    assert "ReusedExchange" in get_physical_plan(candidates_df)


def test_bitmaps_xor_token_bits_without_filtering_per_segment(spark):
    rng = random.Random(5)
    token_sets = [
        [rng.getrandbits(62) for _ in range(size)] for size in (1, 95, 96, 700)
    ]
    token_sets += [list(range(0, 64 * 97, 64)), list(range(255, 256 * 99, 256))]
    tokens_df = spark.createDataFrame(
        [(len(tokens), tokens) for tokens in token_sets],
        "size LONG, tokens ARRAY<LONG>",
    )
    bitmaps_df = line_dedup._with_bitmaps(tokens_df)
    assert "filter(" not in get_physical_plan(bitmaps_df)
    for row in bitmaps_df.collect():
        coarse, fine = 0, [0] * 4
        for token in row.tokens:
            coarse ^= 1 << token % 64
            fine[token // 64 % 4] ^= 1 << token % 64
        assert row.bitmap % 2**64 == coarse
        assert (row.fine and [segment % 2**64 for segment in row.fine]) == (
            fine if len(row.tokens) >= 96 else None
        )


def test_tokenizes_once_and_unpersists_hashes_before_joins(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(row):
        read_count.add(1)
        return row

    rdd = spark.sparkContext.parallelize(
        [(1, "a b  c d e\n\na b a"), (2, " a\tf")], 1
    ).map(count_read)
    docs_df = rdd.toDF("doc_id LONG, text STRING")
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    with line_dedup._materialize_line_sets(
        docs_df, line_dedup.JaccardThreshold(80), 64
    ) as lines_df:
        assert set(get_cached_rdds()) <= cached_before
        assert_same_rows(
            lines_df.select("doc_id", "number", "size").collect(),
            [(1, 0, 5), (1, 2, 2), (2, 0, 2)],
        )
    assert read_count.value == 2


def test_prefix_contains_words_with_lowest_line_frequency(spark):
    docs_df = documents(
        spark,
        [
            (i, f"a b c d e f g own{i} own{i} three{i // 3} seven{i // 7}")
            for i in range(21)
        ],
    )
    actual = line_dedup._build_line_sets(
        docs_df, line_dedup.JaccardThreshold(80), line_dedup.RARITY_BUCKETS
    ).collect()
    assert [[token >> 56 for token in row.prefix] for row in actual] == [[3, 6, 9]] * 21


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_size_bands_reduce_comparisons_without_losing_candidate_pairs(spark, percent):
    threshold = line_dedup.JaccardThreshold(percent)
    common_token = 30 << 56
    rows = [
        (size, max(1, size + 1 - offset))
        for size in range(1, 301)
        for offset in (0, 1, size // 9, size // 5)
    ]
    rows = [(line_id, common_token, *row) for line_id, row in enumerate(rows)]
    entries_df = spark.createDataFrame(
        rows, "line LONG, token LONG, size LONG, rest LONG"
    )
    unbanded_df = line_dedup._join_entries_by_size(entries_df, threshold)
    banded_df = line_dedup._join_entries_by_size(
        line_dedup._assign_size_bands(entries_df, threshold), threshold
    )

    def collect_candidate_pairs(joined_df):
        return set(
            joined_df.filter(threshold.may_link()).select("a.line", "b.line").collect()
        )

    assert (
        collect_candidate_pairs(banded_df)
        == collect_candidate_pairs(unbanded_df)
        != set()
    )
    assert banded_df.count() < unbanded_df.count()
