"""Tests for the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapsewatch.llm import queries, queries_sql
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.jaccard_join import (
    drop_near_duplicates,
    overlap_upper_bound,
    find_similar_pairs,
    find_similarity_groups,
)
from lapsewatch.llm.shingles import find_shared_shingles
from lapsewatch.llm.similarity import tiled_join
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    documents,
    apply_random_edits,
    random_words,
    is_similar,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


@pytest.fixture(scope="module")
def texts():
    """Return clusters near the threshold, a chain of edits, texts sharing a passage, and short and long texts."""
    rng = random.Random(4)
    corpus, shared_passage, chain_words = (
        [],
        random_words(rng, 60),
        random_words(rng, 100),
    )
    for cluster_size in (2, 3, 6, 60):
        original = random_words(rng, rng.randrange(60, 200))
        corpus += [
            apply_random_edits(rng, original, rng.randrange(1, 7))
            for _ in range(cluster_size)
        ]
    corpus += [
        chain_words := apply_random_edits(rng, chain_words, 2) for _ in range(25)
    ]
    corpus += [
        shared_passage + random_words(rng, rng.randrange(4, 30)) for _ in range(30)
    ]
    corpus += [
        long_doc := random_words(rng, 100_000),
        apply_random_edits(rng, long_doc, 300),
        list("abcdefgh"),
        list("abcdefghi"),
    ]
    corpus = [
        *map(" ".join, corpus),
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "two words more",
        "É",
        "é",
    ]
    corpus += corpus[:5]
    rng.shuffle(corpus)
    return corpus


def brute_force_similar_pairs(texts, percent):
    sets = list(map(shingles, texts))
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_similar(sets[a], sets[b], percent)
    ]
    return {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs}


def test_groups_match_brute_force(spark, texts, like_a_cluster):
    component_ids = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(texts, 80):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    groups_df = find_similarity_groups(documents(spark, list(enumerate(texts))))
    expected = [
        (i, len(shingles(text)), component_ids[i], component_ids[i] == i)
        for i, text in enumerate(texts)
    ]
    assert_same_rows(
        groups_df.select("doc_id", "n_shingles", "component_id", "is_first").collect(),
        expected,
    )
    assert (
        component_ids[texts.index("a b c d e f g h")]
        == component_ids[texts.index("a b c d e f g h i")]
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_pairs_match_brute_force(spark, texts, percent):
    first_ids = set(map(texts.index, texts))
    expected = [
        (*pair, jaccard)
        for pair, jaccard in brute_force_similar_pairs(texts, percent).items()
        if first_ids >= set(pair)
    ]
    assert_same_rows(
        find_similar_pairs(
            documents(spark, list(enumerate(texts))), percent=percent
        ).collect(),
        expected,
    )


def test_finds_all_shared_shingles_with_heavy_hitters_and_many_buckets(spark, texts):
    distinct_texts = sorted(set(filter(None, texts)))
    shingle_counts = Counter(
        shingle for text in distinct_texts for shingle in shingles(text)
    )
    texts_df = spark.createDataFrame(
        [(b"%d" % i, text) for i, text in enumerate(distinct_texts)],
        "text_key binary, text string",
    )
    shared = find_shared_shingles(
        texts_df, 5, bucket_shingles=50_000, heavy_texts=5
    ).shared.collect()
    expected = Counter(
        {
            i: sum(shingle_counts[shingle] > 1 for shingle in shingles(text))
            for i, text in enumerate(distinct_texts)
        }
    )
    assert {int(row.text_key): len(row.ranks) for row in shared} == +expected
    rank_counts = Counter(rank for row in shared for rank in row.ranks)
    assert sorted(rank_counts.values()) == sorted(
        count for count in shingle_counts.values() if count > 1
    )
    assert rank_counts[min(rank_counts)] == 2 and rank_counts[max(rank_counts)] > 25


def test_undercounted_heavy_hitter_has_same_rank_in_all_buckets(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    # Only the first Arrow batch contains the shingle twice, so only 2 of its 7 texts are counted.
    rows = [
        (b"%d" % i, f"a b c d e w{i}" if i < 2 or i % 2 else f"w{i}") for i in range(12)
    ]
    texts_df = spark.createDataFrame(rows, "text_key binary, text string").coalesce(1)
    shared = find_shared_shingles(
        texts_df, 5, bucket_shingles=10, heavy_texts=2
    ).shared.collect()
    assert list(Counter(rank for row in shared for rank in row.ranks).values()) == [7]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "A text that has lost its id along the way here"),
        (9004, "ONE id stands for this text"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "text_key", "is_first")
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == {
        1: 1,
        9001: 1,
        9002: 1,
        9003: 1,
        9004: 2,
        9005: 1,
        9006: 1,
        None: 1,
    }
    assert_conflicting_columns_preserved(deduplicated[0], "text_key", "is_first")


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)))
def test_suffix_filter_never_underestimates_overlap(a, b):
    assert (
        len(a & b)
        <= overlap_upper_bound(np.array(sorted(a)), np.array(sorted(b)))
        <= min(len(a), len(b))
    )


def test_suffix_filter_rejects_disjoint_ranges():
    assert overlap_upper_bound(np.arange(100), np.arange(100, 200)) < 15


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(30), 30)
    edges = [
        *zip(path, path[1:], strict=False),
        *((150, leaf) for leaf in range(100, 140)),
        (7, 7),
        (200, 200),
    ]
    expected = dict.fromkeys(range(1, 30), 0) | dict.fromkeys(
        [*range(101, 140), 150], 100
    )
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )


def test_tiled_join_emits_each_pair_once(spark):
    left_df, right_df = (
        spark.range(size).selectExpr("id", "least(id % 9, 2) AS key")
        for size in (40, 25)
    )
    expected = (
        left_df.alias("a")
        .join(right_df.alias("b"), "key")
        .select("a.id", "b.id")
        .collect()
    )
    assert_same_rows(
        tiled_join(left_df, right_df, ["key"], tile_rows=4)
        .select("a.id", "b.id")
        .collect(),
        expected,
    )


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, medium_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        medium_dir,
    )
