"""Tests that shards are balanced, have contiguous slots, and cut far fewer links than random assignment."""

import random
import zlib
from collections import defaultdict

import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.sharding import assign_shards, build_group_links
from lapsewatch.schema import InputError
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
)

LINKS_SCHEMA = "doc_id long, other_id long"


def assert_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    sizes = list(map(len, slots))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert slots == [list(range(size)) for size in sizes]


def test_colocates_communities_when_only_swaps_are_possible(spark):
    rng = random.Random(10)
    links = [
        (i, i // 50 * 50 + rng.randrange(50)) for i in range(200) for _ in range(6)
    ]
    rows = assign_shards(
        spark.range(200).toDF("doc_id"), spark.createDataFrame(links, LINKS_SCHEMA), 4
    ).collect()
    assert_balanced_and_contiguous(rows, 4)
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in links) < 0.35 * len(
        links
    )


def test_skewed_group_fills_a_shard_and_edge_case_rows_get_slots(spark, like_a_cluster):
    rows = [
        (i, "hot" if i % 3 == 0 else f"pair{i // 3}" if i < 60 else None)
        for i in range(240)
    ]
    rows += [(None, "hot"), (None, None), (1, "pair0"), (1, "pair0"), (500, "")]
    items_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, topic string"),
        "seat",
        "shard",
        "group",
    )
    links_df = build_group_links(items_df, "topic").union(
        spark.createDataFrame([(1, 999), (None, 2), (4, 4)], LINKS_SCHEMA)
    )
    sharded_df = assign_shards(items_df, links_df, 8)
    assert_no_python_udfs(sharded_df)
    actual = sharded_df.collect()
    assert sorted(map(repr, rows)) == sorted(
        repr((row.doc_id, row.topic)) for row in actual
    )
    assert_balanced_and_contiguous(actual, 8)
    assert (
        max(
            sum(row.topic == "hot" and row.shard == shard for row in actual)
            for shard in range(8)
        )
        >= 24
    )
    assert_conflicting_columns_preserved(actual[0], "seat", "group")


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards_and_no_links(spark, count):
    rows = assign_shards(
        spark.range(count).toDF("doc_id"), spark.createDataFrame([], LINKS_SCHEMA), 5
    ).collect()
    assert len(rows) == count
    assert_balanced_and_contiguous(rows, 5)


def test_rejects_zero_shards(spark):
    with pytest.raises(InputError, match="number of shards"):
        assign_shards(
            spark.range(1).toDF("doc_id"), spark.createDataFrame([], LINKS_SCHEMA), 0
        )


def test_groups_span_minimum_number_of_shards(spark, tmp_path):
    group_sizes = [400, 70, 30, 25, 20, 20, *[9] * 10, *[2] * 50, *[1] * 445]
    texts = [str(group) for group, size in enumerate(group_sizes) for _ in range(size)]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.balanced_shards(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1_200))
    assert_balanced_and_contiguous(rows, 40)
    shards_by_group = [set() for _ in group_sizes]
    for row in rows:
        shards_by_group[int(texts[row.doc_id])].add(row.shard)
    assert list(map(len, shards_by_group)) == [14, 3, *[1] * (len(group_sizes) - 2)]


def test_job_colocates_duplicate_texts(spark, medium_dir, tmp_path):
    docs_df = queries.load(spark, medium_dir, "documents").select("doc_id", "text")
    docs_df = docs_df.union(
        spark.createDataFrame(
            [(-1, None), (-2, ""), (-3, "é" * 1_000_000)], docs_df.schema
        )
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    texts = dict(docs_df.collect())
    rows = queries.balanced_shards(spark, str(tmp_path)).collect()
    assert_balanced_and_contiguous(rows, 40)
    shards_by_text = defaultdict(list)
    for row in rows:
        text = texts.pop(row.doc_id)
        text_bytes = (text or "").encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert (row.law, row.grown_shard) == ("rows", None)
        shards_by_text[text].append(row.shard)
    is_colocated = [
        len(set(shards)) == 1 for shards in shards_by_text.values() if len(shards) > 1
    ]
    assert not texts and sum(is_colocated) >= 0.95 * len(is_colocated)
