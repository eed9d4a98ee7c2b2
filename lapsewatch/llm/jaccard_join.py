"""Exact Jaccard self-join of documents on word shingles, using prefix filtering (PPJoin+, Xiao et al. 2008).

Each document is represented by its set of distinct ``width``-word shingles, with ASCII letters lowercased. A shorter
document has a single shingle of all its words. A null text or one without words has an empty set and matches nothing.
Two documents match if their Jaccard similarity is at least ``percent`` percent.

With every set sorted by ascending shingle frequency, matching sets must share a shingle in their prefixes, so only the
prefixes are joined. Length, positional and suffix filters prune pairs that cannot reach the threshold, and each
remaining candidate pair is verified once. Identical texts are deduplicated before the join.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import ColumnBatch, map_batches
from lapsewatch.llm.components import connected_components, map_to_roots
from lapsewatch.llm.frames import pack_rows, id_sort_key, text_key, unpack_rows
from lapsewatch.llm.shingles import find_shared_shingles
from lapsewatch.llm.similarity import JaccardThreshold
from lapsewatch.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    join_group_summary,
)
from lapsewatch.runtime import checkpoint

SHINGLE_WIDTH = 5
SIMILARITY_PERCENT = 80
# A shingle that appears in more prefixes than this likely indicates a group of near-duplicates.
LARGE_BUCKET_THRESHOLD = 4

_SUFFIX_FILTER_DEPTH = 3


def find_similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WIDTH, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return every matching pair of distinct texts as ``doc_id``, ``other_id`` and ``similarity``.

    Each text is represented by the smallest id among its exact duplicates, the ``class_id`` of
    :func:`find_similarity_groups`. The output is quadratic in the size of a near-duplicate group, so use that function
    to find groups.
    """
    join = _PrefixFilterJoin(docs, width, percent)
    matches = join.verified(
        join.candidates(
            join.entries, join.entries, F.col("a.text_key") < F.col("b.text_key")
        )
    )
    for side in ("a", "b"):
        matches = matches.join(
            join.classes.select(
                F.col("text_key").alias(side), F.col("first").alias(f"{side}_doc")
            ),
            side,
        )
    id_columns = [
        F.least("a_doc", "b_doc")["doc_id"],
        F.greatest("a_doc", "b_doc")["doc_id"],
    ]
    return matches.select(*id_columns, "similarity").toDF(
        "doc_id", "other_id", "similarity"
    )


def find_similarity_groups(
    docs: DataFrame, width: int = SHINGLE_WIDTH, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Assign each row of ``docs`` to a connected component of the similarity graph, returning one row per input row:

    - ``doc_id``, ``text_key`` and ``n_shingles``, the size of its shingle set;
    - ``class_id`` and ``component_id``: the smallest id among its exact duplicates and in its group, respectively;
    - ``is_first``: whether it is the group's representative, the document that provides the ``component_id``.

    A document without words forms a singleton group. Null ids sort last, so a group's id is null only if all its ids
    are. Ties between different texts with the same id are broken by text key. Duplicate rows get identical results.
    """
    join = _PrefixFilterJoin(docs, width, percent)
    texts = join.classes.join(join.sizes, "text_key").withColumn(
        "root", F.col("text_key")
    )
    texts = checkpoint(map_to_roots(texts, join.components(), "root"))
    groups = texts.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("texts")
    )
    texts = texts.join(checkpoint(groups.filter("texts > 1")), "root", "left")

    empty_doc_key = F.when(F.col("size") == 0, id_sort_key("doc_id", "text_key"))
    representative = F.coalesce(empty_doc_key, "leader", "first")
    return join.members.join(texts, "text_key").select(
        "doc_id",
        "text_key",
        F.col("size").alias("n_shingles"),
        F.coalesce(empty_doc_key, "first")["doc_id"].alias("class_id"),
        representative["doc_id"].alias("component_id"),
        (representative == id_sort_key("doc_id", "text_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the first document of each :func:`find_similarity_groups` group unchanged, dropping duplicate rows too."""
    join_keys = ["doc_id", "text_key"]
    row_counts = (
        find_similarity_groups(docs, width, percent)
        .groupBy(*join_keys, "is_first")
        .count()
    )
    duplicates = checkpoint(row_counts.filter("NOT is_first OR count > 1"))
    packed = pack_rows(docs, doc_id=F.col("doc_id"), text_key=text_key(F.col("text")))
    deduplicated = null_safe_join(
        packed,
        broadcast_if_small(duplicates.select(*join_keys)),
        join_keys,
        "left_anti",
    )
    if not (
        repeated_keys := duplicates.filter("is_first").select(*join_keys)
    ).isEmpty():
        repeated_rows = null_safe_join(
            packed, broadcast_if_small(repeated_keys), join_keys, "left_semi"
        )
        deduplicated = deduplicated.unionByName(repeated_rows.dropDuplicates(join_keys))
    return unpack_rows(deduplicated)


class _PrefixFilterJoin:
    """The intermediate tables and stages of a prefix-filter self-join.

    ``members`` holds each row's id and text key, and ``classes`` the first document of each distinct text. ``sets``
    holds the shared shingles of texts that have enough of them to match. Shingles unique to one text would sort first,
    so they shorten the prefix. ``entries`` has one row per prefix shingle, with the number of shingles from that
    position onward in ``rest``.
    """

    def __init__(self, docs: DataFrame, width: int, percent: int):
        self.threshold = JaccardThreshold(percent)
        keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
        self.members = checkpoint(keyed.drop("text"))
        self.classes = checkpoint(
            self.members.groupBy("text_key").agg(
                F.min(id_sort_key("doc_id", "text_key")).alias("first"),
                F.count("*").alias("copies"),
            )
        )
        duplicate_keys = broadcast_if_small(
            self.classes.filter("copies > 1").select("text_key")
        )
        texts = keyed.select("text_key", F.coalesce("text", F.lit("")).alias("text"))
        unique, duplicated = (
            texts.join(duplicate_keys, "text_key", how)
            for how in ("left_anti", "left_semi")
        )
        self.sizes, shared_shingles = find_shared_shingles(
            unique.union(duplicated.distinct()), width
        )

        prefix_length = (
            F.size("ranks") - self.threshold.least_overlap(F.col("size")) + 1
        ).cast("int")
        self.sets = checkpoint(
            shared_shingles.join(self.sizes, "text_key").filter(prefix_length > 0)
        )
        prefixes = self.sets.select(
            "text_key",
            "size",
            F.size("ranks").alias("shared"),
            F.posexplode(F.slice("ranks", 1, prefix_length)),
        )
        self.entries = prefixes.selectExpr(
            "col AS token", "text_key", "size", "shared - pos AS rest"
        )

    def components(self) -> DataFrame:
        """Compute the similarity graph's connected components without enumerating pairs in near-duplicate groups.

        Each text is first compared with the hub of its largest bucket, which connects most of any large group. The
        prefix join then covers every pair that is not yet connected. For each shingle, at least one side of such a pair
        is outside the group with the most entries for that shingle, so only entries outside that group need to probe.
        """
        hub_pairs = checkpoint(self._hub_pairs())
        hub_components = connected_components(self.verified(hub_pairs))
        entries = checkpoint(
            map_to_roots(
                self.entries.withColumn("group", F.col("text_key")),
                hub_components,
                "group",
            )
        )

        largest_group = F.max(F.struct("count", "group"))["group"].alias("largest")
        token_stats = entries.groupBy("token", "group").count().groupBy("token")
        token_stats = token_stats.agg(
            largest_group, F.sum("count").alias("entries"), F.count("*").alias("groups")
        )
        token_stats = checkpoint(token_stats.filter("groups > 1").drop("groups"))
        entries = checkpoint(
            join_group_summary(entries, token_stats, ["token"], "entries").drop(
                "entries"
            )
        )
        is_canonical_order = (F.col("b.group") == F.col("b.largest")) | (
            F.col("a.group") < F.col("b.group")
        )
        pairs = self.candidates(
            entries.filter("group != largest"), entries, is_canonical_order
        )
        checked_pairs = hub_pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        new_edges = self.verified(pairs.join(checked_pairs, ["a", "b"], "left_anti"))
        return connected_components(
            new_edges.select("a", "b").union(hub_components.select("node", "root"))
        )

    def _hub_pairs(self) -> DataFrame:
        """Pair each text with the hub of its largest bucket: the member with the smallest share of rarer shingles."""
        entry = F.struct(
            (1 - F.col("rest") / F.col("size")).alias("apart"),
            "text_key",
            "size",
            "rest",
        )
        buckets = self.entries.groupBy("token").agg(
            F.count("*").alias("crowd"), F.min(entry).alias("b")
        )
        bucketed = join_group_summary(
            self.entries,
            checkpoint(buckets.filter(F.col("crowd") > LARGE_BUCKET_THRESHOLD)),
            ["token"],
            "crowd",
        )
        candidates = (
            bucketed.withColumn("a", entry)
            .filter("a.text_key != b.text_key")
            .filter(self.threshold.may_link())
        )
        best_hub = F.max(
            F.struct("crowd", F.col("b.text_key").alias("b"), "token")
        ).alias("best")
        hub_pairs = (
            candidates.groupBy(F.col("text_key").alias("a"))
            .agg(best_hub)
            .select("a", "best.b", "best.token")
        )
        pair = F.min(F.struct("a", "b", "token")).alias("pair")
        return (
            hub_pairs.groupBy(F.least("a", "b"), F.greatest("a", "b"))
            .agg(pair)
            .select("pair.*")
        )

    def candidates(
        self, probes: DataFrame, targets: DataFrame, condition: Column
    ) -> DataFrame:
        """Return distinct pairs ``(a, b)`` passing the length and positional filters, with their first ``token``."""
        joined = self.threshold.meetings(probes, targets).filter(condition)
        pair_keys = F.least("a.text_key", "b.text_key").alias("a"), F.greatest(
            "a.text_key", "b.text_key"
        ).alias("b")
        return joined.groupBy(*pair_keys).agg(F.min("token").alias("token"))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` that pass the suffix filter and reach the threshold, with their ``similarity``."""
        for side in ("a", "b"):
            pairs = pairs.join(
                self.sets.selectExpr(
                    f"text_key {side}", f"size {side}_size", f"ranks {side}_ranks"
                ),
                side,
            )
        return map_batches(
            pairs,
            partial(_verify_pairs, threshold=self.threshold),
            "a binary, b binary, similarity double",
        )


def _verify_pairs(
    pairs: pa.RecordBatch, threshold: JaccardThreshold
) -> list[ColumnBatch]:
    a_sizes, b_sizes, join_tokens = (
        pairs.column(name).to_numpy() for name in ("a_size", "b_size", "token")
    )
    overlaps = np.zeros(len(pairs), np.int64)
    for row, rank_lists in enumerate(
        zip(pairs.column("a_ranks"), pairs.column("b_ranks"), strict=True)
    ):
        a, b = (ranks.values.to_numpy() for ranks in rank_lists)
        i = a.searchsorted(join_tokens[row]) + 1
        j = b.searchsorted(join_tokens[row]) + 1
        if threshold.reached(
            min(i, j) + overlap_upper_bound(a[i:], b[j:]), a_sizes[row], b_sizes[row]
        ):
            overlaps[row] = len(np.intersect1d(a, b, assume_unique=True))
    is_match = threshold.reached(overlaps, a_sizes, b_sizes)
    similarity = overlaps / (a_sizes + b_sizes - overlaps)
    return [
        {side: pairs.column(side).filter(is_match) for side in "ab"}
        | {"similarity": similarity[is_match]}
    ]


def overlap_upper_bound(
    a: np.ndarray, b: np.ndarray, depth: int = _SUFFIX_FILTER_DEPTH
) -> int:
    """Bound the overlap of two sorted sets by recursively splitting both at the median of ``a`` (the suffix filter)."""
    if not depth or not len(a) or not len(b):
        return min(len(a), len(b))
    mid = len(a) // 2
    left = b.searchsorted(a[mid])
    right = b.searchsorted(a[mid], "right")
    halves_bound = overlap_upper_bound(
        a[:mid], b[:left], depth - 1
    ) + overlap_upper_bound(a[mid + 1 :], b[right:], depth - 1)
    return halves_bound + right - left
