"""Partition documents into equal-sized shards, co-locating linked documents with balanced label propagation.

Based on Ugander and Backstrom (2013): each linked document proposes a move to the shard with most of its neighbours.
Quotas accept the highest-gain moves, provided the target has free capacity or other documents move out. Unlinked
documents do not affect the edge cut, so they are assigned last to fill the remaining capacity.

The leaves of a star graph only ever propose their hub's shard, so propagation cannot co-locate those that overflow
it. If that would happen, the stars are bin-packed into shards before propagation starts.
"""

from collections import Counter, deque
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import sum_or_zero
from lapsewatch.llm.expressions import array_literal
from lapsewatch.llm.frames import pack_rows, store, unpack_rows
from lapsewatch.operators.joins import broadcast_if_small
from lapsewatch.operators.ordering import with_row_numbers
from lapsewatch.operators.reshaping import alias_columns
from lapsewatch.runtime import checkpoint
from lapsewatch.schema import InputError

MAX_PASSES = 10
# Quotas are computed on the driver, which collects up to two rows per ordered pair of shards.
MAX_SHARDS = 1_000

ShardPair = tuple[int, int]


def build_group_links(df: DataFrame, group_col: str) -> DataFrame:
    """Build ``(doc_id, other_id)`` links from each document to the smallest id with the same ``group_col`` value.

    Each group forms a star graph, so the link count is linear in group size. Null groups and null ids get no links.
    """
    members = df.select("doc_id", F.col(group_col).alias("group")).dropna()
    hubs = members.groupBy("group").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last")
    )
    hubs = checkpoint(hubs.filter("other_id != last").drop("last"))
    return members.join(hubs, "group").filter("doc_id != other_id").drop("group")


def assign_shards(
    items: DataFrame, links: DataFrame, num_shards: int, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous zero-based ``slot`` within it, keeping cross-shard ``links`` low.

    Shard row counts differ by at most one, so a group larger than a shard is split. ``items`` needs a ``doc_id``
    column and is shuffled, so drop the text first. ``links`` has undirected ``doc_id`` and ``other_id`` pairs.
    Self-loops, duplicate links and links with a null or unknown endpoint are ignored. Every row gets a unique slot:
    rows with a null id are unlinked, and if several rows share an id, only one takes its links. Propagation stops
    when no move is possible, when the edge cut stops decreasing, or after ``max_passes``.
    """
    if not 0 < num_shards <= MAX_SHARDS:
        raise InputError(
            f"the number of shards must be from 1 to {MAX_SHARDS}, not {num_shards}"
        )
    packed_rows = checkpoint(pack_rows(items, doc_id=F.col("doc_id")))
    num_rows = packed_rows.count()
    capacity = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    indexed_rows = with_row_numbers(
        packed_rows, [F.xxhash64("doc_id"), "doc_id"], "seat", start=0, has_copies=True
    )

    edges, assignments = _build_graph(indexed_rows, links)
    assignments = _propagate_labels(
        edges,
        _assign_initial_shards(store(assignments, "linked"), capacity),
        capacity,
        max_passes,
    )

    linked_counts = Counter(dict(assignments.groupBy("shard").count().collect()))
    numbered = indexed_rows.join(assignments.select("seat", "shard"), "seat", "left")
    numbered = with_row_numbers(
        checkpoint(numbered), ["seat"], "place", by=["shard"], start=0
    )
    # Unlinked rows are numbered as one group, then split into ranges by each shard's remaining capacity.
    range_ends = array_literal(
        accumulate(
            capacity[shard] - linked_counts[shard] for shard in range(num_shards)
        ),
        "long",
    )
    position = F.col("place")
    numbered = numbered.withColumn(
        "fills", F.size(F.filter(range_ends, lambda end: end <= position))
    )
    free_slot = array_literal(capacity, "long")[F.col("fills")] - (
        range_ends[F.col("fills")] - position
    )
    slot = F.when(F.col("shard").isNull(), free_slot).otherwise(position)
    return unpack_rows(numbered, shard=F.coalesce("shard", "fills"), slot=slot)


def _build_graph(
    indexed_rows: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edges in both directions, and the linked documents with ``seat`` (row index), ``side`` and ``hub``.

    Neighbours that move simultaneously can swap shards indefinitely, so nodes are split into two sides and only one
    side moves per pass. ``side`` is true if most of a node's neighbours rank higher by degree, which separates the
    leaves of a star from its hub. ``hub`` is the row index of a leaf's only neighbour; other nodes use their own.
    """
    endpoints = F.explode(
        F.array(F.array("doc_id", "other_id"), F.array("other_id", "doc_id"))
    ).alias("ends")
    edges = (
        links.filter("doc_id != other_id")
        .select(endpoints)
        .selectExpr("ends[0] AS doc_id", "ends[1] AS other_id")
    )
    edges = checkpoint(edges.distinct())
    nodes = indexed_rows.groupBy("doc_id").agg(F.min("seat").alias("seat"))
    nodes = checkpoint(nodes.join(edges.groupBy("doc_id").count(), "doc_id"))
    neighbours = nodes.selectExpr("doc_id AS other_id", "struct(count, seat) AS other")
    neighbour_ranks_higher = F.col("other") > F.struct("count", "seat")
    valid_edges = edges.join(neighbours, "other_id").join(nodes, "doc_id")
    side = 2 * F.count_if(neighbour_ranks_higher) > F.count("*")
    hub = F.when(side & (F.count("*") == 1), F.max("other.seat")).otherwise(
        F.col("seat")
    )
    return edges, valid_edges.groupBy("doc_id", "seat").agg(
        side.alias("side"), hub.alias("hub")
    )


def _assign_initial_shards(nodes: DataFrame, capacity: Sequence[int]) -> DataFrame:
    """Assign each node a ``shard``: round-robin by row index if every star fits its hub's shard, else by bin packing."""
    num_shards = len(capacity)
    node_columns = ["doc_id", "seat", "side"]
    if all(
        num_docs <= capacity[shard]
        for shard, num_docs in nodes.groupBy(F.col("hub") % num_shards)
        .count()
        .collect()
    ):
        return nodes.select(
            *node_columns, (F.col("seat") % num_shards).cast("int").alias("shard")
        )

    stars = store(nodes.groupBy("hub").agg(F.count("*").alias("size")), "stars")
    ranges = _bin_pack_stars(dict(stars.groupBy("size").count().collect()), capacity)
    range_structs = F.arrays_zip(
        *(array_literal(column, "long") for column in zip(*ranges, strict=True))
    )
    ranges = (
        nodes.sparkSession.range(1)
        .select(F.inline(range_structs))
        .toDF("size", "start", "end", "shard")
    )
    ranked = with_row_numbers(
        store(nodes.join(stars, "hub"), "stars"),
        ["hub", "side", "seat"],
        "turn",
        by=["size"],
    )
    assignments = ranked.join(broadcast_if_small(ranges), "size").filter(
        "start < turn AND turn <= end"
    )
    return assignments.select(*node_columns, F.col("shard").cast("int"))


def _bin_pack_stars(
    star_counts: Mapping[int, int], capacity: Sequence[int]
) -> list[tuple[int, int, int, int]]:
    """Pack stars into shards, returning ``(size, start, end, shard)`` ranges over the nodes of each star size.

    ``star_counts`` maps each size to its number of stars. Uses best-fit decreasing: the largest stars go first, each
    into the fullest shard that can hold it. A star too large for any shard fills the emptiest shards until the
    remainder fits.
    """
    free_capacity = dict(enumerate(capacity))
    ranges = []
    for size, num_stars in sorted(star_counts.items(), reverse=True):
        start = 0
        while start < size * num_stars:
            needed = size - start % size
            candidates = [
                shard for shard in free_capacity if free_capacity[shard] >= needed
            ]
            shard = (
                min(candidates, key=free_capacity.get)
                if candidates
                else max(free_capacity, key=free_capacity.get)
            )
            whole_stars = free_capacity[shard] // size if needed == size else 0
            end = min(
                start + (whole_stars * size or min(needed, free_capacity[shard])),
                size * num_stars,
            )
            ranges.append((size, start, end, shard))
            free_capacity[shard] -= end - start
            start = end
    return ranges


def _propagate_labels(
    edges: DataFrame, assignments: DataFrame, capacity: Sequence[int], max_passes: int
) -> DataFrame:
    """Return the assignment with the smallest edge cut found. The two sides alternate as long as both can move."""
    best_assignments, best_cut, side = assignments, None, False
    for passes_left in range(max_passes, -1, -1):
        proposals = checkpoint(_propose_moves(edges, store(assignments, "placement")))
        aggregations = {
            "docs": F.count("*"),
            "keen": F.count_if(F.col("gain") > 0),
            "gain": sum_or_zero("gain"),
            "cut": sum_or_zero("cut"),
        }
        move_stats = (
            proposals.groupBy("side", "shard", "target")
            .agg(*alias_columns(aggregations))
            .collect()
        )
        cut = sum(row.cut for row in move_stats)
        if best_cut is not None and cut >= best_cut:
            break
        best_assignments, best_cut = proposals, cut
        plans = (
            (next_side, _compute_move_quotas(move_stats, next_side, capacity))
            for next_side in (not side, side)
        )
        side, quotas = next((plan for plan in plans if plan[1]), (side, None))
        if not passes_left or not quotas:
            break
        assignments = _apply_moves(proposals, side, quotas, move_stats, len(capacity))
    return best_assignments


def _propose_moves(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each node's ``target`` (the shard with most of its neighbours), move ``gain`` and ``cut`` edge count."""
    neighbours = edges.join(
        assignments.selectExpr("doc_id AS other_id", "shard AS target"), "other_id"
    )
    current_shards = assignments.select(
        "doc_id", F.col("shard").alias("target"), "seat", "side"
    )
    votes = neighbours.unionByName(current_shards, allowMissingColumns=True).groupBy(
        "doc_id", "target"
    )
    votes = votes.agg(
        F.count("other_id").alias("votes"),
        F.max("seat").alias("seat"),
        F.max("side").alias("side"),
    )
    is_current_shard = F.col("seat").isNotNull()
    best_candidate = F.max(
        F.struct("votes", ~is_current_shard, F.xxhash64("doc_id", "target"), "target")
    )
    current_votes = F.max(F.when(is_current_shard, F.col("votes")))
    proposals = votes.groupBy("doc_id").agg(
        F.max("seat").alias("seat"),
        F.max("side").alias("side"),
        F.max(F.when(is_current_shard, F.col("target"))).alias("shard"),
        best_candidate["target"].alias("target"),
        (best_candidate["votes"] - current_votes).alias("gain"),
        (F.sum("votes") - current_votes).alias("cut"),
    )
    return proposals.filter(F.col("seat").isNotNull())


def _compute_move_quotas(
    move_stats: Sequence[Row], side: bool, capacity: Sequence[int]
) -> Counter[ShardPair]:
    """Compute how many documents on ``side`` may move between each shard pair without exceeding any shard's capacity.

    Pairs are processed in descending order of mean gain; ``keen`` counts the documents with positive gain. A full
    shard accepts documents only if as many leave it, along an augmenting path that ends at a shard with free capacity
    or cycles back to the source. Documents moved to free up capacity must have non-negative gain.
    """
    free_capacity = list(capacity)
    for row in move_stats:
        free_capacity[row.shard] -= row.docs
    candidate_moves = [
        row for row in move_stats if row.side == side and row.target != row.shard
    ]
    candidate_moves.sort(
        key=lambda row: (-row.gain / max(row.keen, 1), row.shard, row.target)
    )
    pending_moves = [{} for _ in capacity]
    dead_ends = [set() for _ in capacity]
    quotas = Counter()
    for row in candidate_moves:
        pending_moves[row.shard][row.target] = row.docs
    for row in candidate_moves:
        shard_pair = row.shard, row.target
        while quotas[shard_pair] < row.keen and (
            path := _find_augmenting_path(
                shard_pair, pending_moves, free_capacity, dead_ends[row.shard]
            )
        ):
            sink_capacity = (
                row.keen if path[-1] == row.shard else free_capacity[path[-1]]
            )
            flow = min(
                row.keen - quotas[shard_pair],
                sink_capacity,
                *(pending_moves[src][dst] for src, dst in pairwise(path)),
            )
            for src, dst in pairwise(path):
                quotas[src, dst] += flow
                pending_moves[src][dst] -= flow
            free_capacity[row.shard] += flow
            free_capacity[path[-1]] -= flow
    return quotas


def _find_augmenting_path(
    shard_pair: ShardPair,
    pending_moves: Sequence[Mapping[int, int]],
    free_capacity: Sequence[int],
    dead_ends: set[int],
) -> list[int]:
    """Find the shortest path that starts with ``shard_pair`` and ends at its source or a shard with free capacity.

    If there is none, add the visited shards to ``dead_ends`` and return an empty list.
    """
    queue = deque([list(shard_pair)])
    visited = {shard_pair[1]}
    while queue:
        path = queue.popleft()
        if path[-1] == shard_pair[0] or free_capacity[path[-1]]:
            return path
        if path[-1] not in dead_ends:
            next_shards = [
                shard
                for shard, num_docs in pending_moves[path[-1]].items()
                if num_docs and shard not in visited
            ]
            visited.update(next_shards)
            queue.extend([*path, shard] for shard in next_shards)
    dead_ends.update(visited)
    return []


def _apply_moves(
    proposals: DataFrame,
    side: bool,
    quotas: Mapping[ShardPair, int],
    move_stats: Sequence[Row],
    num_shards: int,
) -> DataFrame:
    """Move documents up to each shard pair's quota, ranking by gain only if some pair accepts just part of its proposals."""
    quota_lookup = array_literal(
        (
            quotas.get(divmod(pair_index, num_shards), 0)
            for pair_index in range(num_shards * num_shards)
        ),
        "long",
    )
    quota = F.when(
        F.col("side") == side,
        quota_lookup[F.col("shard") * num_shards + F.col("target")],
    ).otherwise(0)
    if any(
        row.side == side and 0 < quotas.get((row.shard, row.target), 0) < row.docs
        for row in move_stats
    ):
        ranked = with_row_numbers(
            proposals, [F.desc("gain"), "seat"], "turn", by=["side", "shard", "target"]
        )
    else:
        ranked = proposals.withColumn("turn", F.lit(1))
    shard = F.when(F.col("turn") <= quota, F.col("target")).otherwise(F.col("shard"))
    return ranked.select("doc_id", "seat", "side", shard.alias("shard"))
