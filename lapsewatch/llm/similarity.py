"""Integer-arithmetic filters and the prefix join for an exact Jaccard similarity join.

An *entry* is a ``token`` in a set's prefix, with the set's ``size`` and ``rest``, the token count from that token on.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.joins import join_group_summary
from lapsewatch.operators.reshaping import alias_columns
from lapsewatch.runtime import checkpoint
from lapsewatch.schema import InputError

TILE_ROWS = 1_000

Count = TypeVar("Count", Column, np.ndarray)


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets are similar if their intersection is at least ``percent`` per cent of their union."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise InputError(
                f"a similarity threshold lies between 1 and 100 per cent, not at {self.percent}"
            )

    def reached(self, overlap: Count, size: Count, other_size: Count) -> Count:
        """Return whether sets with these sizes and ``overlap`` meet the threshold.

        Pass an upper bound on the overlap to use this as a candidate filter.
        """
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def least_overlap(self, size: Column) -> Column:
        """Return a set's minimum overlap with any similar set. Its prefix omits the last ``least_overlap - 1`` tokens."""
        return F.ceil(size.cast("long") * self.percent / 100)

    def may_link(self) -> Column:
        """Return the length and positional filter condition for entries ``a`` and ``b``.

        Similar sets always pass on their first common token.
        """
        size_a = F.col("a.size").cast("long")
        size_b = F.col("b.size").cast("long")
        length_filter = (100 * size_a >= self.percent * size_b) & (
            100 * size_b >= self.percent * size_a
        )
        return length_filter & self.reached(
            F.least("a.rest", "b.rest").cast("long"), size_a, size_b
        )

    def meetings(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return candidate pairs from ``probes`` (``a``) and ``targets`` (``b``) that share a token and pass the filters.

        At least one entry must be early enough in its prefix to match a set of its own size. Two late entries, such
        as the common words of a widely used template, are therefore never joined.
        """
        size = F.col("size").cast("long")
        is_early = self.reached(F.col("rest").cast("long"), size, size)
        matching_flags = F.explode(
            F.when(is_early, F.lit([True, False])).otherwise(F.lit([True]))
        )
        sides = probes.withColumn("early", is_early), targets.withColumn(
            "early", matching_flags
        )
        return tiled_join(*sides, ["token", "early"]).filter(self.may_link())


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames that may both have heavily skewed keys. The sides are aliased ``a`` and ``b``.

    Each key's cross product is split into tiles of about ``tile_rows`` rows per side, and the tiles are distributed
    across all tasks. Each side is read twice, so it should be materialized first.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("left")).union(
        right.select(*on, F.lit(False))
    )
    grid = tagged_keys.groupBy(*on).agg(
        F.ceil(F.count_if("left") / tile_rows).alias("_high"),
        F.ceil(F.count_if(~F.col("left")) / tile_rows).alias("_wide"),
        F.count("*").alias("_rows"),
    )
    grid = checkpoint(grid.filter((F.col("_high") > 0) & (F.col("_wide") > 0)))

    def assign_tiles(df: DataFrame, salt_col: str, fanout_col: str) -> DataFrame:
        tile_cols = {
            salt_col: F.pmod(F.xxhash64(*df.columns), salt_col),
            fanout_col: F.explode(F.sequence(F.lit(0), F.col(fanout_col) - 1)),
        }
        return join_group_summary(df, grid, on, "_rows").select(
            *df.columns, *alias_columns(tile_cols)
        )

    a = assign_tiles(left, "_high", "_wide").alias("a")
    b = assign_tiles(right, "_wide", "_high").alias("b")
    return a.join(b, [*on, "_high", "_wide"])
