"""Partition training rows so that similar users are co-located.

For each tree node, every task shuffles a histogram of all features. A partition with a representative mix of users
fills every bin. A partition with only low-activity or only high-activity users leaves many bins and entire nodes
empty, so its shuffle data compresses to almost nothing.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.schema import USER_COL


def partition_by_magnitude(
    users: DataFrame,
    features: tuple[str, ...],
    output_cols: list[str],
    num_partitions: int,
) -> DataFrame:
    """Return ``output_cols`` of ``users`` in roughly equal partitions, ordered by ascending magnitude of ``features``.

    ``users`` must be non-empty and have no null features. Partition assignment is deterministic and independent of
    the input layout, unlike ``repartitionByRange``, whose sampled bounds would differ between runs.
    """
    # The logarithm of a finite double is below 710, so each feature adds at most 710 bins.
    magnitude = sum(
        F.least(F.log1p(F.abs(F.col(name).cast("double"))), F.lit(710.0))
        for name in features
    )
    rows = users.select(
        F.struct(*output_cols).alias("kept"), USER_COL, magnitude.alias("magnitude")
    )
    magnitude_bin = F.floor("magnitude")
    bins, counts = map(
        list, zip(*sorted(rows.groupBy(magnitude_bin).count().collect()), strict=True)
    )
    *bin_offsets, total_rows = accumulate(counts, initial=0)

    # Hash the user key to spread users across their bin's positions, so that a large bin spans several partitions.
    bin_idx = F.array_position(F.lit(bins), magnitude_bin) - 1
    position = F.lit(bin_offsets)[bin_idx] + F.pmod(
        F.xxhash64(USER_COL), F.lit(counts)[bin_idx]
    )
    partition_id = F.call_function(
        "div", position * num_partitions, F.lit(total_rows)
    ).cast("int")
    return (
        rows.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("magnitude", USER_COL)
        .select("kept.*")
    )
