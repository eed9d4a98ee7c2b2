"""Storage for the user keys seen each day, partitioned by day so a micro-batch reads only the days it affects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.schema import USER_COL
from lapsewatch.sources import files

_FULL, _ADDED = "full", "added"
# Each task writes one file per day in its data. Above this many days, a shuffle is cheaper than the small files.
_MAX_DAYS_PER_TASK = 64


@dataclass(frozen=True)
class DailyKeyStore:
    """A store of (``log_date``, user) keys under ``path``, partitioned by day with one subpartition per batch.

    Once a day has ``max_pieces`` subpartitions, the next batch that affects it compacts them into a full snapshot, and
    the older ones are no longer read. A stream starts a batch only after all earlier ones have completed, and a retried
    batch overwrites its own subpartitions, so no key is lost or duplicated. Days are passed as ISO date strings.
    """

    spark: SparkSession
    path: str
    max_pieces: int = 8

    def read_before(self, batch_id: int, days: Sequence[str]) -> DataFrame | None:
        """Return the keys written for ``days`` before ``batch_id``, or None if there are none."""
        paths = [
            files.escape_glob(batch_dir)
            for day in days
            for batch_dir in self._pieces(day, batch_id)
        ]
        reader = self.spark.read.schema(f"log_date DATE, {USER_COL} STRING")
        return reader.parquet(*paths, recursiveFileLookup=True) if paths else None

    def add(self, keys_df: DataFrame, batch_id: int, days: Sequence[str]) -> None:
        """Write the new keys of batch ``batch_id``, which affects the given ``days``."""
        days_to_compact = [
            day for day in days if len(self._pieces(day, batch_id)) >= self.max_pieces
        ]
        if days_to_compact:
            keys_df = keys_df.unionByName(self.read_before(batch_id, days_to_compact))
        day = F.col("log_date").cast("string")
        subpartition = F.concat(
            F.lit(f"{batch_id:010d}-"),
            F.when(day.isin(days_to_compact), _FULL).otherwise(_ADDED),
        )
        output_df = keys_df.withColumns(
            {"day": F.col("log_date"), "piece": subpartition}
        )
        if days_to_compact or len(days) > _MAX_DAYS_PER_TASK:
            output_df = output_df.hint("rebalance", "day")
        writer = output_df.write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "day", "piece"
        ).parquet(self.path)

    def _pieces(self, day: str, before_id: int) -> list[str]:
        day_dir = f"{self.path}/day={day}"
        batch_dirs = sorted(
            name
            for name in files.list_subfolders(self.spark, day_dir)
            if name < f"piece={before_id:010d}"
        )
        snapshot_index = max(
            (index for index, name in enumerate(batch_dirs) if name.endswith(_FULL)),
            default=0,
        )
        return [f"{day_dir}/{name}" for name in batch_dirs[snapshot_index:]]
