"""Idempotent, crash-safe appends and upserts on plain Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.schema import InputError
from lapsewatch.sources import files

_BATCH_COL = "_batch"
_FULL, _CHANGES = "full", "changes"


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table stored as numbered batches, one directory per batch.

    A batch is visible to readers only once committed, and rewriting a batch ID overwrites that batch. A job that
    fails at any point and retries its last batch therefore neither loses nor duplicates rows.

    With a ``key``, writes are upserts that store only the changed rows. After ``max_changes`` such batches, the next
    write compacts the table into a full snapshot to limit read amplification. Directories older than the latest
    snapshot are no longer read; deleting them is left to the storage retention policy.

    With ``columns_vary``, batches may have different schemas, which are merged by column name.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    max_changes: int | None = 16
    columns_vary: bool = False

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        return max(self._folders(), default=None)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``."""
        df = df.withColumn(_BATCH_COL, F.lit(batch_id).cast("long"))
        batch_type = _CHANGES
        if (
            self.key
            and self.max_changes
            and len(previous_dirs := self._current_folders(batch_id))
            >= self.max_changes
        ):
            df = self._latest(
                self._scan(previous_dirs).unionByName(df, allowMissingColumns=True)
            )
            batch_type = _FULL
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{batch_id:010d}-{batch_type}")

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._resolve(self._written_folders())

    def read_before(
        self, batch_id: int, keys_df: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the table's state before ``batch_id``, or None if there is no earlier batch.

        With ``keys_df``, only matching rows are returned. The rest are filtered out during the scan, before any shuffle.
        """
        batch_dirs = self._current_folders(batch_id)
        return self._resolve(batch_dirs, keys_df) if batch_dirs else None

    def history(self) -> DataFrame:
        """Return the current rows plus superseded versions not yet compacted. Unlike :meth:`read`, needs no shuffle."""
        return self._scan(self._written_folders()).drop(_BATCH_COL)

    def _folders(self) -> dict[int, str]:
        return {
            int(name.partition("-")[0]): name
            for name in sorted(files.list_complete_subfolders(self.spark, self.path))
        }

    def _current_folders(self, before_id: int | None = None) -> list[str]:
        batch_dirs = [
            name
            for batch_id, name in self._folders().items()
            if before_id is None or batch_id < before_id
        ]
        snapshot_index = max(
            (index for index, name in enumerate(batch_dirs) if name.endswith(_FULL)),
            default=0,
        )
        return batch_dirs[snapshot_index:]

    def _written_folders(self) -> list[str]:
        if batch_dirs := self._current_folders():
            return batch_dirs
        raise InputError(f"missing input: nothing has been written to {self.path}")

    def _scan(self, batch_dirs: list[str]) -> DataFrame:
        paths = [files.escape_glob(f"{self.path}/{name}") for name in batch_dirs]
        return self.spark.read.option("mergeSchema", self.columns_vary).parquet(*paths)

    def _resolve(
        self, batch_dirs: list[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(batch_dirs)
        if keys_df is not None:
            df = df.join(keys_df, list(self.key), "left_semi")
        return (self._latest(df) if self.key and len(batch_dirs) > 1 else df).drop(
            _BATCH_COL
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc(_BATCH_COL))
        )
        return (
            df.withColumn("_age", recency_rank).filter(F.col("_age") == 1).drop("_age")
        )
