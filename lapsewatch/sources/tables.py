"""Input table loaders. Each table is a file or directory named ``<table>.parquet`` or ``<table>.csv``."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.runtime import run_in_parallel
from lapsewatch.schema import (
    DATE_COLUMNS,
    FREE_TEXT_TABLES,
    RAW_TABLES,
    TABLE_SCHEMAS,
    InputError,
    require_columns,
)
from lapsewatch.sources import files
from lapsewatch.sources.csv_tables import read_csv

_EXTENSIONS = (".parquet", ".csv", ".csv.gz")
# Maps source system header names to our column names.
_COLUMN_ALIASES = {"user_logs": {"date": "log_date"}}


@dataclass(frozen=True)
class DataFolder:
    """A data directory with per-table overrides. Every job accepts one in place of a plain path.

    ``tables`` maps table names to custom paths, either absolute or relative to the directory. ``multi_line`` lists
    the CSV tables whose quoted values may span lines; this is always enabled for free-text tables.
    """

    path: str
    tables: Mapping[str, str] = field(default_factory=dict)
    multi_line: Collection[str] = ()

    def __post_init__(self):
        if unknown := sorted({*self.tables, *self.multi_line} - TABLE_SCHEMAS.keys()):
            raise InputError(
                f"unknown tables: {', '.join(unknown)}; the tables are {', '.join(TABLE_SCHEMAS)}"
            )

    def candidates(self, name: str) -> list[str]:
        """Return the candidate paths for table ``name`` in lookup order."""
        if (custom_path := self.tables.get(name)) is None:
            return [f"{self.path}/{name}{extension}" for extension in _EXTENSIONS]
        return [
            (
                custom_path
                if custom_path.startswith("/") or ":/" in custom_path
                else f"{self.path}/{custom_path}"
            )
        ]


DataLocation = str | DataFolder


def load_tables(
    spark: SparkSession, data_dir: DataLocation, *names: str
) -> list[DataFrame]:
    """Load the named tables. If any are missing, raise an error listing all of them before reading anything."""
    folder = data_dir if isinstance(data_dir, DataFolder) else DataFolder(data_dir)
    paths = {
        name: next(filter(partial(files.exists, spark), folder.candidates(name)), None)
        for name in names
    }
    if missing := [name for name, path in paths.items() if path is None]:
        searched_paths = ", ".join(
            path for name in missing for path in folder.candidates(name)
        )
        raise InputError(
            f"missing input: {', '.join(missing)} (looked for {searched_paths})"
        )
    read_tasks = [
        partial(read_table, spark, path, name, name in folder.multi_line)
        for name, path in paths.items()
    ]
    return run_in_parallel(spark, *read_tasks)


def load_table(spark: SparkSession, data_dir: DataLocation, name: str) -> DataFrame:
    """Load a single table from the data directory."""
    return load_tables(spark, data_dir, name)[0]


def load_tables_by_name(
    spark: SparkSession, data_dir: DataLocation, names: tuple[str, ...] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Load tables into a dict keyed by table name. Defaults to the four raw tables."""
    return dict(zip(names, load_tables(spark, data_dir, *names), strict=True))


def read_table(
    spark: SparkSession, path: str, name: str, multi_line: bool = False
) -> DataFrame:
    """Read table ``name`` from ``path``, as Parquet if it ends in ``.parquet`` and as CSV with a header otherwise.

    Dates remain YYYYMMDD integers. For CSV input, non-numeric dates become null, and a missing ``seq`` column in
    payments is derived from each row's position in the file.
    """
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(files.escape_glob(path))
        require_columns(df.columns, TABLE_SCHEMAS[name].names, path)
        return df
    return read_csv(
        spark,
        path,
        TABLE_SCHEMAS[name],
        aliases=_COLUMN_ALIASES.get(name),
        lenient=DATE_COLUMNS.get(name, ()),
        position="seq",
        multi_line=multi_line or name in FREE_TEXT_TABLES,
    )
