"""Round-trip-safe readers and writers for CSV tables with headers.

Columns are matched by name in each file. Strings preserve whitespace, commas, quotes and line breaks; empty fields are
null; dates use ISO format. A table is a single file or a directory of files.
"""

import csv
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from lapsewatch.functions.numeric import nan_to_null
from lapsewatch.operators.ordering import with_row_numbers
from lapsewatch.operators.reshaping import union_all
from lapsewatch.runtime import run_in_parallel
from lapsewatch.schema import InputError, require_columns
from lapsewatch.sources import files

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_HEADER_READERS = 16
# Match a line whose last field has an unclosed opening quote. A quote in the middle of a field is a literal character.
_QUOTED_PREFIX_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)


class _CsvLayout(NamedTuple):
    """A file's raw header, its column names after alias resolution, and its line separator."""

    header: tuple[str, ...]
    columns: tuple[str, ...]
    line_end: str


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    aliases: Mapping[str, str] | None = None,
    lenient: Collection[str] = (),
    position: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read the columns of ``schema`` by name. Other columns are skipped, and NaN is read as null.

    A missing file or column raises an error naming it immediately. A value of the wrong type fails the job that reads
    it, except in ``lenient`` columns, where it becomes null. ``aliases`` maps alternative header names to schema names.
    If no file has the ``position`` column, it is populated with row numbers in file order.

    By default, files are split across tasks and read in one pass, and a multi-line quoted value fails the job. With
    ``multi_line``, a parallel scan first finds the files with such values, and each of those is read by a single task.
    """
    paths = files.list_data_files(spark, path) if files.exists(spark, path) else []
    if not paths:
        raise InputError(f"missing input: no CSV data at {path}")
    with ThreadPoolExecutor(_MAX_HEADER_READERS) as pool:
        layouts = dict(
            zip(
                paths,
                pool.map(partial(_read_layout, spark, aliases=aliases or {}), paths),
                strict=True,
            )
        )

    add_position = position in schema.names and not any(
        position in layout.columns for layout in layouts.values()
    )
    file_schema = StructType(
        [field for field in schema if not (add_position and field.name == position)]
    )
    for file_path, layout in layouts.items():
        _validate_header(file_path, layout.columns, file_schema.names)

    multiline_paths = _find_multiline_files(spark, paths) if multi_line else ()
    file_groups = defaultdict(list)
    for file_path, layout in layouts.items():
        file_groups[layout, file_path not in multiline_paths].append(file_path)
    df = union_all(
        _read_files_with_layout(
            spark, group_paths, *group_key, file_schema, lenient, add_position
        )
        for group_key, group_paths in file_groups.items()
    )
    return (with_row_numbers(df, ["_place"], position) if add_position else df).select(
        schema.names
    )


def _read_layout(
    spark: SparkSession, path: str, aliases: Mapping[str, str]
) -> _CsvLayout:
    header, line_end = files.read_first_line(spark, path)
    raw_names = next(csv.reader([header.decode("utf-8-sig", errors="replace")]))
    resolved_names = [
        name if aliases.get(name) in raw_names else aliases.get(name, name)
        for name in raw_names
    ]
    return _CsvLayout(
        tuple(raw_names), tuple(resolved_names), line_end.decode() or "\n"
    )


def _validate_header(
    path: str, header: Sequence[str], required_columns: Sequence[str]
) -> None:
    require_columns(header, required_columns, path)
    if duplicates := [name for name in required_columns if header.count(name) > 1]:
        raise InputError(f"{path} repeats the columns: {', '.join(duplicates)}")


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _find_multiline_files(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Return the files that contain multi-line values. All other files are splittable."""
    unclosed_quotes_df = spark.read.text(
        [files.escape_glob(path) for path in paths]
    ).filter(_ends_inside_quotes(F.col("value")))
    multiline_paths = {
        unquote(urlsplit(uri).path)
        for (uri,) in unclosed_quotes_df.select("_metadata.file_path")
        .distinct()
        .collect()
    }
    return {path for path in paths if path.endswith(tuple(multiline_paths))}


def _read_files_with_layout(
    spark: SparkSession,
    paths: Sequence[str],
    layout: _CsvLayout,
    splittable: bool,
    schema: StructType,
    lenient: Collection[str],
    add_sort_key: bool,
) -> DataFrame:
    """Read files that share a header. Spark binds a CSV schema by position, so the read schema follows header order."""
    column_mapping = {
        old: new
        for old, new in zip(layout.header, layout.columns, strict=True)
        if new in schema.names
    }
    file_columns = [
        name if name in column_mapping else f"_skipped_{index}"
        for index, name in enumerate(layout.header)
    ]
    escaped_paths = [files.escape_glob(path) for path in paths]
    if splittable:
        raw_df = spark.read.text(escaped_paths)
    else:
        reader = spark.read.schema(string_schema(file_columns)).options(
            **CSV_OPTIONS, mode="FAILFAST"
        )
        raw_df = reader.csv(escaped_paths, multiLine=True, lineSep=layout.line_end)
    columns = cast_columns(schema, lenient)
    if add_sort_key:
        sort_key = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        raw_df = raw_df.withColumn("_place", sort_key)
        columns = [*columns, "_place"]
    if splittable:
        raw_df = parse_lines(raw_df, file_columns, layout.header)
    return raw_df.withColumnsRenamed(column_mapping).select(columns)


def parse_lines(
    lines_df: DataFrame, column_names: Sequence[str], header: Sequence[str]
) -> DataFrame:
    """Parse the ``value`` column into the string columns ``column_names``, skipping blank lines and the ``header``.

    A multi-line value fails the job, whereas Spark's CSV reader would silently split it across rows. As a fast path,
    lines with no quotes and the expected field count are split on commas, which is much cheaper than full parsing.
    """
    line = F.col("value")
    tokens = F.col("_pieces")
    fields = F.col("_fields")
    error_message = F.concat(
        F.lit("a quoted value spans lines, so read this table as multi-line: "), line
    )
    options = {name: str(value) for name, value in CSV_OPTIONS.items()} | {
        "mode": "FAILFAST"
    }
    validated_line = F.when(
        _ends_inside_quotes(line), F.raise_error(error_message)
    ).otherwise(line)
    split_fields = F.struct(
        *[
            F.when(tokens[index] != "", tokens[index]).alias(name)
            for index, name in enumerate(column_names)
        ]
    )
    use_fast_path = ~line.contains('"') & (F.size(tokens) == len(column_names))
    parsed_fields = F.when(use_fast_path, split_fields).otherwise(
        F.from_csv(validated_line, string_schema(column_names).toDDL(), options)
    )
    is_header = fields.eqNullSafe(
        F.struct(*[F.lit(name or None).cast("string") for name in header])
    )
    df = lines_df.filter(F.trim(line) != "").withColumn("_pieces", F.split(line, ","))
    # The explode blocks predicate pushdown, which would otherwise reparse the line for each filter.
    df = df.withColumn("_fields", F.explode(F.array(parsed_fields))).filter(~is_header)
    return df.select(*lines_df.drop("value").columns, "_fields.*")


def string_schema(column_names: Sequence[str]) -> StructType:
    """Build a schema that reads all the given columns as strings."""
    return StructType([StructField(name, StringType()) for name in column_names])


def cast_columns(schema: StructType, lenient: Collection[str] = ()) -> list[Column]:
    """Build casts from strings to the types in ``schema``. Invalid values fail the job unless the column is ``lenient``.

    Unlike Spark's CSV reader, the casts accept common dataframe library output: ``nan``, and integers ending in ``.0``.
    """
    columns = []
    for field in schema:
        raw = normalized = F.col(field.name)
        if isinstance(field.dataType, IntegralType):
            normalized = F.when(
                raw.endswith(".0"), F.left(raw, F.length(raw) - 2)
            ).otherwise(raw)
        value = normalized.try_cast(field.dataType)
        if field.name not in lenient and not isinstance(field.dataType, StringType):
            error_message = F.concat(
                F.lit(f"{field.name} is not a valid {field.dataType.simpleString()}: "),
                raw,
            )
            value = F.coalesce(
                value, F.when(raw.isNotNull(), F.raise_error(error_message))
            )
        columns.append(
            (
                nan_to_null(value) if isinstance(field.dataType, DoubleType) else value
            ).alias(field.name)
        )
    return columns


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire table at ``path``, partitioned by the ``partition_by`` columns."""
    writer = rows.write.mode("overwrite").options(
        **CSV_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).csv(path)
    log.info("wrote %s", path)


def stage(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, log its size, and read it back for downstream steps.

    The scan that counts the rows also detects multi-line values. If there are none, the files are read as splittable.
    """
    write_csv(rows, path)
    spark, line = rows.sparkSession, F.col("value")
    # Using observe() on the write would avoid this scan, but in Spark 4.1 that breaks linear models in the session.
    lines_df = spark.read.text(files.escape_glob(path))
    line_count, unclosed_quote_count = lines_df.agg(
        F.count("*"), F.count_if(_ends_inside_quotes(line))
    ).first()
    reader = spark.read.schema(rows.schema).options(
        **CSV_OPTIONS, multiLine=unclosed_quote_count > 0, lineSep="\n"
    )
    staged_df = reader.csv(files.escape_glob(path), mode="FAILFAST")
    row_count = (
        staged_df.count()
        if unclosed_quote_count
        else line_count - len(lines_df.inputFiles())
    )
    log.info("%s holds %d rows and %d columns", path, row_count, len(staged_df.columns))
    return staged_df


def write_reports(out_dir: str, reports: Mapping[str, DataFrame]) -> None:
    """Write the reports concurrently, each as a CSV table at ``<out_dir>/<name>``."""
    spark = next(iter(reports.values())).sparkSession
    run_in_parallel(
        spark,
        *[
            partial(write_csv, report_df, f"{out_dir}/{name}")
            for name, report_df in reports.items()
        ],
    )
