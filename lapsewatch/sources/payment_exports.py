"""Parsing and validation of reseller payment files, stored as ``(file_name, body)`` rows.

Each file has its own header, so column order may vary. Lines are validated independently, so a malformed line never
rejects the rest of its file. A field may be quoted, with inner quotes doubled, but cannot span lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_yyyymmdd
from lapsewatch.functions.numeric import sum_or_zero
from lapsewatch.operators.reshaping import alias_columns
from lapsewatch.schema import DATE_COLUMNS, TABLE_SCHEMAS, USER_COL

PAYMENT_COLUMNS = tuple(
    name for name in TABLE_SCHEMAS["payments"].names if name != "seq"
)
OK, BAD_HEADER, BAD_SHAPE, BAD_VALUE = STATUSES = (
    "ok",
    "bad_header",
    "bad_shape",
    "bad_value",
)

_BOM_PATTERN = r"\A\x{FEFF}"
_LINE_END_PATTERN = r"\r?\n"
# Matches a comma and the following field. Possessive quantifiers prevent a regex stack overflow on long text fields.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_LINES_PER_BLOCK = 1_000


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse each non-empty data line into ``file_name``, ``line_no``, ``text``, ``status`` and the payment columns.

    ``status`` reports the first failed check: a payment column is missing from or duplicated in the header; the field
    count differs from the header's; a numeric field is not a 32-bit integer. Only ``ok`` lines have payment values.
    Empty fields become null, whitespace is not trimmed, and invalid calendar dates become null without rejecting
    the line.
    """
    raw_values = {
        name: _unquote(F.get("fields", F.col("places")[index]))
        for index, name in enumerate(PAYMENT_COLUMNS)
    }
    fields_df = (
        _lines_with_headers(exports)
        .withColumn("fields", _fields(F.col("text")))
        .withColumns(raw_values)
    )

    numeric_cols = [F.col(name) for name in PAYMENT_COLUMNS if name != USER_COL]
    invalid_flags = [
        col.isNotNull() & (~col.rlike(_INTEGER_PATTERN) | col.try_cast("int").isNull())
        for col in numeric_cols
    ]
    status = (
        F.when(~F.col("header_ok"), BAD_HEADER)
        .when(F.size("fields") != F.col("width"), BAD_SHAPE)
        .when(F.greatest(*invalid_flags), BAD_VALUE)
        .otherwise(OK)
    )
    typed_values = {
        name: F.when(F.col("status") == OK, _cast_payment_column(name))
        for name in PAYMENT_COLUMNS
    }
    return fields_df.withColumn("status", status).select(
        "file_name", "line_no", "text", "status", *alias_columns(typed_values)
    )


def _lines_with_headers(exports: DataFrame) -> DataFrame:
    """Explode files into data lines with the header's field count (``width``) and payment column indices (``places``).

    The header is parsed once per file. Lines are then repartitioned in blocks so that large files parse in parallel.
    """
    required_columns = F.lit(list(PAYMENT_COLUMNS))
    header = F.col("header")
    first_line = F.regexp_replace(F.get("lines", 0), _BOM_PATTERN, "")
    header_metadata = {
        "width": F.size(header),
        "header_ok": F.forall(
            required_columns,
            lambda name: F.size(F.array_remove(header, name)) == F.size(header) - 1,
        ),
        "places": F.transform(
            required_columns,
            lambda name: F.array_position(header, name).cast("int") - 1,
        ),
    }
    return (
        exports.withColumn("lines", F.split("body", _LINE_END_PATTERN))
        .withColumn("header", F.transform(_fields(first_line), _unquote))
        .withColumns(header_metadata)
        .select(
            "file_name", *header_metadata, F.posexplode("lines").alias("index", "text")
        )
        .filter((F.col("index") > 0) & (F.col("text") != ""))
        .withColumn("line_no", F.col("index") + 1)
        .repartition("file_name", F.floor(F.col("line_no") / _LINES_PER_BLOCK))
    )


def _fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_payment_column(name: str) -> Column:
    if name in DATE_COLUMNS["payments"]:
        return F.when(F.length(name) == len("YYYYMMDD"), parse_yyyymmdd(F.col(name)))
    return F.col(name) if name == USER_COL else F.col(name).try_cast("int")


def accepted_rows(lines: DataFrame) -> DataFrame:
    """Return the valid, typed payments from :func:`parse_exports` with their source file and line number."""
    return lines.filter(F.col("status") == OK).drop("text", "status")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid raw lines from :func:`parse_exports` with their source file, line number and ``reason``."""
    return lines.filter(F.col("status") != OK).select(
        "file_name", "line_no", "text", F.col("status").alias("reason")
    )


def build_file_ledger(exports: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize each file, including empty ones, with line counts by status and the total paid on accepted lines."""
    all_files_df = lines.unionByName(
        exports.select("file_name"), allowMissingColumns=True
    )
    return all_files_df.groupBy("file_name").agg(
        F.count("status").alias("line_count"),
        *[
            F.count_if(F.col("status") == status).alias(f"{status}_lines")
            for status in STATUSES
        ],
        sum_or_zero("actual_amount_paid").alias("amount_paid"),
    )
