"""Helpers for applying NumPy and Arrow functions to a column, in slices that bound memory use per task."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnBatch = Mapping[str, Any]


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``, producing zero or more batches that match ``schema``.

    ``func`` yields mappings of column name to array or list. As a side effect, the session's Arrow batch size limit
    is set to 8 MB unless it is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    source_col: str,
    func: Callable[[pa.Array], ColumnBatch],
    fields_ddl: str,
    keep_source: bool = True,
) -> DataFrame:
    """Add the columns in ``fields_ddl`` by applying ``func`` to slices of the text or array column ``source_col``."""
    added_schema = StructType.fromDDL(fields_ddl)
    dropped_cols = {*added_schema.names, *([] if keep_source else [source_col])}
    # Rename columns to their positions, since Spark cannot pass a column with a dot in its name to Python.
    name_by_alias = {str(position): name for position, name in enumerate(df.columns)}
    aliased_df = df.toDF(*name_by_alias)
    source_alias = str(df.columns.index(source_col))
    passthrough_schema = StructType(
        [
            field
            for field in aliased_df.schema
            if name_by_alias[field.name].lower() not in dropped_cols
        ]
    )

    def add_columns(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for chunk in slice_batch(batch, source_alias):
            yield {
                alias: chunk.column(alias) for alias in passthrough_schema.names
            } | func(chunk.column(source_alias))

    return map_batches(
        aliased_df, add_columns, StructType([*passthrough_schema, *added_schema])
    ).toDF(*map(name_by_alias.get, passthrough_schema.names), *added_schema.names)


def slice_batch(batch: pa.RecordBatch, source_col: str) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` at row boundaries into slices of about ``SLICE_SIZE`` bytes or elements of ``source_col``."""
    column = batch.column(source_col)
    sizes = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // SLICE_SIZE
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def flatten_utf8(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and their boundary offsets. The strings must be non-null."""
    _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
