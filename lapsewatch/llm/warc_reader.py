"""Read WARC archives in parallel byte ranges, without mistaking WARC data nested in a payload for records.

A task that starts in the middle of a file cannot tell a record from a payload that looks like one. So tasks only
report candidates: the offsets that parse as a record, each with the offset of its successor. The true records are
the chain that starts at offset 0, and pointer jumping finds it in a logarithmic number of joins.
"""

import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import null_to_zero, sum_or_zero
from lapsewatch.llm.batches import ColumnBatch, map_batches
from lapsewatch.llm.frames import store
from lapsewatch.llm.warc_writer import REVISIT, payload_digest
from lapsewatch.runtime import checkpoint
from lapsewatch.schema import InputError
from lapsewatch.sources import files

RANGE_BYTES = 4 << 20

_TASK_BYTES = 128 << 20
_BUFFER_BYTES = 256 << 10
_INFLATE_BYTES = 16 << 10
# Magic bytes that start an uncompressed or gzipped record, and the terminator that follows its block.
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_MAGIC_BYTES = len(_VERSION_LINES[0])


class _Record(NamedTuple):
    headers: dict[str, str]
    block: bytes
    successor: int


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    allow_damage: bool = False,
) -> DataFrame:
    """Read the WARC file or directory at ``path`` into rows of ``path``, ``offset``, ``headers`` and ``block``.

    ``headers`` maps lowercase field names to their values. An archive must be uncompressed or have one gzip member
    per record, on a file system that both Spark and pyarrow can open. Empty files and directories produce no rows.
    A truncated or corrupt archive raises ``InputError`` with the path and byte offset; with ``allow_damage``, the
    records before that offset are returned instead.
    """
    file_listing = spark.read.format("binaryFile").load(files.escape_glob(path))
    archives = checkpoint(
        file_listing.select(
            F.monotonically_increasing_id().alias("archive"), "path", "length"
        )
    )
    range_count = F.ceil(F.col("length") / range_bytes)
    total_bytes, total_ranges, max_ranges = archives.agg(
        sum_or_zero("length"),
        sum_or_zero(range_count),
        null_to_zero(F.max(range_count)),
    ).first()
    num_partitions = max(
        min(total_ranges, spark.sparkContext.defaultParallelism),
        total_bytes // _TASK_BYTES + 1,
    )

    range_starts = F.explode(
        F.sequence(
            F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes)
        )
    )
    scans = archives.withColumn("start", range_starts).repartition(num_partitions)
    scan_fn = partial(_find_candidates, range_bytes=range_bytes)
    candidates = checkpoint(
        map_batches(scans, scan_fn, "archive long, offset long, exit long")
    )
    chain = _find_reachable_candidates(candidates, max_ranges)
    if not allow_damage:
        _validate_archives_complete(archives, chain)
    segments = chain.join(archives, "archive").repartition(num_partitions)
    return map_batches(
        segments,
        _read_segments,
        "path string, offset long, headers map<string,string>, block binary",
    )


def index_payloads(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each record.

    Size and digest are computed from the bytes that were read. A revisit takes both from the record it refers to,
    with that record's page id as ``refers_to``; all three are null if that record is not in ``records``.
    """
    headers = F.col("headers")
    payload_info = F.struct(
        headers["warc-page-id"].try_cast("long").alias("page_id"),
        F.octet_length("block").cast("long").alias("bytes"),
        payload_digest(F.col("block")).alias("digest"),
    )
    metadata = checkpoint(
        records.select(
            headers["warc-type"].alias("record_type"),
            headers["warc-record-id"].alias("record_id"),
            headers["warc-refers-to"].alias("original_id"),
            payload_info.alias("own"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    non_revisits = metadata.filter(~is_revisit)
    originals = non_revisits.groupBy(F.col("record_id").alias("original_id")).agg(
        F.min("own").alias("original")
    )
    # Checkpoint so both sides are reshuffled, which lets AQE split the skewed partition of a heavily revisited payload.
    resolved = metadata.filter(is_revisit).join(
        checkpoint(originals), "original_id", "left"
    )
    payload = F.when(is_revisit, F.col("original")).otherwise(F.col("own"))
    return resolved.unionByName(non_revisits, allowMissingColumns=True).select(
        F.col("own.page_id"),
        payload["bytes"].alias("payload_bytes"),
        payload["digest"].alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def _find_reachable_candidates(candidates: DataFrame, max_ranges: int) -> DataFrame:
    """Return the first candidate in each byte range that is reachable from offset 0 of its archive.

    Each pointer jumping iteration marks the targets of already reached candidates, then doubles every jump distance.
    """
    key_cols = ["archive", "offset"]
    jump_targets = candidates.select(
        "archive", F.explode(F.array(F.lit(0), "exit")).alias("offset")
    ).distinct()
    nodes = candidates.join(jump_targets, key_cols, "left_semi")
    nodes = checkpoint(
        nodes.withColumns({"jump": F.col("exit"), "reached": F.col("offset") == 0})
    )
    for _ in range(max(max_ranges - 1, 0).bit_length()):
        reached_targets = nodes.filter("reached").selectExpr(
            "archive", "jump AS offset", "true AS marked"
        )
        next_jumps = nodes.selectExpr("archive", "offset AS jump", "jump AS further")
        joined = nodes.join(reached_targets, key_cols, "left").join(
            next_jumps, ["archive", "jump"], "left"
        )
        updated_nodes = joined.selectExpr(
            *key_cols, "exit", "further AS jump", "coalesce(marked, reached) AS reached"
        )
        nodes = store(updated_nodes, "jumps")
    return nodes.filter("reached").select(*key_cols, "exit")


def _validate_archives_complete(archives: DataFrame, chain: DataFrame) -> None:
    end_offsets = archives.join(
        chain.groupBy("archive").agg(F.max("exit").alias("end")), "archive", "left"
    ).fillna(0)
    if (
        corrupt_archive := end_offsets.filter(F.col("end") != F.col("length"))
        .orderBy("path")
        .first()
    ):
        raise InputError(
            f"{corrupt_archive.path} has no whole WARC record at byte {corrupt_archive.end}"
        )


def _find_candidates(scans: pa.RecordBatch, range_bytes: int) -> Iterator[ColumnBatch]:
    """Yield the candidate offsets in each byte range, with the ``exit`` offset where each one's successor chain ends.

    Links within a range do not depend on other tasks, so they are resolved locally, in reverse offset order.
    """
    for scan in scans.to_pylist():
        with _open_archive(scan["path"]) as stream:
            stream.seek(scan["start"])
            data = stream.read(range_bytes + _MAGIC_BYTES)
            positions = [
                match.start()
                for magic in (*_VERSION_LINES, _GZIP_MAGIC)
                for match in re.finditer(re.escape(magic), data)
            ]
            exits = {}
            for offset in sorted(
                (scan["start"] + pos for pos in positions if pos < range_bytes),
                reverse=True,
            ):
                if record := _read_record_at(
                    stream, offset, scan["length"], with_block=False
                ):
                    exits[offset] = exits.get(record.successor, record.successor)
        yield {
            "archive": [scan["archive"]] * len(exits),
            "offset": list(exits),
            "exit": list(exits.values()),
        }


def _read_segments(stretches: pa.RecordBatch) -> Iterator[ColumnBatch]:
    for segment in stretches.to_pylist():
        records, offset = {}, segment["offset"]
        with _open_archive(segment["path"]) as stream:
            while offset < segment["exit"]:
                records[offset] = _read_record_at(
                    stream, offset, segment["length"], with_block=True
                )
                offset = records[offset].successor
        headers, blocks, _ = zip(*records.values(), strict=True)
        yield {
            "path": [segment["path"]] * len(records),
            "offset": list(records),
            "headers": headers,
            "block": blocks,
        }


def _open_archive(path: str) -> BinaryIO:
    file_system, location = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
    return io.BufferedReader(file_system.open_input_file(location), _BUFFER_BYTES)


def _read_record_at(
    stream: BinaryIO, offset: int, stream_length: int, with_block: bool
) -> _Record | None:
    """Parse the uncompressed or gzipped record at ``offset``, or return None if no complete record starts there."""
    stream.seek(offset)
    magic = stream.read(_MAGIC_BYTES)
    if magic.startswith(_GZIP_MAGIC):
        return _read_gzip_record(stream, offset, with_block)
    headers = _parse_headers(stream) if magic in _VERSION_LINES else {}
    if not re.fullmatch(
        "[0-9]{1,18}", content_length := headers.get("content-length", "")
    ):
        return None
    block_end = stream.tell() + int(content_length)
    if block_end > stream_length:
        return None
    block = stream.read(int(content_length)) if with_block else b""
    stream.seek(block_end)
    return (
        _Record(headers, block, stream.tell())
        if stream.read(len(_RECORD_END)) == _RECORD_END
        else None
    )


def _read_gzip_record(
    stream: BinaryIO, offset: int, with_block: bool
) -> _Record | None:
    stream.seek(offset)
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    member = io.BytesIO()
    try:
        while not decompressor.eof and (data := stream.read(_INFLATE_BYTES)):
            member.write(decompressor.decompress(data))
    except zlib.error:
        return None
    size = member.tell()
    record = _read_record_at(member, 0, size, with_block) if decompressor.eof else None
    if record is None or record.successor != size:
        return None
    return record._replace(successor=stream.tell() - len(decompressor.unused_data))


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next blank line, joining folded lines. Return an empty dict if any line is malformed."""
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return {}
        headers[name := name.lower()] = value.strip()
    return headers
