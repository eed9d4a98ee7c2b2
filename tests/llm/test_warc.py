"""Tests for writing and reading WARC files. All pages and hand-built or corrupted archives are synthetic."""

import base64
import gzip
import hashlib
import random

import pytest

from lapsewatch.llm import queries, queries_sql
from lapsewatch.llm.warc_reader import index_payloads, read_warc
from lapsewatch.llm.warc_writer import write_warc
from lapsewatch.schema import InputError
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def build_warc_record(block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: a\r\n b\r\ncontent-length: %d"
        % len(block)
    )
    return b"\r\n\r\n".join([header, block, b""])


def get_length_and_digest(html):
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


def test_ignores_records_nested_in_payloads(spark, tmp_path):
    nested_record = build_warc_record(b"inner")
    # The last two nested records end at the same offset as their enclosing record, so a real record follows them.
    blocks = [
        b"",
        nested_record * 12,
        b"WARC/1.1\r\n" * 30,
        gzip.compress(nested_record),
        nested_record[:-4],
        b"x" * 300 + nested_record[:-4],
    ]
    blocks = [
        *blocks,
        random.Random(3).randbytes(900),
        b"WARC/1.1\r\nContent-Length: 999999999\r\n\r\n",
    ] * 2
    expected = []
    for filename, encode in (
        ("a b%.warc", bytes),
        ("c.warc.gz", lambda data: gzip.compress(data, 0)),
    ):
        encoded_records = [encode(build_warc_record(block)) for block in blocks]
        (tmp_path / filename).write_bytes(b"".join(encoded_records))
        expected += [
            (filename, sum(map(len, encoded_records[:i])), block)
            for i, block in enumerate(blocks)
        ]
    (tmp_path / "empty.warc").touch()
    rows = read_warc(spark, str(tmp_path), range_bytes=257).collect()
    assert (
        sorted((row.path.rpartition("/")[2], row.offset, row.block) for row in rows)
        == expected
    )
    assert {row.headers["note"] for row in rows} == {"a b"}


def test_truncated_record_raises_or_stops_read_when_damage_is_allowed(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        build_warc_record(b"whole")
        + build_warc_record(b"cut short")[:-7]
        + build_warc_record(b"unreachable")
    )
    with pytest.raises(
        InputError,
        match=f"cut.warc has no whole WARC record at byte {len(build_warc_record(b'whole'))}",
    ):
        read_warc(spark, str(tmp_path))
    assert [
        row.block
        for row in read_warc(spark, str(tmp_path), allow_damage=True).collect()
    ] == [b"whole"]


def test_round_trips_edge_case_pages(spark, tmp_path):
    nested_record = build_warc_record("é😀".encode()).decode()
    long_html = "<p>long</p>\r\n" * 400_000
    rows = [
        (3, "u", nested_record),
        (1, "a\r\nContent-Length: 0", nested_record),
        (None, None, nested_record),
        (2, None, long_html),
    ]
    rows += [
        (4, "u", None),
        (5, "u", ""),
        (6, "u", "twice"),
        (6, "u", "twice"),
        (7, "u", "twice"),
    ]
    write_warc(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA), "digest"),
        str(tmp_path / "out"),
        min_revisit_bytes=1,
    )
    first_ids = {3: 1, None: 1, 7: 6}
    expected = [
        (
            page_id,
            *get_length_and_digest(html or ""),
            "revisit" if page_id in first_ids else "response",
            first_ids.get(page_id),
        )
        for page_id, _, html in rows
    ]
    assert_same_rows(
        index_payloads(read_warc(spark, str(tmp_path / "out"))).collect(), expected
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out"))
    assert index_payloads(read_warc(spark, str(tmp_path / "out"))).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.archived_pages(spark, medium_dir),
        queries_sql.ARCHIVED_PAGES,
        medium_dir,
    )
