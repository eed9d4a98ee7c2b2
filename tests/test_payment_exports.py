"""Test reseller file parsing against Python's CSV reader, using synthetic and deliberately malformed files."""

import csv
import re
from collections import Counter
from datetime import datetime

from lapsewatch.plans.ingestion import ingest_payment_exports
from lapsewatch.sources.payment_exports import (
    PAYMENT_COLUMNS,
    STATUSES,
    build_file_ledger,
    parse_exports,
)
from lapsewatch.sources.tables import load_table
from tests.compare import assert_same_rows
from tests.samples import create_df, write_parquet_tables

HEADER = ",".join(PAYMENT_COLUMNS)
VALID_LINE = "a,41,30,149,149,1,20170228,20170330,0"
EDGE_CASE_AMOUNTS = [
    "",
    '""',
    '"7"',
    "-0",
    "007",
    "+1",
    " 1",
    "1 ",
    "1.5",
    "-",
    "３",
    "1\u2028",
    "2147483648",
    "-2147483648",
]
LONG_QUOTED_FIELD = '"' + 'x, ""y"" ' * 12_000 + '"'

EXPORTS = [
    ("empty", ""),
    ("header only", HEADER),
    (
        "plain",
        f"{HEADER}\n{VALID_LINE}\n\n{VALID_LINE}\n{VALID_LINE},extra\n{VALID_LINE[:-2]}\n \n,,,,,,,,\n",
    ),
    ("windows", f"\ufeff{HEADER}\r\n\r\n{VALID_LINE}\r\n"),
    (
        "reversed",
        ",".join(f'"{name}"' for name in PAYMENT_COLUMNS[::-1])
        + '\n0,20170231,170301,1,2,3,4,5," ""b"", "',
    ),
    (
        "notes",
        f"note,,{HEADER},note\n{LONG_QUOTED_FIELD},,{VALID_LINE},\n"
        + f'"""",",",{VALID_LINE},""',
    ),
    (
        "amounts",
        "\n".join(
            [
                HEADER,
                *(
                    f"a,41,30,149,{amount},1,20170228,20170330,0"
                    for amount in EDGE_CASE_AMOUNTS
                ),
            ]
        ),
    ),
    ("upper case", f"{HEADER.upper()}\n{VALID_LINE}\nshort"),
    ("repeated column", f"{HEADER},msno\n{VALID_LINE},a"),
    ("blank first line", f"\n{HEADER}\n{VALID_LINE}"),
]


def is_int32(text: str) -> bool:
    return bool(re.fullmatch("-?[0-9]+", text)) and -(2**31) <= int(text) < 2**31


def parse_field(name: str, text: str):
    if not text or name == "msno":
        return text or None
    if not name.endswith("date"):
        return int(text)
    try:
        return datetime.strptime(text, "%Y%m%d").date() if len(text) == 8 else None
    except ValueError:
        return None


def build_expected_lines(exports) -> list[tuple]:
    """Return ``(file_name, line_no, text, status, *payment)`` for each data line."""
    parsed_lines = []
    for file_name, body in exports:
        header_line, *lines = re.split(r"\r?\n", body.removeprefix("\ufeff"))
        header = next(csv.reader([header_line]))
        for line_no, line in (
            (line_no, line) for line_no, line in enumerate(lines, start=2) if line
        ):
            fields = next(csv.reader([line]))
            record, values = dict(zip(header, fields, strict=False)), [None] * len(
                PAYMENT_COLUMNS
            )
            if any(header.count(name) != 1 for name in PAYMENT_COLUMNS):
                status = "bad_header"
            elif len(fields) != len(header):
                status = "bad_shape"
            elif any(
                record[name] and not is_int32(record[name])
                for name in PAYMENT_COLUMNS[1:]
            ):
                status = "bad_value"
            else:
                status = "ok"
                values = [parse_field(name, record[name]) for name in PAYMENT_COLUMNS]
            parsed_lines.append((file_name, line_no, line, status, *values))
    return parsed_lines


def build_expected_ledger(exports) -> list[tuple]:
    """Return ``(file_name, line_count, *status_counts, amount_paid)`` for each file."""
    ledger = []
    for export in exports:
        lines = build_expected_lines([export])
        status_counts = Counter(line[3] for line in lines)
        amount_paid = sum(
            line[4 + PAYMENT_COLUMNS.index("actual_amount_paid")] or 0 for line in lines
        )
        ledger.append(
            (
                export[0],
                len(lines),
                *[status_counts[status] for status in STATUSES],
                amount_paid,
            )
        )
    return ledger


def test_malformed_files_match_reference_parser(spark):
    exports_df = create_df(spark, EXPORTS, "payment_exports")
    lines_df = parse_exports(exports_df)
    assert {line[3] for line in build_expected_lines(EXPORTS)} == set(STATUSES)
    assert_same_rows(lines_df.collect(), build_expected_lines(EXPORTS))
    assert_same_rows(
        build_file_ledger(exports_df, lines_df).collect(),
        build_expected_ledger(EXPORTS),
    )


def test_sample_dataset_matches_reference_parser(spark, medium_dir):
    expected = build_expected_lines(
        load_table(spark, medium_dir, "payment_exports").collect()
    )
    assert_same_rows(
        ingest_payment_exports(spark, medium_dir).collect(),
        [line[:2] + line[3:] for line in expected],
    )


def test_each_line_is_either_ingested_or_quarantined(spark, tmp_path):
    ingest_payment_exports(
        spark,
        write_parquet_tables(tmp_path, {"payment_exports": EXPORTS}),
        str(tmp_path / "out"),
    )
    accepted_df, rejected_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("payments", "quarantine")
    )
    lines = build_expected_lines(EXPORTS)
    assert_same_rows(
        accepted_df.collect(),
        [line[:2] + line[4:] for line in lines if line[3] == "ok"],
    )
    assert_same_rows(
        rejected_df.collect(), [line[:4] for line in lines if line[3] != "ok"]
    )
