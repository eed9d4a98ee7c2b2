"""Tests for CSV round trips, column resolution by name and error messages. All file contents are synthetic."""

import gzip
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.plans import features, ingestion
from lapsewatch.schema import RAW_TABLES, InputError
from lapsewatch.sources.csv_tables import (
    CSV_OPTIONS,
    parse_lines,
    read_csv,
    stage,
    write_csv,
)
from lapsewatch.sources.tables import load_table, load_tables
from tests import samples
from tests.compare import assert_same_rows, read_csv_records
from tests.samples import NAN, EDGE_CASE_STRINGS, create_df, write_csv_files


def read(spark, path, ddl: str, **options):
    return read_csv(spark, str(path), StructType.fromDDL(ddl), **options)


def test_edge_case_strings_round_trip_across_readers(spark, tmp_path):
    ddl = "first STRING, day DATE, amount DOUBLE, last STRING"
    rows = [
        (text, date(1969, 12, 31), 0.1 + index, text)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ] + [(None,) * 4]
    path = tmp_path / "odd [name] {1}"
    assert_same_rows(
        stage(create_df(spark, rows, ddl), str(path)).collect(), rows, tolerance=0
    )
    assert_same_rows(
        read(spark, path, ddl, multi_line=True).collect(), rows, tolerance=0
    )
    assert sorted(record["last"] for record in read_csv_records(path)) == sorted(
        ["", *EDGE_CASE_STRINGS]
    )


def test_empty_string_and_nan_are_read_as_null(spark, tmp_path):
    write_csv(
        create_df(spark, [("", NAN, 1)], "a STRING, b DOUBLE, c INT"), str(tmp_path)
    )
    assert read(spark, tmp_path, "a STRING, b DOUBLE, c INT").collect() == [
        (None, None, 1)
    ]


def test_parses_number_formats_exported_by_dataframe_libraries(spark, tmp_path):
    write_csv_files(
        tmp_path,
        {"exported": "day,n,secs\n20170301.0,28.0,nan\n20170301.5,-3,1e3\n,,inf\n"},
    )
    df = read(spark, tmp_path, "day INT, n INT, secs DOUBLE", lenient=["day"])
    assert df.collect() == [
        (20170301, 28, None),
        (None, -3, 1000.0),
        (None, None, float("inf")),
    ]


def test_empty_table_is_written_with_header(spark, tmp_path):
    assert stage(create_df(spark, [], "a INT, b STRING"), str(tmp_path)).count() == 0
    assert read(spark, tmp_path, "b STRING").collect() == []


def test_reads_files_with_different_column_orders_and_encodings(spark, tmp_path):
    csv_contents = {
        "plain": "a,b\n1,x\n",
        "windows": '\ufeff"b",note,a\r\n"y\r\nz",skip,2\r\n',
        "empty": "",
        "_notes": "?",
    }
    write_csv_files(tmp_path, csv_contents | {"mixed": "a,b\r\n4,u\n\r\n5,v\r\n"})
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"b,a\nw,3"))
    rows = read(spark, tmp_path, "a INT, b STRING", multi_line=True).collect()
    assert_same_rows(rows, [(1, "x"), (2, "y\r\nz"), (3, "w"), (4, "u"), (5, "v")])


@pytest.fixture
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


@pytest.mark.parametrize(
    "special, value, multi_line, is_split",
    [
        ('"a ""quoted"", comma"', 'a "quoted", comma', False, True),
        ('stray"quote', 'stray"quote', False, True),
        ('stray"quote', 'stray"quote', True, True),
        ('"a line\nbreak"', "a line\nbreak", True, False),
    ],
)
def test_large_file_is_split_unless_it_has_multiline_values(
    spark, tmp_path, small_splits, special, value, multi_line, is_split
):
    lines = [
        f"{index},{special if index == 700 else 'plain'}\n" for index in range(1_000)
    ]
    input_dir = write_csv_files(
        tmp_path / "with blank", {"large": "n,text\n" + "".join(lines)}
    )

    df = read(
        spark,
        input_dir,
        "seq BIGINT, n INT, text STRING",
        position="seq",
        multi_line=multi_line,
    )
    assert_same_rows(
        df.collect(), [(n + 1, n, value if n == 700 else "plain") for n in range(1_000)]
    )
    assert (
        read(spark, input_dir, "n INT", multi_line=multi_line).rdd.getNumPartitions()
        > 1
    ) == is_split


def test_splittable_read_preserves_single_line_values_and_rejects_multiline(
    spark, tmp_path
):
    rows = [
        (text, text)
        for text in [*EDGE_CASE_STRINGS, None]
        if not {"\r", "\n"} & set(text or "")
    ]
    write_csv(create_df(spark, rows, "a STRING, b STRING"), str(tmp_path / "flat"))
    assert_same_rows(
        read(spark, tmp_path / "flat", "a STRING, b STRING").collect(), rows
    )
    multiline_dir = write_csv_files(
        tmp_path / "broken", {"notes": 'n,skipped\n1,"a line\n2,break"\n'}
    )
    with pytest.raises(SparkRuntimeException, match="spans lines"):
        read(spark, multiline_dir, "n INT").count()


def test_staged_feature_table_is_splittable(spark, small_dir, tmp_path, request):
    features_df = features.feature_table_v1(spark, small_dir, str(tmp_path))
    request.getfixturevalue("small_splits")
    assert features_df.rdd.getNumPartitions() > 2 * len(features_df.inputFiles())


def test_loading_logs_triggers_no_spark_jobs(spark, four_users_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "load-log")
    try:
        logs_df = load_table(spark, four_users_dir, "user_logs")
        assert sc.statusTracker().getJobIdsForGroup("load-log") == []
        assert len(logs_df.collect()) == 9
        assert len(sc.statusTracker().getJobIdsForGroup("load-log")) == 1
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_reads_trailing_columns_of_very_long_header(spark, tmp_path):
    header = "".join(f"an_unused_column_number_{index}," for index in range(1_000))
    empty_fields = "," * 1_000
    write_csv_files(
        tmp_path,
        {"wide": f"{header}seq,msno\r\n{empty_fields}900,a\r\n{empty_fields}7,b\r\n"},
    )
    assert len(header) > 16 << 10
    assert read(
        spark, tmp_path, "seq BIGINT, msno STRING", position="seq"
    ).collect() == [(900, "a"), (7, "b")]


def test_missing_payment_seq_defaults_to_row_number(spark, tmp_path, four_users_dir):
    lines = samples.FOUR_USER_CSVS["payments"].splitlines(keepends=True)
    no_seq_dir = write_csv_files(
        tmp_path / "plain",
        {"payments": "".join(line.partition(",")[2] for line in lines)},
    )
    expected = load_table(spark, four_users_dir, "payments").collect()
    assert_same_rows(load_table(spark, no_seq_dir, "payments").collect(), expected)


def test_malformed_date_becomes_null_but_malformed_number_raises(spark, tmp_path):
    header = "msno,city,bd,gender,registered_via,registration_init_time\n"
    bad_date_dir = write_csv_files(
        tmp_path / "date", {"members": header + "a,1,20,male,7,soon\n"}
    )
    assert load_table(spark, bad_date_dir, "members").collect() == [
        ("a", 1, 20, "male", 7, None)
    ]
    bad_age_dir = write_csv_files(
        tmp_path / "age", {"members": header + "a,1,old,male,7,20170101\n"}
    )
    with pytest.raises(SparkRuntimeException, match="bd is not a valid int: old"):
        load_table(spark, bad_age_dir, "members").collect()


@pytest.mark.parametrize(
    "header, complaint",
    [("A,c", "lacks the columns: a, b"), ("a,b,a", "repeats the columns: a")],
)
def test_invalid_header_error_includes_file_name(spark, tmp_path, header, complaint):
    write_csv_files(tmp_path, {"good": "a,b\n", "faulty": header + "\n"})
    with pytest.raises(InputError, match=f"faulty.csv {complaint}"):
        read(spark, tmp_path, "a INT, b INT")


def test_all_missing_tables_are_reported_before_reading(spark, tmp_path):
    write_csv_files(tmp_path, {"churn_labels": "not,the,columns\n", "payments": ""})
    with pytest.raises(InputError, match="members, user_logs"):
        load_tables(spark, str(tmp_path), *RAW_TABLES)


def test_missing_staged_table_column_is_reported(spark, four_users_dir):
    with pytest.raises(InputError, match="lacks the columns: shoe_size"):
        ingestion.read_staged_table(
            spark, four_users_dir, columns=["msno", "shoe_size"]
        )


def test_fast_path_for_unquoted_lines_matches_from_csv(spark, monkeypatch):
    lines = [
        "1,2,3",
        ",,",
        " x , ,\t",
        "#x,y\\,z",
        "é,😀,'q'",
        "\0x,y\0,\0",
        "null,NaN,\\N",
        "x,y,",
    ]
    lines_df = create_df(spark, [(line,) for line in lines], "value STRING")
    ddl = "a STRING, b STRING, c STRING"
    options = {name: str(value) for name, value in CSV_OPTIONS.items()}
    expected = (
        lines_df.select(F.from_csv("value", ddl, options).alias("fields"))
        .select("fields.*")
        .collect()
    )
    monkeypatch.setattr(F, "from_csv", lambda *args: F.lit(None))
    assert_same_rows(
        parse_lines(lines_df, ["a", "b", "c"], ["a", "b", "c"]).collect(), expected
    )
