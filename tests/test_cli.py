"""Tests for the command-line interface."""

import logging

import pytest

from lapsewatch import cli
from lapsewatch.streaming.payments import read_payment_snapshot
from tests import samples
from tests.compare import read_csv_records


def run_build_features(spark, input_dir, output_dir, *options: str) -> int:
    return cli.main(
        [
            "build-features",
            "--input",
            str(input_dir),
            "--output",
            str(output_dir),
            *options,
        ],
        spark,
    )


def test_rerun_overwrites_partial_output(spark, four_users_dir, tmp_path, caplog):
    table_dir = tmp_path / "out" / "features_v1"
    # Simulate the partial output of a run that was killed mid-write.
    samples.write_csv_files(table_dir, {"part-00000": "msno,is_churn\nstale,1\n"})
    samples.write_csv_files(table_dir / "_temporary" / "0", {"part-00001": "msno,is"})

    with caplog.at_level(logging.INFO, "lapsewatch"):
        assert run_build_features(spark, four_users_dir, tmp_path / "out") == 0
    assert sorted(record["msno"] for record in read_csv_records(table_dir)) == [
        "a",
        "b",
        "c",
        "d",
    ]
    assert "4 rows and 28 columns" in caplog.text


def test_unknown_version_error_lists_available_versions(
    spark, four_users_dir, tmp_path, capsys
):
    assert (
        run_build_features(spark, four_users_dir, tmp_path / "out", "--version", "3")
        == 1
    )
    assert "available versions: 1, 2" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_missing_input_table_is_reported(spark, tmp_path, capsys):
    csv_contents = {
        name: text
        for name, text in samples.FOUR_USER_CSVS.items()
        if name != "user_logs"
    }
    assert (
        run_build_features(
            spark,
            samples.write_csv_files(tmp_path / "raw", csv_contents),
            tmp_path / "out",
        )
        == 1
    )
    assert "user_logs" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_supports_table_path_overrides_and_multiline_csv(spark, tmp_path, capsys):
    csv_contents = dict(samples.FOUR_USER_CSVS)
    logs_dir = samples.write_csv_files(
        tmp_path / "elsewhere", {"march": csv_contents.pop("user_logs")}
    )
    csv_contents["to model"] = csv_contents.pop("churn_labels") + '"e\nf",0\n'
    input_dir = samples.write_csv_files(tmp_path / "raw", csv_contents)
    options = [
        "--table",
        "churn_labels=to model.csv",
        "--table",
        f"user_logs={logs_dir}/march.csv",
    ]
    assert (
        run_build_features(
            spark, input_dir, tmp_path / "out", *options, "--multi-line", "churn_labels"
        )
        == 0
    )
    active_days = {
        record["msno"]: record["active_days"]
        for record in read_csv_records(tmp_path / "out" / "features_v1")
    }
    assert active_days == {"a": "4", "b": "1", "c": "0", "d": "2", "e\nf": "0"}
    assert (
        run_build_features(
            spark, input_dir, tmp_path / "out", "--table", "logs=march.csv"
        )
        == 1
    )
    assert "unknown tables: logs" in capsys.readouterr().err


def test_score_requires_saved_model(spark, four_users_dir, tmp_path, capsys):
    command = [
        "score",
        "--input",
        four_users_dir,
        "--model",
        four_users_dir,
        "--output",
        str(tmp_path),
    ]
    assert cli.main(command, spark) == 1
    assert "no completely saved" in capsys.readouterr().err


def test_run_prints_or_writes_job_output(spark, four_users_dir, tmp_path, capsys):
    assert (
        cli.main(["run", "plan_duration_audit", "--input", four_users_dir], spark) == 0
    )
    assert "matching_rows" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "run",
                "duplicate_audit",
                "--input",
                four_users_dir,
                "--output",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert len(read_csv_records(tmp_path / "duplicate_audit")) == 2
    assert (tmp_path / "duplicate_payments").is_dir()


def test_stream_processes_available_files_and_terminates(
    spark, four_users_dir, tmp_path, capsys
):
    input_dir = samples.write_csv_files(
        tmp_path / "inbox", {"monday": samples.FOUR_USER_CSVS["payments"]}
    )
    command = [
        "stream",
        "payment-history",
        "--format",
        "csv",
        "--input",
        input_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(command, spark) == 1
    assert "needs --labels" in capsys.readouterr().err
    assert cli.main([*command, "--labels", four_users_dir], spark) == 0
    counts_df = read_payment_snapshot(spark, str(tmp_path / "out")).select(
        "msno", "txn_count"
    )
    assert dict(counts_df.collect()) == {"a": 2, "b": 1, "d": 2}
