"""Tests that each job with a DuckDB reference query returns exactly the same columns, types and rows as that query."""

import importlib
import importlib.util

import pytest

from lapsewatch.cli import jobs
from tests.compare import assert_matches_sql


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS_WITH_SQL = [
    pytest.param(job, id=name) for name, job in jobs().items() if get_reference_sql(job)
]


def test_only_model_approximate_and_file_parsing_jobs_lack_reference_sql():
    model_modules = ("training", "comparison", "churn")
    jobs_without_sql = {
        name
        for name, job in jobs().items()
        if not get_reference_sql(job) and not job.__module__.endswith(model_modules)
    }
    assert {name for name in jobs_without_sql if not name.startswith("approx_")} == {
        "ingest_payment_exports"
    }


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), get_reference_sql(job), small_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_across_many_partitions(
    spark, awkward_dir, like_a_cluster, job, capsys
):
    result_df = job(spark, awkward_dir)
    assert_matches_sql(result_df, get_reference_sql(job), awkward_dir)

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
        if operator in plan
    ]
