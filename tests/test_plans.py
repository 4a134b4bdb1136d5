"""Test that every deterministic plan matches its reference SQL."""

import re

import pytest

from millrace.plans import get_all_plans
from tests.awkward import write_edge_case_tables
from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.statements import SQL_BY_PLAN

parametrize_sql_plans = pytest.mark.parametrize(
    "plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@parametrize_sql_plans
def test_plan_matches_sql_on_realistic_tables(spark, data_dir, side_by_side, plan):
    def check(plan):
        assert_matches_sql(plan(spark, data_dir), data_dir, SQL_BY_PLAN[plan])

    side_by_side(check)


@parametrize_sql_plans
def test_plan_matches_sql_on_edge_case_tables_with_hot_keys(
    spark, awkward_dir, sliced, side_by_side, plan
):
    def check(plan):
        assert fetch_sql_rows(
            awkward_dir, SQL_BY_PLAN[plan]
        ), "the tables should give the plan work to do"
        assert_matches_sql(plan(spark, awkward_dir), awkward_dir, SQL_BY_PLAN[plan])

    side_by_side(check)


@pytest.mark.parametrize("plan", get_all_plans().values(), ids=get_all_plans())
def test_plan_handles_empty_tables(spark, empty_dir, side_by_side, plan):
    def check(plan):
        result = plan(spark, empty_dir)
        if plan in SQL_BY_PLAN:
            assert_matches_sql(result, empty_dir, SQL_BY_PLAN[plan])
        elif "end_offset" in result.columns:
            assert {row.end_offset for row in result.collect()} == {0}
        else:
            assert result.collect() == []

    side_by_side(check)


def test_queries_doc_lists_all_plans(pytestconfig):
    queries_doc = (pytestconfig.rootpath / "QUERIES.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", queries_doc, re.MULTILINE)) == set(
        get_all_plans()
    )
