"""Plan checks over every job: no cartesian products or nested-loop joins,
and Python runs only in the jobs whose work needs it."""

import inspect

import pytest

from quarry import queries

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_")
)

# Jobs that may evaluate Python: report formatting, the packing scan and
# the model client.
PYTHON_ALLOWED = {"growth_report_lines", "prompt_packing"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.optimizedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf_small, name):
    plan = _plan(getattr(queries, name)(spark, sf_small))
    for bad in BAD_JOINS:
        assert bad not in plan, f"{name} plans a {bad}"
    if name not in PYTHON_ALLOWED:
        for node in PYTHON_NODES:
            assert node not in plan, f"{name} evaluates Python ({node})"


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(queries.top_sector_per_year(spark, sf_small))
    assert "ReadSchema: struct<symbol:string,trade_date:string,volume:bigint>" in plan
    assert "ReadSchema: struct<symbol:string,sector:string>" in plan
