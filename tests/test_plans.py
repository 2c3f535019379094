"""Test plans against their equivalent SQL on sample and edge-case tables, and check that they run on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tailback.plans import catalog, equivalent_sql
from tests.compare import assert_matches_sql

PLANS = catalog()
WITH_SQL = [name for name, plan in PLANS.items() if equivalent_sql(plan)]
UNSCALABLE_NODES = ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield a future for each selected test that resolves to its plan's DataFrame and collected rows.

    Plans run concurrently because a single plan leaves cores idle on tables this small.
    """

    def run_plan(name, input_dir):
        result = PLANS[name](spark.newSession(), input_dir)
        return result, result.toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    input_dirs = {
        params["tables"]: request.getfixturevalue(params["tables"])
        for params in selected_params
    }
    pool = ThreadPoolExecutor(max_workers=5)
    cases = [(params["name"], params["tables"]) for params in selected_params]
    yield {
        (name, tables): pool.submit(run_plan, name, input_dirs[tables])
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_its_sql(request, runs, name, tables, capsys):
    result, rows = runs[name, tables].result()
    result.explain()
    physical_plan = capsys.readouterr().out
    assert not [node for node in UNSCALABLE_NODES if node in physical_plan]
    assert_matches_sql(
        rows, equivalent_sql(PLANS[name]), request.getfixturevalue(tables)
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables(runs, name, tables):
    _, rows = runs[name, tables].result()
    assert len(rows) == (14 if name == "stores_create" else 0)
