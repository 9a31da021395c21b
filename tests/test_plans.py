"""Physical plans: no Python evaluation, no pair-producing joins, no single-partition windows,
and filters and column pruning reach the cell scan."""

import pytest

from panelspark.operators import facts as FA
from panelspark.plans.catalog import JOBS
from panelspark.sources.tables import sheet_cells

# These solve a system of equations for each table or series, in Arrow batches.
SOLVERS = {"balanced_employment_panel", "quarterly_output_panel"}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]
# A single-row global aggregate (the span of the date dimension) is the only single-partition step.
SINGLE_PARTITION_ALLOWED = {"dim_date"}


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_root, name):
    plan = _executed_plan(JOBS[name](spark, f"{data_root}/sf0.001"))
    allowed = {"ArrowEvalPython"} if name in SOLVERS else set()
    assert not [k for k in FORBIDDEN if k in plan and k not in allowed]
    if name not in SINGLE_PARTITION_ALLOWED:
        assert "SinglePartition" not in plan


def test_extraction_scan_is_pushed_down_and_pruned(spark, data_root):
    df = FA.labour_status(sheet_cells(spark, f"{data_root}/sf0.001"), ["Gauteng"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1
    assert "EqualTo(sheet,Table 2.3)" in scans[0]
    # The pushed row list is sorted: the header row, then the Gauteng block (270 on).  Rows of
    # blocks above Gauteng (such as Western Cape's from 22) would come between them.
    assert "In(row, [2,270,271," in scans[0]
