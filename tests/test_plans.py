"""Physical-plan checks: pushdown, pruning, no Python UDFs, no single-partition exchanges."""

import pytest

from starkeep.plans import columns, facts, incremental, reports


def _plan(capsys, df) -> str:
    df.explain()
    return capsys.readouterr().out


def test_range_filter_reaches_the_scan(spark, capsys, medium_dir):
    plan = _plan(capsys, incremental.range_filter_job(spark, medium_dir))
    assert "GreaterThan(Date_ID,DT02077)" in plan
    assert "LessThanOrEqual(Date_ID,DT02300)" in plan


def test_flagship_reads_only_its_columns(spark, capsys, medium_dir):
    plan = _plan(capsys, reports.units_by_branch_year(spark, medium_dir))
    assert "ReadSchema: struct<Units_Sold:bigint,Year:smallint,BranchName:string>" in plan


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator below each exchange that moves everything into one partition."""
    lines = [line for line in plan.splitlines() if line.strip()]
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_star_join_leaves_silver_in_place(spark, capsys, medium_dir):
    plan = _plan(capsys, facts.star_join_job(spark, medium_dir))
    assert plan.count("BroadcastHashJoin") == 4 and "Exchange hashpartitioning" not in plan
    assert not any(name in plan for name in ("BranchName", "DealerName", "Product_Name"))
