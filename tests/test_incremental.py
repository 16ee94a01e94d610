"""Incremental extraction, restarts and the end-to-end jobs."""

import datetime as dt
import tempfile

import pytest

from starkeep.plans import incremental as inc
from starkeep.plans import reports
from starkeep.plans.facts import FACT_NAME
from starkeep.plans.warehouse import Warehouse
from starkeep.schema import FACT_COLUMNS, SALES_TABLE_SCHEMA
from tests.oracle import assert_same_rows

CASES = [
    (inc.incremental_extract_job, inc.INCREMENTAL_EXTRACT_SQL),
    (inc.advance_watermark, inc.ADVANCE_WATERMARK_SQL),
    (inc.parquet_batch_sink_job, inc.PARQUET_BATCH_SINK_SQL),
    (inc.restart_after_mark_failure, inc.RESTART_AFTER_MARK_FAILURE_SQL),
    (inc.end_to_end_silver, inc.END_TO_END_SILVER_SQL),
    (inc.end_to_end_gold, inc.END_TO_END_GOLD_SQL),
    (inc.idempotent_rerun, inc.IDEMPOTENT_RERUN_SQL),
    (inc.high_water_mark_job, inc.HIGH_WATER_MARK_SQL),
    (inc.read_watermark, inc.READ_WATERMARK_SQL),
    (inc.range_filter_job, inc.RANGE_FILTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_incremental_matches_sql(spark, odd_dir, medium_dir, which, job, sql):
    data_dir = odd_dir if which == "odd" else medium_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


T1 = dt.datetime(2021, 1, 2)
T2 = dt.datetime(2022, 1, 7)

# Two small batches; names and ids are invented for the test.
BATCH_1 = [
    ("BR01", "DLR01", "Alp-M1", 1000, 2, "DT00001", 1, 1, 2021, "North", "Ames, Bell", "Alpha"),
    ("BR02", "DLR02", "Bet-M2", 900, 3, "DT00002", 2, 1, 2021, "South", "Cole", "Beta"),
    ("BR01", "DLR02", "Alp-M1", 700, 2, "DT00002", 3, 1, 2021, "North", "Cole", "Alpha"),
]
BATCH_2 = [
    ("BR02", "DLR03", "Aar-M3-X", 500, 0, "DT00003", 4, 1, 2022, "Bayside", 'Dale "D"', "Aardvark"),
    ("BR03", "DLR01", "NOHYPHEN", 400, 4, "DT00004", 5, 1, 2022, "East", "Ames, Bell", "Other"),
    ("BR03", "DLR01", "NOHYPHEN", 200, 1, "DT00004", 6, 1, 2022, "East", "Ames, Bell", "Other"),
    ("BR01", "DLR01", "Alp-M1", 50, 1, "DT00002", 3, 1, 2021, "North", "Ames, Bell", "Alpha"),
    (None, "DLR02", "Bet-M2", 300, 3, "DT00004", 5, 1, 2022, None, "Cole", "Beta"),
]


def _source(spark, *batches):
    rows = []
    for name, loaded_at, batch in batches:
        rows += [(name, i + 2, loaded_at, *r) for i, r in enumerate(batch)]
    return spark.createDataFrame(rows, SALES_TABLE_SCHEMA)


def _table(spark, wh, name, order):
    return [tuple(r) for r in spark.table(wh.table(name)).orderBy(order).collect()]


def test_two_batch_golden(spark):
    wh = Warehouse.open(spark, tempfile.mkdtemp(prefix="golden-"), "golden_two_batch")
    first = inc.run_all(wh, _source(spark, ("b1.csv", T1, BATCH_1)))
    assert (first.rows, first.mark) == (3, "DT00002")
    both = _source(spark, ("b1.csv", T1, BATCH_1), ("b2.csv", T2, BATCH_2))
    second = inc.run_all(wh, both)
    assert (second.lower, second.rows, second.mark) == ("DT00002", 4, "DT00004")
    third = inc.run_all(wh, both)
    assert (third.rows, third.mark) == (0, "DT00004")
    assert wh.silver().count() == 7

    assert _table(spark, wh, "dim_model", "Model_Dim_Key") == [
        ("Alp-M1", "Alp", 1), ("Bet-M2", "Bet", 2), ("Aar-M3-X", "Aar", 3), ("NOHYPHEN", "NOHYPHEN", 4)]
    assert _table(spark, wh, "dim_branch", "Branch_Dim_Key") == [
        ("BR01", "North", 1), ("BR02", "Bayside", 2), ("BR03", "East", 3)]
    assert _table(spark, wh, "dim_dealer", "Dealer_Dim_Key") == [
        ("DLR01", "Ames, Bell", 1), ("DLR02", "Cole", 2), ("DLR03", 'Dale "D"', 3)]
    assert _table(spark, wh, "dim_date", "Date_Dim_Key") == [
        ("DT00001", 1), ("DT00002", 2), ("DT00003", 3), ("DT00004", 4)]
    fact = sorted(
        (tuple(r) for r in spark.table(wh.table(FACT_NAME)).select(*FACT_COLUMNS).collect()),
        key=lambda r: (r[6], r[3], r[5]),
    )
    assert fact == [
        (1000, 2, 500.0, 1, 1, 1, 1),
        (700, 2, 350.0, 1, 1, 2, 2),
        (900, 3, 300.0, 2, 2, 2, 2),
        (500, 0, None, 3, 2, 3, 3),
        (300, 3, 100.0, 2, None, 2, 4),
        (600, 5, 120.0, 4, 3, 1, 4),
    ]
    report = [tuple(r) for r in reports.units_report(wh.silver()).collect()]
    assert report[:2] == [(2021, "North", 4), (2021, "South", 3)]
    assert set(report[2:]) == {(2022, "East", 5), (2022, None, 3), (2022, "Bayside", 0)}
    assert report[-1] == (2022, "Bayside", 0)


def test_restart_replaces_batch(spark):
    wh = Warehouse.open(spark, tempfile.mkdtemp(prefix="restart-"), "restart_small")
    source = _source(spark, ("b1.csv", T1, BATCH_1))
    with pytest.raises(inc.StoppedBeforeMark):
        inc.incremental_extract(wh, source, stop_before_mark=True)
    assert inc.read_mark(wh) is None
    result = inc.incremental_extract(wh, source)
    assert result.mark == "DT00002"
    assert wh.bronze().count() == 3


def test_empty_source_is_a_no_op(spark):
    wh = Warehouse.open(spark, tempfile.mkdtemp(prefix="empty-"), "empty_source")
    result = inc.incremental_extract(wh, spark.createDataFrame([], SALES_TABLE_SCHEMA))
    assert (result.rows, result.mark, result.batch) == (0, None, None)
    assert wh.bronze().count() == 0


def test_empty_first_run_then_rows(spark):
    wh = Warehouse.open(spark, tempfile.mkdtemp(prefix="empty-then-"), "empty_then_rows")
    first = inc.run_all(wh, spark.createDataFrame([], SALES_TABLE_SCHEMA))
    assert (first.rows, first.mark) == (0, None)
    assert wh.silver().count() == 0 and spark.table(wh.table(FACT_NAME)).count() == 0
    second = inc.run_all(wh, _source(spark, ("b1.csv", T1, BATCH_1)))
    assert (second.lower, second.rows, second.mark) == (None, 3, "DT00002")
    assert wh.silver().count() == 3
    assert spark.table(wh.table(FACT_NAME)).count() == 3
    assert _table(spark, wh, "dim_branch", "Branch_Dim_Key") == [("BR01", "North", 1), ("BR02", "South", 2)]


def test_declared_tables_are_repeatable(spark):
    wh = Warehouse.open(spark, tempfile.mkdtemp(prefix="declare-"), "declared_tables")
    wh.declare_tables()
    wh.declare_tables()
    assert spark.table(wh.table("car_sales")).columns == SALES_TABLE_SCHEMA.names
    assert inc.read_mark(wh) is None
    first = inc.run_all(wh, _source(spark, ("b1.csv", T1, BATCH_1)))
    assert (first.rows, inc.read_mark(wh)) == (3, "DT00002")
    assert spark.table(wh.table("water_mark")).count() == 1
