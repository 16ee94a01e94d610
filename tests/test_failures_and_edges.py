"""Cases in which rows could be lost or changed without an error."""

from __future__ import annotations

import csv
import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from starkeep.plans import incremental, warehouse
from starkeep.plans.declarations import changed_keys
from starkeep.plans.facts import FACT_NAME, load_fact
from starkeep.plans.warehouse import Warehouse
from starkeep.schema import FACT_COLUMNS, SALES_TABLE_SCHEMA
from starkeep.streaming import extract

DAY = dt.datetime(2021, 1, 2)


def sales(spark, *rows):
    """Made-up sale lines from (file, line, load time, Date_ID)."""
    return spark.createDataFrame(
        [(file, line, at, f"BR{line}", "DLR1", "Alp-M1", 10 * line, 2, date, 1, 1, 2021, "North", "Cole", "Alpha") for file, line, at, date in rows],
        SALES_TABLE_SCHEMA,
    )


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_fact_keeps_its_partition_span(spark, tmp_path):
    rows = sales(spark, *(("a.csv", i, DAY, f"DT{i:05}") for i in range(1, 41)))
    wh = Warehouse.open(spark, str(tmp_path), "span_kept", date_keys_per_partition=4)
    incremental.run_all(wh, rows)
    before = bag(spark.table(wh.table(FACT_NAME)).select(*FACT_COLUMNS))
    reopened = Warehouse.open(spark, str(tmp_path), "span_kept", date_keys_per_partition=64)
    part = reopened.silver().where("Date_ID BETWEEN 'DT00003' AND 'DT00009'")
    assert load_fact(reopened, part) is False
    assert load_fact(reopened, part.withColumn("Revenue", F.col("Revenue") + 1)) is True
    after = bag(spark.table(wh.table(FACT_NAME)).select(*FACT_COLUMNS))
    assert (len(before), sum(after.values()), sum((after - before).values())) == (40, 40, 7)


def test_failed_look_at_bronze_is_raised(spark, tmp_path, monkeypatch):
    wh = Warehouse.open(spark, str(tmp_path), "bronze_kept")
    incremental.run_all(wh, sales(spark, ("a.csv", 2, DAY, "DT00001")))

    def time_out(*_):
        raise OSError("storage timed out")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "path_exists", time_out)
        with pytest.raises(OSError):
            Warehouse.open(spark, str(tmp_path), "bronze_kept")
        patched.setattr(extract, "path_exists", time_out)
        with pytest.raises(OSError):
            extract.state_before(spark, f"{tmp_path}/marks", 3)
    assert wh.bronze().count() == 1


@pytest.mark.parametrize("dates", [("DT00009", "DT00005"), ("DT00005", "DT00009")])
def test_files_of_one_load_share_a_mark(spark, tmp_path, dates):
    bronze, marks = f"{tmp_path}/bronze", f"{tmp_path}/marks"
    later = DAY + dt.timedelta(days=1)
    batches = [
        sales(spark, ("a.csv", 2, DAY, "DT00003")),
        sales(spark, ("b.csv", 2, later, dates[0])),
        sales(spark, ("c.csv", 2, later, dates[1]), ("c.csv", 3, later, "DT00002")),
    ]
    for number, batch in enumerate(batches):
        extract.extract_batch(batch, number, bronze, marks)
    found = extract.read_extracted(spark, bronze, ["Date_ID"])
    assert sorted(row.Date_ID for row in found.collect()) == ["DT00003", "DT00005", "DT00009"]
    assert extract.current_mark(spark, marks) == "DT00009"


def test_changed_key_is_reported(spark):
    later = DAY + dt.timedelta(days=1)
    loads = [("branch", at, member, key) for at, keys in ((DAY, (1, 2)), (later, (1, 7))) for member, key in zip(("BR1", "BR2"), keys)]
    table = spark.createDataFrame(loads, "dimension string, loaded_at timestamp, business_id string, dim_key bigint")
    assert [(row.business_id, row.previous_key, row.dim_key) for row in changed_keys(table).collect()] == [("BR2", 2, 7)]
