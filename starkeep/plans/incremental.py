"""Incremental extraction by a high-water mark, and the scheduled end-to-end jobs.

An extraction copies the source rows with ``lower < Date_ID <= upper`` into a
bronze batch folder, where ``lower`` is the stored mark and ``upper`` the
source's current greatest ``Date_ID`` (captured before the copy, so rows that
arrive mid-copy wait for the next run). The mark moves to ``upper`` only after
the batch folder has been written. Bronze and the mark cannot commit together,
so the batch folder is named after ``lower``: a run that stopped between the
two steps is simply run again and replaces its own earlier batch.

Rows at or below the mark when they arrive, and rows without a ``Date_ID``,
are never copied; ``quality.late_rows_skipped`` lists them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starkeep.operators.ranges import collect_high_water_mark, high_water_mark, range_filter
from starkeep.operators.star import broadcast_members
from starkeep.plans.dimensions import load_dimension, stored_mark
from starkeep.plans.facts import FACT_NAME, load_fact
from starkeep.plans.silver import silver_cte, silver_frame
from starkeep.plans.warehouse import Warehouse
from starkeep.schema import BUSINESS_KEYS, DIMENSIONS, MARK_COLUMN, SOURCE_COLUMNS, SOURCE_SCHEMA, WATER_MARK_SCHEMA
from starkeep.sources.parquet import BATCH_PARTITION, batch_path, parquet_batch_sink, parquet_overwrite
from starkeep.sources.tables import empty_like, read_sales, read_water_mark

MARK_TABLE = "water_mark"
PROGRESS_TABLE = "load_progress"
PROGRESS_SCHEMA = StructType([StructField("stage", StringType(), False), StructField("through", StringType(), True)])

# Marker for a stage that never completed (distinct from "complete through no mark").
_NEVER = object()


class StoppedBeforeMark(RuntimeError):
    """Raised when a run is told to stop after the bronze write, before the mark update."""


@dataclass(frozen=True)
class Extraction:
    lower: str | None
    upper: str | None
    mark: str | None
    batch: str | None
    rows: int


def read_mark(wh: Warehouse) -> str | None:
    """The stored mark; None when the state table is missing, empty or NULL."""
    rows = wh.read(MARK_TABLE, WATER_MARK_SCHEMA).agg(F.max("last_load").alias("m")).collect()
    return rows[0]["m"]


def write_mark(wh: Warehouse, mark: str | None) -> None:
    """Replace the state table with the single row ``last_load = mark``."""
    wh.publish(wh.spark.createDataFrame([(mark,)], WATER_MARK_SCHEMA).coalesce(1), MARK_TABLE)


def seed_mark(wh: Warehouse, bookmark: DataFrame) -> str | None:
    """Start the warehouse's state from an existing bookmark table (its greatest value)."""
    mark = bookmark.agg(F.max("last_load").alias("m")).collect()[0]["m"]
    write_mark(wh, mark)
    return mark


def incremental_extract(
    wh: Warehouse, source: DataFrame, stop_before_mark: bool = False
) -> Extraction:
    """Copy the rows past the mark into a bronze batch, then advance the mark.

    ``stop_before_mark`` stops the run after the batch is written, as a crash
    there would; running again afterwards gives the same bronze and mark as
    one uninterrupted run.
    """
    lower = read_mark(wh)
    upper = collect_high_water_mark(source, MARK_COLUMN)
    if upper is None or (lower is not None and upper <= lower):
        return Extraction(lower, upper, lower, None, 0)
    batch = range_filter(source, MARK_COLUMN, lower, upper).select(*SOURCE_COLUMNS)
    folder = parquet_batch_sink(batch, wh.bronze_path, lower)
    if stop_before_mark:
        raise StoppedBeforeMark(f"batch {folder} written, mark still {lower!r}")
    write_mark(wh, upper)
    rows = wh.spark.read.parquet(folder).count()
    return Extraction(lower, upper, upper, folder, rows)


def batch_rows(wh: Warehouse, extraction: Extraction) -> DataFrame:
    """The rows of one extracted batch (empty when nothing was copied)."""
    if extraction.batch is None:
        return empty_like(wh.spark, SOURCE_SCHEMA)
    return wh.spark.read.parquet(extraction.batch).select(*SOURCE_COLUMNS)


def rebuild_silver(wh: Warehouse) -> None:
    """Overwrite silver from all bronze batches, partitioned by batch like bronze."""
    rows = silver_frame(wh.bronze(with_batch=True), extra=(BATCH_PARTITION,))
    parquet_overwrite(rows, wh.silver_path, [BATCH_PARTITION])


def add_silver_batch(wh: Warehouse, extraction: Extraction) -> None:
    """Write silver for one new batch only, replacing that batch's partition if present."""
    target = batch_path(wh.silver_path, extraction.lower)
    parquet_overwrite(silver_frame(batch_rows(wh, extraction)), target)


class StoppedAtStep(RuntimeError):
    """Raised when a run is told to stop right after one of its steps."""


def _stop(stop_at: str | None, step: str) -> None:
    if stop_at == step:
        raise StoppedAtStep(f"run stopped after step {step!r}")


def read_progress(wh: Warehouse) -> dict[str, str | None]:
    """How far each downstream layer has processed: stage -> mark it is complete through."""
    return {r["stage"]: r["through"] for r in wh.read(PROGRESS_TABLE, PROGRESS_SCHEMA).collect()}


def write_progress(wh: Warehouse, stage: str, through: str | None) -> None:
    """Record that ``stage`` is complete through the mark ``through``."""
    progress = read_progress(wh)
    progress[stage] = through
    rows = sorted(progress.items())
    wh.publish(wh.spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1), PROGRESS_TABLE)


def run_silver(wh: Warehouse, source: DataFrame, stop_at: str | None = None) -> Extraction:
    """The scheduled job: extract, advance the mark, then rebuild silver.

    When silver is complete through the run's lower bound, only the new
    batch's silver partition is written, so a run's cost follows its batch;
    in any other state (first run, or a previous run stopped before silver)
    silver is rebuilt from all of bronze. Either way silver ends equal to
    bronze plus the derived columns. ``stop_at`` names a step ("bronze",
    "mark", "silver") after which to stop.
    """
    extraction = incremental_extract(wh, source, stop_before_mark=stop_at == "bronze")
    _stop(stop_at, "mark")
    done = read_progress(wh).get("silver", _NEVER)
    if done != extraction.mark:
        if extraction.rows > 0 and done is not _NEVER and done == extraction.lower:
            add_silver_batch(wh, extraction)
        else:
            rebuild_silver(wh)
        write_progress(wh, "silver", extraction.mark)
    _stop(stop_at, "silver")
    return extraction


def run_gold(wh: Warehouse, silver_rows: DataFrame, stop_at: str | None = None) -> None:
    """Load the four dimensions, then merge the fact, from ``silver_rows``."""
    for spec in DIMENSIONS:
        load_dimension(wh, silver_rows, spec)
        _stop(stop_at, spec.name)
    load_fact(wh, silver_rows)
    _stop(stop_at, FACT_NAME)


def run_all(wh: Warehouse, source: DataFrame, stop_at: str | None = None) -> Extraction:
    """Extraction, silver and gold in one run; safe to rerun after a stop at any step.

    Gold reads only the silver rows above the mark that gold is complete
    through: new batches' ``Date_ID`` values lie above every earlier batch's,
    so no earlier dimension choice or fact key can change, and a run's cost
    follows its batch, not the whole history. Dimension and fact loads are
    idempotent, so a rerun after a stop mid-gold repeats them harmlessly.
    """
    extraction = run_silver(wh, source, stop_at)
    progress = read_progress(wh)
    done = progress.get("gold", _NEVER)
    if done != extraction.mark:
        rows = wh.silver()
        if done is not _NEVER and done is not None:
            rows = range_filter(rows, MARK_COLUMN, done, None)
        run_gold(wh, rows, stop_at)
        write_progress(wh, "gold", extraction.mark)
    return extraction


def fact_by_business_keys(wh: Warehouse) -> DataFrame:
    """The stored fact with each surrogate key replaced by the business id it stands for."""
    spark = wh.spark
    out = spark.table(wh.table(FACT_NAME))
    for spec in DIMENSIONS:
        dim = broadcast_members(spark.table(wh.table(spec.name)).select(spec.business_key, spec.surrogate_key))
        out = out.join(dim, spec.surrogate_key, "left")
    return out.select(*BUSINESS_KEYS, "Revenue", "Units_Sold", "Revenue_Per_Unit")


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables. Each works in a new scratch warehouse.


def _warehouse_with_mark(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    wh = Warehouse.scratch(spark, label)
    seed_mark(wh, read_water_mark(spark, data_dir))
    return wh


def incremental_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch copied by one extraction from the stored mark."""
    wh = _warehouse_with_mark(spark, data_dir, "extract")
    return batch_rows(wh, incremental_extract(wh, read_sales(spark, data_dir)))


def advance_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state table after one extraction from the stored mark."""
    wh = _warehouse_with_mark(spark, data_dir, "mark")
    incremental_extract(wh, read_sales(spark, data_dir))
    return spark.table(wh.table(MARK_TABLE))


def parquet_batch_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one extracted batch twice to its folder; the folder holds one copy."""
    sales = read_sales(spark, data_dir)
    lower = stored_mark(spark, data_dir)
    upper = collect_high_water_mark(sales, MARK_COLUMN)
    batch = range_filter(sales, MARK_COLUMN, lower, upper).select(*SOURCE_COLUMNS)
    wh = Warehouse.scratch(spark, "sink")
    parquet_batch_sink(batch, wh.bronze_path, lower)
    folder = parquet_batch_sink(batch, wh.bronze_path, lower)
    return spark.read.parquet(folder).select(*SOURCE_COLUMNS)


def restart_after_mark_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an extraction between the bronze write and the mark update, then rerun it.

    Returns all of bronze afterwards; raises if the mark did not end at the
    source's greatest ``Date_ID`` or the batch was not replaced.
    """
    wh = _warehouse_with_mark(spark, data_dir, "restart")
    sales = read_sales(spark, data_dir)
    lower = read_mark(wh)
    try:
        incremental_extract(wh, sales, stop_before_mark=True)
    except StoppedBeforeMark:
        pass
    if read_mark(wh) != lower:
        raise AssertionError("the mark moved although the run stopped before updating it")
    result = incremental_extract(wh, sales)
    upper = collect_high_water_mark(sales, MARK_COLUMN)
    expected = upper if upper is not None and (lower is None or upper > lower) else lower
    if read_mark(wh) != expected:
        raise AssertionError(f"mark {read_mark(wh)!r} after the rerun, expected {expected!r}")
    if result.batch is not None and result.batch != batch_path(wh.bronze_path, lower):
        raise AssertionError("the rerun wrote a different batch folder")
    return wh.bronze()


def end_to_end_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled job from the stored mark: extract, advance the mark, rebuild silver."""
    wh = _warehouse_with_mark(spark, data_dir, "e2e-silver")
    run_silver(wh, read_sales(spark, data_dir))
    return wh.silver()


def end_to_end_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """An initial load with no mark through bronze, silver, dimensions and fact."""
    wh = Warehouse.scratch(spark, "e2e-gold")
    run_all(wh, read_sales(spark, data_dir))
    return fact_by_business_keys(wh)


def idempotent_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load twice on unchanged input; the second run must change nothing."""
    wh = Warehouse.scratch(spark, "rerun")
    sales = read_sales(spark, data_dir)
    run_all(wh, sales)
    tables = [MARK_TABLE, PROGRESS_TABLE, FACT_NAME, *[d.name for d in DIMENSIONS]]
    # The files behind each table, partitions included: a rewrite changes them.
    before = {t: sorted(spark.table(wh.table(t)).inputFiles()) for t in tables}
    second = run_all(wh, sales)
    after = {t: sorted(spark.table(wh.table(t)).inputFiles()) for t in tables}
    if before != after:
        changed = sorted(t for t in tables if before[t] != after[t])
        raise AssertionError(f"the second run rewrote {changed}")
    counts = [spark.table(wh.table(d.name)).count() for d in DIMENSIONS]
    row = (
        second.rows,
        read_mark(wh),
        wh.silver().count(),
        spark.table(wh.table(FACT_NAME)).count(),
        sum(counts),
    )
    return spark.createDataFrame(
        [row], "rows_extracted bigint, mark string, silver_rows bigint, fact_rows bigint, dim_members bigint"
    )


def high_water_mark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source's greatest Date_ID, the upper bound of the next extraction."""
    return high_water_mark(read_sales(spark, data_dir), MARK_COLUMN)


def read_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored mark as one row; NULL means no lower bound."""
    return read_water_mark(spark, data_dir).agg(F.max("last_load").alias("last_load"))


def range_filter_job(spark: SparkSession, data_dir: str, high: str = "DT02300") -> DataFrame:
    """Source rows with ``mark < Date_ID <= high``."""
    return range_filter(read_sales(spark, data_dir), MARK_COLUMN, stored_mark(spark, data_dir), high)


_BOUNDS_SQL = """mark AS (SELECT max(last_load) AS m FROM water_mark),
top AS (SELECT max(Date_ID) AS u FROM car_sales)"""

_SOURCE_LIST = ", ".join(SOURCE_COLUMNS)

INCREMENTAL_EXTRACT_SQL = f"""WITH {_BOUNDS_SQL}
SELECT {_SOURCE_LIST} FROM car_sales, mark, top
WHERE Date_ID IS NOT NULL AND (mark.m IS NULL OR Date_ID > mark.m) AND Date_ID <= top.u"""

ADVANCE_WATERMARK_SQL = f"WITH {_BOUNDS_SQL} SELECT greatest(mark.m, top.u) AS last_load FROM mark, top"

END_TO_END_SILVER_SQL = f"""WITH {_BOUNDS_SQL},
extracted AS (SELECT c.* FROM car_sales c, mark, top
              WHERE Date_ID IS NOT NULL AND (mark.m IS NULL OR Date_ID > mark.m) AND Date_ID <= top.u),
{silver_cte('extracted')}
SELECT * FROM silver"""

END_TO_END_GOLD_SQL = f"""SELECT {", ".join(BUSINESS_KEYS)}, CAST(SUM(Revenue) AS BIGINT) AS Revenue,
       CAST(SUM(Units_Sold) AS BIGINT) AS Units_Sold,
       CAST(SUM(Revenue) AS DOUBLE) / NULLIF(CAST(SUM(Units_Sold) AS DOUBLE), 0) AS Revenue_Per_Unit
FROM car_sales WHERE Date_ID IS NOT NULL GROUP BY {", ".join(BUSINESS_KEYS)}"""

IDEMPOTENT_RERUN_SQL = f"""WITH dated AS (SELECT * FROM car_sales WHERE Date_ID IS NOT NULL)
SELECT CAST(0 AS BIGINT) AS rows_extracted, (SELECT max(Date_ID) FROM dated) AS mark,
       (SELECT COUNT(*) FROM dated) AS silver_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT {", ".join(BUSINESS_KEYS)} FROM dated)) AS fact_rows,
       (SELECT COUNT(DISTINCT Model_ID) + COUNT(DISTINCT Branch_ID) + COUNT(DISTINCT Dealer_ID)
               + COUNT(DISTINCT Date_ID) FROM dated) AS dim_members"""

HIGH_WATER_MARK_SQL = "SELECT max(Date_ID) AS max_date_id FROM car_sales"

READ_WATERMARK_SQL = "SELECT max(last_load) AS last_load FROM water_mark"

RANGE_FILTER_SQL = """WITH mark AS (SELECT max(last_load) AS m FROM water_mark)
SELECT c.* FROM car_sales c, mark
WHERE c.Date_ID IS NOT NULL AND (mark.m IS NULL OR c.Date_ID > mark.m) AND c.Date_ID <= 'DT02300'"""

RESTART_AFTER_MARK_FAILURE_SQL = INCREMENTAL_EXTRACT_SQL
PARQUET_BATCH_SINK_SQL = INCREMENTAL_EXTRACT_SQL
