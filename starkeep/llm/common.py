"""Helpers shared by the text operators."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import starkeep
from starkeep.session import work_dir
from starkeep.sources.tables import read_table

_shipped: set[str] = set()

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other letter as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def fold_of(key: Column, folds: int) -> Column:
    """A stable fold number of a row: CRC-32 of the key's text, modulo ``folds``."""
    return F.crc32(F.encode(key.cast("string"), "UTF-8")) % folds


def ship_library(spark: SparkSession) -> None:
    """Send this library's code to the executors, once per application.

    Functions that run in Python workers import it there, and executors need
    not have it installed.
    """
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        root = Path(starkeep.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{root.name}", "zip", root.parent, root.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(application)


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` for operators that run Python in the executors."""
    ship_library(spark)
    return read_table(spark, data_dir, name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then read files that survive the loss of executors instead of
    computing ``df`` again. The files stay until the checkpoint folder is
    cleaned, because returned DataFrames still read them.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(labels: DataFrame, column: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` rows of each class 0 and 1 of ``column``: doc_id, the class, and ``turn``.

    A hash of the id, ``turn``, decides who is in the sample, so it does not
    change from run to run. Rows without a class are left out.
    """
    parts = [
        labels.where(F.col(column) == value)
        .select("doc_id", F.col(column).cast("int").alias(column), F.xxhash64("doc_id").alias("turn"))
        .orderBy("turn", "doc_id")
        .limit(per_class)
        for value in (0, 1)
    ]
    return parts[0].union(parts[1])


def temporary_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (in any case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
