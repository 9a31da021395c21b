"""Readers for the input tables and the shared working folder.

Input tables are Parquet datasets named ``<tables_dir>/<name>.parquet``:

* ``sheet_cells``     one row per non-empty workbook cell (source, sheet, row, col, text, number)
* ``workbook_files``  one row per landed workbook file (source, area_code, kind, period_end, ...)
* ``region_bounds``   one row per boundary document (source, area_code, features)
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = "source string, sheet string, row int, col int, text string, number double"

CELL_COLUMNS = ["source", "sheet", "row", "col", "text", "number"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def sheet_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_cells")


def workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workbook_files")


def region_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_bounds")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``, or from the directory set with
    ``SparkContext.setCheckpointDir``.  There is no local fallback: on a cluster every executor
    must see the folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call setCheckpointDir) to a folder "
            "every executor can reach."
        )
    return configured.rstrip("/")


def work_dir(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    """A folder under the shared folder for one job on one set of input tables."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/panelspark/{purpose}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any file system that Spark reads."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller wrote itself."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def run_dir(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    """A new folder under :func:`work_dir`, so that a later run leaves this run's output readable."""
    return f"{work_dir(spark, tables_dir, purpose)}/{uuid.uuid4().hex}"
