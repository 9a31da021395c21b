"""Incremental and streaming jobs: stops, restarts, re-deliveries and arrival order."""

import os
import tempfile

from pyspark.sql import functions as F

from panelspark.operators import facts as FA
from panelspark.plans import areas
from panelspark.plans.build import fact_tables_build
from panelspark.sources import tables as T
from panelspark.streaming import incremental as I


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _copy_tables(spark, src, dst, files_transform=None):
    for name in ["sheet_cells", "region_bounds", "workbook_files"]:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "workbook_files" and files_transform is not None:
            df = files_transform(df)
        df.write.parquet(f"{dst}/{name}.parquet")
    return dst


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cell_ingest_survives_stops_and_partial_batches(spark, data_root):
    tables = f"{data_root}/odd"
    store = f"{_scratch()}/store"
    I.incremental_cell_ingest(spark, tables, store, batches=3, stop_after=1)
    # A batch that wrote its rows but stopped before committing must stay invisible.
    T.sheet_cells(spark, tables).limit(10).write.parquet(f"{store}/data/batch=1")
    partial = I.incremental_cell_ingest(spark, tables, store, batches=3, stop_after=0)
    assert partial.select("source").distinct().count() < T.workbook_files(spark, tables).count()
    done = I.incremental_cell_ingest(spark, tables, store, batches=3)
    expected = T.sheet_cells(spark, tables).distinct()
    assert _same(done, expected)
    again = I.incremental_cell_ingest(spark, tables, store, batches=5)
    assert _same(again, expected)


def test_cell_ingest_replaces_redelivered_file(spark, data_root):
    src = f"{data_root}/odd"
    store = f"{_scratch()}/store"
    I.incremental_cell_ingest(spark, src, store, batches=2)
    first = T.workbook_files(spark, src).orderBy("source").first().source
    later = _copy_tables(
        spark, src, _scratch(),
        lambda df: df.withColumn(
            "ingested_at",
            F.when(F.col("source") == first, F.col("ingested_at") + F.expr("INTERVAL 400 DAYS")).otherwise(F.col("ingested_at")),
        ),
    )
    done = I.incremental_cell_ingest(spark, later, store, batches=2)
    assert _same(done, T.sheet_cells(spark, src).distinct())


def test_upsert_is_order_and_batch_free(spark, data_root):
    src = f"{data_root}/sf0.01"
    reversed_arrivals = _copy_tables(
        spark, src, _scratch(),
        lambda df: df.withColumn("ingested_at", F.expr("timestamp_ntz'2030-01-01 00:00:00'") - (F.col("ingested_at") - F.expr("timestamp_ntz'2000-01-01 00:00:00'"))),
    )
    expected = areas.merged_panel(spark, src)
    store = f"{_scratch()}/merged"
    I.release_revision_upsert(spark, reversed_arrivals, store, batches=3, stop_after=1)
    got = I.release_revision_upsert(spark, reversed_arrivals, store, batches=7)
    assert _same(got, expected)
    one_batch = I.release_revision_upsert(spark, src, f"{_scratch()}/merged", batches=1)
    assert _same(one_batch, expected)


def test_upsert_drops_what_a_redelivery_withdrew(spark, data_root):
    src, store = f"{data_root}/sf0.001", f"{_scratch()}/merged"
    I.release_revision_upsert(spark, src, store, batches=1)
    earlier = areas.merged_panel(spark, src)
    source, _ = earlier.groupBy("source").agg(F.countDistinct("date").alias("n")).orderBy(F.desc("n"), "source").first()
    again = _copy_tables(spark, src, _scratch(), lambda df: df.withColumn(
        "ingested_at", F.when(F.col("source") == source, F.expr("timestamp_ntz'2040-01-01 00:00:00'")).otherwise(F.col("ingested_at"))))
    cells = spark.read.parquet(f"{src}/sheet_cells.parquet")
    mine = F.col("source") == source
    # made-up correction: the second quarter column is withdrawn, and every other number grows by a tenth
    cells = cells.where(~mine | (F.col("col") != 3)).withColumn("number", F.when(mine, F.col("number") * 1.1).otherwise(F.col("number")))
    cells.write.mode("overwrite").parquet(f"{again}/sheet_cells.parquet")
    expected = areas.merged_panel(spark, again)
    assert not _same(expected, earlier)
    assert _same(I.release_revision_upsert(spark, again, store, batches=1), expected)


def test_refresh_equals_build_after_stops(spark, data_root):
    tables = f"{data_root}/odd"
    out = f"{_scratch()}/facts"
    I.fact_tables_refresh(spark, tables, out, batches=3, stop_after=1)
    counts = {r.table_name: r.row_count for r in I.fact_tables_refresh(spark, tables, out, batches=3).collect()}
    built = {r.table_name: r.row_count for r in fact_tables_build(spark, tables, f"{_scratch()}/built").collect()}
    assert counts == built
    labour = I.refreshed_fact(spark, out, "fact_labour_status")
    assert _same(labour, FA.labour_status_fact(T.sheet_cells(spark, tables)))
