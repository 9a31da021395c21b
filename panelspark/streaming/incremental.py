"""Incremental jobs over the landing listing: cell ingest, the release upsert and fact refresh.

``workbook_files`` lists landed files; a file's content is its rows in ``sheet_cells``.  Files
are taken in ``ingested_at`` order in arrival batches: the span of pending arrival times is cut
into at most ``batches`` equal time windows, so the number of Spark jobs per run is bounded and
files that arrived together are processed together.  A file is identified by its delivery
(source, ingested_at, modified_at, length): a re-delivered file is processed again and its
earlier rows are replaced.

Every job can be stopped anywhere (``stop_after`` stops after that many batches) and restarted;
the result does not depend on batch sizes, stop points or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import facts as FA
from panelspark.operators import forecast as FC
from panelspark.operators import layouts as L
from panelspark.operators.releases import panel_versions, upsert_reduce
from panelspark.plans.build import cells_of_interest
from panelspark.sources import tables as T
from panelspark.sources.sinks import FACT_SCHEMAS
from panelspark.streaming.store import KeyedStore

DELIVERY = ["source", "ingested_at", "modified_at", "length"]


def pending_deliveries(files: DataFrame, done: KeyedStore) -> DataFrame:
    """Listed deliveries not yet committed in ``done``'s ledger."""
    listing = files.select(*DELIVERY, "area_code", "kind", "period_end")
    latest = done.latest()
    if latest is None:
        return listing
    return listing.join(latest.select(*DELIVERY), DELIVERY, "left_anti")


def arrival_batches(pending: DataFrame, batches: int) -> tuple[DataFrame, list[int]]:
    """Tag pending files with an arrival batch; returns the tagged files and the batch ids in
    arrival order.  Only two bounds and at most ``batches`` ids reach the driver."""
    ts = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    lo, hi = pending.agg(F.min(ts), F.max(ts)).first()
    if lo is None:
        return pending.withColumn("_arrival", F.lit(0)), []
    width = (hi - lo + 1) / max(1, batches)
    tagged = pending.withColumn("_arrival", F.floor((ts - F.lit(lo)) / F.lit(width)).cast("bigint"))
    ids = sorted(r[0] for r in tagged.select("_arrival").distinct().collect())
    return tagged, ids


FEW_FILES = 500  # so many workbook paths fit into the filter of a scan


def _cells_of(spark: SparkSession, tables_dir: str, batch_files: DataFrame) -> DataFrame:
    """The cells of a batch's files.  The paths of a small batch go into the scan, which then skips the
    row groups of all other files."""
    cells, sources = T.sheet_cells(spark, tables_dir), batch_files.select("source")
    few = [r["source"] for r in sources.limit(FEW_FILES + 1).collect()]
    if len(few) <= FEW_FILES:
        return cells.filter(F.col("source").isin(few))
    return cells.join(sources, "source", "left_semi")


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def incremental_cell_ingest(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, batches: int = 2,
    stop_after: int | None = None,
) -> DataFrame:
    """Ingest landed workbooks into a cell store, each delivery once; returns the store."""
    root = store_dir or T.work_dir(spark, tables_dir, "cell_store")
    store = KeyedStore(spark, root, ["source"], T.CELL_SCHEMA)
    tagged, ids = arrival_batches(pending_deliveries(T.workbook_files(spark, tables_dir), store), batches)
    for n, arrival in enumerate(ids):
        if stop_after is not None and n >= stop_after:
            break
        batch_files = tagged.filter(F.col("_arrival") == arrival)
        rows = (
            _cells_of(spark, tables_dir, batch_files)
            .groupBy("source", "sheet", "row", "col")
            .agg(F.max("text").alias("text"), F.max("number").alias("number"))
        )
        store.write_batch(store.next_batch(), rows, batch_files.select(*DELIVERY))
    current = store.current()
    return current.select(*T.CELL_COLUMNS) if current is not None else _empty(spark, T.CELL_SCHEMA)


MERGED_SCHEMA = (
    "area_code string, province string, date date, source string, period_end date, modified_at timestamp_ntz, "
    + ", ".join(f"{m} double" for m in FA.LABOUR_METRICS)
)


def release_revision_upsert(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, batches: int = 2,
    stop_after: int | None = None,
) -> DataFrame:
    """Upsert survey releases, in arrival order, into one merged panel per area.

    The rows of every release are kept under its source.  Each batch replaces those of its
    releases, then merges the areas they touch anew, so a re-delivered release loses its old values
    and withdrawn quarters.  The winner of a key is the release with the latest period_end, then
    modified_at, then source, so a late older file never overwrites.
    """
    root = store_dir or T.work_dir(spark, tables_dir, "merged_panel")
    releases = KeyedStore(spark, f"{root}/releases", ["source"], MERGED_SCHEMA)
    panel = KeyedStore(spark, f"{root}/panel", ["area_code"], MERGED_SCHEMA)
    applied = KeyedStore(spark, f"{root}/deliveries", ["source"])
    files = T.workbook_files(spark, tables_dir).filter(F.col("kind") == L.SURVEY_KIND)
    tagged, ids = arrival_batches(pending_deliveries(files, applied), batches)
    for n, arrival in enumerate(ids):
        if stop_after is not None and n >= stop_after:
            break
        batch_files = tagged.filter(F.col("_arrival") == arrival)
        meta = batch_files.select("source", "area_code", "period_end", "modified_at")
        incoming = FA.labour_status(_cells_of(spark, tables_dir, batch_files)).join(meta, "source")
        areas = meta.select("area_code").distinct()
        rows = incoming.select(*[c.split(" ")[0] for c in MERGED_SCHEMA.split(", ")])
        releases.write_batch(releases.next_batch(), rows, meta.select("source"))
        existing = panel.current()
        if existing is not None:  # a re-delivered release may have moved to another area
            areas = areas.union(existing.join(meta, "source", "left_semi").select("area_code")).distinct()
        merged = upsert_reduce(releases.current().join(areas, "area_code", "left_semi"))
        batch = panel.next_batch()
        panel.write_batch(batch, merged, areas)
        applied.write_batch(batch, _empty(spark, "source string"), batch_files.select(*DELIVERY))
    current = panel.current()
    cols = ["area_code", "province", "date", "source", *FA.LABOUR_METRICS]
    if current is None:
        return _empty(spark, MERGED_SCHEMA).select(*cols)
    return current.select(*cols)


HISTORY_COLUMNS = ["area_code", "province", "date", "version", "valid_from", "valid_to", "source", *FA.LABOUR_METRICS]
ARRIVED_SCHEMA = MERGED_SCHEMA + ", ingested_at timestamp_ntz"


def labour_panel_history(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, batches: int = 2,
    stop_after: int | None = None,
) -> DataFrame:
    """Every version of each area's merged panel, extended as survey releases land.

    The rows of every delivery are kept under its source and arrival time.  Each batch adds those of its
    files and works out the versions of the areas they touch anew, so versions don't depend on how the
    files are dealt to batches.  A file delivered again adds versions from its new arrival on; a quarter
    that it no longer has keeps the values delivered last.
    """
    root = store_dir or T.work_dir(spark, tables_dir, "panel_history")
    arrived = KeyedStore(spark, f"{root}/deliveries", ["source", "ingested_at"], ARRIVED_SCHEMA)
    versions = KeyedStore(spark, f"{root}/versions", ["area_code"])
    applied = KeyedStore(spark, f"{root}/applied", ["source"])
    files = T.workbook_files(spark, tables_dir).filter(F.col("kind") == L.SURVEY_KIND)
    tagged, ids = arrival_batches(pending_deliveries(files, applied), batches)
    for n, arrival in enumerate(ids):
        if stop_after is not None and n >= stop_after:
            break
        batch_files = tagged.filter(F.col("_arrival") == arrival)
        meta = batch_files.select("source", "area_code", "period_end", "modified_at", "ingested_at")
        rows = FA.labour_status(_cells_of(spark, tables_dir, batch_files)).join(meta, "source")
        arrived.write_batch(
            arrived.next_batch(), rows.select(*[c.split(" ")[0] for c in ARRIVED_SCHEMA.split(", ")]),
            meta.select("source", "ingested_at"))
        areas = meta.select("area_code").distinct()
        known = arrived.current().join(areas, "area_code", "left_semi")
        batch = versions.next_batch()
        versions.write_batch(batch, panel_versions(known), areas)
        applied.write_batch(batch, _empty(spark, "source string"), batch_files.select(*DELIVERY))
    current = versions.current()
    if current is None:
        return panel_versions(_empty(spark, ARRIVED_SCHEMA)).select(*HISTORY_COLUMNS)
    return current.select(*HISTORY_COLUMNS)


PER_SOURCE_FACTS = [
    "fact_labour_status", "fact_industry_employment", "fact_youth_national", "fact_gender_unemployment",
    "fact_neet_by_province", "fact_national_sector_totals", "fact_provincial_gdp", "fact_projections",
    "fact_trend_summary",
]
ANNUAL_FACT = "fact_unemployment_gdp_annual"
ANNUAL_SCHEMA = (
    "source string, province string, year int, unemployment_rate double, absorption_rate double, employed double, "
    "labour_force double, working_age_population double"
)


class FactStore:
    """The ten fact tables as kept by :func:`fact_tables_refresh` under one folder.

    Nine tables and the annual means share one ledger, so the facts of a batch appear together.  The annual
    fact is a table of its own whose versions replace one another.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.done = KeyedStore(spark, f"{root}/_deliveries", ["source"])
        self.by_source = {
            n: KeyedStore(spark, f"{root}/{n}", ["source"], FACT_SCHEMAS[n], committed_by=self.done) for n in PER_SOURCE_FACTS
        }
        self.means = KeyedStore(spark, f"{root}/_annual_means", ["source"], ANNUAL_SCHEMA, committed_by=self.done)
        self.annual = KeyedStore(spark, f"{root}/{ANNUAL_FACT}", [], FACT_SCHEMAS[ANNUAL_FACT])

    def table(self, name: str) -> KeyedStore:
        return self.annual if name == ANNUAL_FACT else self.by_source[name]

    def fact(self, name: str) -> DataFrame:
        """A fact table as readers see it now."""
        rows = self.table(name).current()
        return _empty(self.spark, FACT_SCHEMAS[name]) if rows is None else rows

    def write(self, batch: int, cells: DataFrame, deliveries: DataFrame) -> None:
        """Build the facts of one batch of files from their cells, then commit them together."""
        write = lambda name, df: self.by_source[name].write_batch(batch, df, None)
        write("fact_labour_status", FA.labour_status_fact(cells))
        labour = self.spark.read.parquet(f"{self.by_source['fact_labour_status'].data_path}/batch={batch}")
        write("fact_industry_employment", FA.industry_employment(cells))
        write("fact_youth_national", FA.youth_national(cells))
        write("fact_gender_unemployment", FA.gender_unemployment(cells))
        write("fact_neet_by_province", FA.neet_by_province(cells))
        write("fact_national_sector_totals", FA.national_sector_totals(cells))
        write("fact_provincial_gdp", FA.provincial_gdp(cells))
        fit = FC.unemployment_fit(labour)
        write("fact_projections", FC.project(fit, ["source", "province"]))
        write("fact_trend_summary", FC.summarise(fit, ["source", "province"]))
        self.means.write_batch(batch, FA.annual_labour_means(labour).drop("quarters_present"), None)
        self.done.write_batch(batch, _empty(self.spark, "source string"), deliveries)

    def pair_with_output(self, files: DataFrame) -> None:
        """Write a new version of the annual fact from the stored means and regional output."""
        means = self.means.current()
        means = _empty(self.spark, ANNUAL_SCHEMA) if means is None else means
        annual = FA.labour_gdp_annual(means, self.fact("fact_provincial_gdp"), files)
        self.annual.write_batch(self.annual.next_batch(), annual, self.spark.range(1))

    def refresh(self, tables_dir: str, batches: int, stop_after: int | None = None) -> None:
        files = T.workbook_files(self.spark, tables_dir)
        tagged, ids = arrival_batches(pending_deliveries(files, self.done), batches)
        for arrival in ids if stop_after is None else ids[:stop_after]:
            batch_files = tagged.filter(F.col("_arrival") == arrival)
            batch = self.done.next_batch()
            staged = f"{self.root}/_staged/batch={batch}"
            cells_of_interest(_cells_of(self.spark, tables_dir, batch_files)).write.mode("overwrite").parquet(staged)
            self.write(batch, self.spark.read.parquet(staged), batch_files.select(*DELIVERY))
            T.delete_path(self.spark, staged)
        self.pair_with_output(files)

    def compact(self) -> None:
        """Leave one batch with the current rows of every table; see :meth:`KeyedStore.compact`."""
        self.done.compact([*self.by_source.values(), self.means])
        last = self.annual.next_batch() - 1
        for old in sorted(self.annual.written - {last}):
            T.delete_path(self.spark, f"{self.annual.data_path}/batch={old}")
            self.annual.written.remove(old)


def fact_tables_refresh(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batches: int = 1,
    stop_after: int | None = None,
) -> DataFrame:
    """Keep the ten fact tables current as workbooks land; returns (table_name, row_count).

    By default a run takes everything that landed since the last run as one arrival batch;
    ``batches`` splits it into more.

    Nine facts depend only on their own workbook, so each batch builds them for its files and
    replaces those sources' rows.  A batch first writes the cells the facts read (header and
    layout rows) to the shared folder once, and builds every fact from that copy.  All facts of a
    batch become visible together when the batch's delivery ledger entry is written.  The annual labour-and-output fact pairs a survey with its
    area's output workbook, which may arrive later or be replaced, so it is rebuilt at the end
    from the stored annual means, stored output facts and the listing (all small), as a new version.
    """
    store = FactStore(spark, out_dir or T.work_dir(spark, tables_dir, "refresh"))
    store.refresh(tables_dir, batches, stop_after)
    return spark.createDataFrame([(name, store.fact(name).count()) for name in FACT_SCHEMAS], "table_name string, row_count bigint")


def refreshed_fact(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A fact table as currently held by :func:`fact_tables_refresh` under ``root``."""
    return FactStore(spark, root).fact(name)


def fact_store_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batches: int = 2) -> DataFrame:
    """Take up landed files, then leave only the current rows of every fact table in its store.

    Returns ``row_count``, the rows that readers see, and ``stored_rows``, all rows in the data files that
    still belong to the table.  Readers see the same rows before, during and after.
    """
    store = FactStore(spark, out_dir or T.run_dir(spark, tables_dir, "compaction"))
    store.refresh(tables_dir, batches)
    store.compact()
    counts = []
    for name in FACT_SCHEMAS:
        stored = store.table(name).stored()
        counts.append((name, store.fact(name).count(), 0 if stored is None else stored.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint, stored_rows bigint")
