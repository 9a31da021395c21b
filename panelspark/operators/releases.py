"""Survey releases of a publishing area: ordering, merged latest-revised panels, revisions,
late arrivals and forecast backtests.

An area publishes several survey releases; a later release covers more quarters and revises
earlier values.  Releases are ordered by period_end, then modified_at, then source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators import layouts as L
from panelspark.operators.facts import LABOUR_METRICS

RELEASE_ORDER = ["period_end", "modified_at", "source"]


def survey_releases(files: DataFrame) -> DataFrame:
    """Survey files with their position in the area's release order (1 = oldest) and the
    source of the release just before them."""
    w = Window.partitionBy("area_code").orderBy(*RELEASE_ORDER)
    return (
        files.filter(F.col("kind") == L.SURVEY_KIND)
        .select("source", "area_code", "period_end", "modified_at", "ingested_at")
        .withColumn("release_no", F.row_number().over(w))
        .withColumn("previous_source", F.lag("source").over(w))
    )


def consecutive_releases(files: DataFrame) -> DataFrame:
    """(area_code, older_source, newer_source) for each release and the one just before it."""
    return survey_releases(files).filter(F.col("previous_source").isNotNull()).select(
        "area_code", F.col("previous_source").alias("older_source"), F.col("source").alias("newer_source")
    )


def merge_latest_revision(labour: DataFrame, files: DataFrame) -> DataFrame:
    """One row per area, province and quarter: the whole row of the latest release having it.

    The winner is the maximum of (period_end, modified_at, source), a total order, so the merge
    is associative and gives the same table whatever order releases are applied in.  Each
    group reduces with ``max_by``, which aggregates partially before the shuffle.
    """
    meta = files.select("source", "area_code", "period_end", "modified_at")
    rows = labour.select("source", "province", "date", *LABOUR_METRICS).join(meta, "source")
    return upsert_reduce(rows)


def upsert_reduce(rows: DataFrame) -> DataFrame:
    """Reduce candidate rows (area_code, province, date, source, period_end, modified_at,
    metrics) to the winning release per key; keeps the ordering columns."""
    payload = F.struct("source", "period_end", "modified_at", *LABOUR_METRICS)
    order = F.struct("period_end", "modified_at", "source")
    best = rows.groupBy("area_code", "province", "date").agg(F.max_by(payload, order).alias("w"))
    return best.select(
        "area_code", "province", "date", "w.source", "w.period_end", "w.modified_at",
        *[F.col("w")[m].alias(m) for m in LABOUR_METRICS],
    )


def panel_versions(rows: DataFrame) -> DataFrame:
    """Every version of the merged panel: one row per unbroken span in which a key's metrics stay the same.

    ``rows`` are those of :func:`upsert_reduce` with ``ingested_at``, the moment their release arrived.  The
    current row at a moment is the greatest in release order among those arrived by then.  All windows
    are keyed by area, province and quarter, where each release has one row.
    """
    key = Window.partitionBy("area_code", "province", "date")
    arrival = key.orderBy("ingested_at", "source")
    release = F.struct("period_end", "modified_at", "source", "ingested_at", F.struct(*LABOUR_METRICS).alias("metrics"))
    current = rows.withColumn("now", F.max(release).over(key.orderBy("ingested_at")))
    changed = (F.row_number().over(arrival) == 1) | ~F.col("now.metrics").eqNullSafe(F.lag("now.metrics").over(arrival))
    spans = current.withColumn("changed", changed).filter("changed")
    return spans.select(
        "area_code", "province", "date", F.row_number().over(key.orderBy("ingested_at")).alias("version"),
        F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(key.orderBy("ingested_at")).alias("valid_to"),
        "now.source", "now.metrics.*",
    )


def revision_diff(labour: DataFrame, files: DataFrame) -> DataFrame:
    """Rates of each release against the release just before it, where both have one."""
    rates = labour.filter(F.col("unemployment_rate").isNotNull()).select("source", "province", "date", "unemployment_rate")
    newer = rates.select(
        F.col("source").alias("newer_source"), "province", "date", F.col("unemployment_rate").alias("newer_rate")
    )
    older = rates.select(
        F.col("source").alias("older_source"), "province", "date", F.col("unemployment_rate").alias("older_rate")
    )
    return (
        consecutive_releases(files)
        .join(newer, "newer_source")
        .join(older, ["older_source", "province", "date"])
        .select(
            "area_code", "province", "date", "older_source", "newer_source", "older_rate", "newer_rate",
            (F.col("newer_rate") - F.col("older_rate")).alias("revision"),
        )
    )


def trend_stability(summary: DataFrame, files: DataFrame) -> DataFrame:
    """Slope and direction of each province's trend in a release against the release before."""
    cols = ["province", "slope_per_quarter_pp", "trend_direction"]
    newer = summary.select(F.col("source").alias("newer_source"), *cols).withColumnsRenamed(
        {"slope_per_quarter_pp": "newer_slope", "trend_direction": "newer_direction"}
    )
    older = summary.select(F.col("source").alias("older_source"), *cols).withColumnsRenamed(
        {"slope_per_quarter_pp": "older_slope", "trend_direction": "older_direction"}
    )
    return (
        consecutive_releases(files)
        .join(newer, "newer_source")
        .join(older, ["older_source", "province"])
        .select(
            "area_code", "older_source", "newer_source", "province", "older_slope", "newer_slope",
            (F.col("newer_slope") - F.col("older_slope")).alias("slope_change"),
            "older_direction", "newer_direction",
            (F.col("older_direction") != F.col("newer_direction")).alias("direction_changed"),
        )
    )


def backtest(projections: DataFrame, labour: DataFrame, files: DataFrame, scenario: str = "Baseline") -> DataFrame:
    """Score forecasts of each release against what later releases of its area observed.

    For each area, province and quarter the last release with a non-null rate is found by one
    grouped ``max_by``; a forecast is scored when that release comes after the forecasting one.
    No release is paired with every later release.
    """
    rel = survey_releases(files).select("source", "area_code", "release_no")
    observed = (
        labour.filter(F.col("unemployment_rate").isNotNull())
        .select("source", "province", "date", "unemployment_rate")
        .join(rel, "source")
        .groupBy("area_code", "province", "date")
        .agg(F.max_by(F.struct("release_no", "source", "unemployment_rate"), "release_no").alias("o"))
    )
    fc = projections.filter(F.col("scenario") == scenario).join(rel, "source")
    scored = fc.join(observed, ["area_code", "province", "date"]).filter(F.col("o.release_no") > F.col("release_no"))
    err = F.col("o.unemployment_rate") - F.col("projected_rate")
    return scored.select(
        "area_code", "source", "province", "date", "step", "projected_rate", "projected_rate_lower",
        "projected_rate_upper", F.col("o.source").alias("observed_source"),
        F.col("o.unemployment_rate").alias("observed_rate"), err.alias("error"), F.abs(err).alias("abs_error"),
        F.col("o.unemployment_rate").between(F.col("projected_rate_lower"), F.col("projected_rate_upper")).alias("inside_band"),
    )


def accuracy_by_step(scored: DataFrame) -> DataFrame:
    return scored.groupBy("step").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.avg("error").alias("mean_error"),
        F.avg(F.col("inside_band").cast("double")).alias("band_coverage"),
    )


def release_catalog(files: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per area: survey releases, current release, covered period, output workbook, documents."""
    survey = F.col("kind") == L.SURVEY_KIND
    output = F.col("kind") == L.OUTPUT_KIND
    per_area = files.groupBy("area_code").agg(
        F.count(F.when(survey, 1)).alias("survey_releases"),
        F.max_by("source", F.when(survey, F.struct(*RELEASE_ORDER))).alias("current_source"),
        F.min(F.when(survey, F.col("period_end"))).alias("first_period_end"),
        F.max(F.when(survey, F.col("period_end"))).alias("last_period_end"),
        F.max_by(F.struct("source", "period_end"), F.when(output, F.struct("modified_at", "source"))).alias("o"),
    )
    docs = bounds.groupBy("area_code").agg(F.count(F.lit(1)).alias("boundary_documents"))
    return per_area.join(docs, "area_code", "left").select(
        "area_code", "survey_releases", "current_source", "first_period_end", "last_period_end",
        F.col("o.source").alias("output_source"), F.year(F.col("o.period_end")).alias("output_last_year"),
        F.coalesce(F.col("boundary_documents"), F.lit(0)).cast("bigint").alias("boundary_documents"),
    )


def late_arrivals(files: DataFrame) -> DataFrame:
    """Survey files that landed after a newer release of the same area.

    For a file F, overtaken_by counts files G of its area with a later period_end and an earlier
    ingested_at: a two-dimensional dominance count.  Instead of pairing files, the period rank
    is split into binary blocks (as in a Fenwick tree): every file is placed in one block per
    level, and the ranks above F are covered by at most one block per level.  Within a block a
    running count ordered by ingested_at answers the query, so the work is O(n log n) rows of
    windows, whatever the number of releases of an area.
    """
    s = files.filter(F.col("kind") == L.SURVEY_KIND).select("source", "area_code", "period_end", "modified_at", "ingested_at")
    area = Window.partitionBy("area_code")
    ranked = s.withColumn(
        "_r", F.dense_rank().over(area.orderBy(F.col("period_end").desc())) - 1
    ).withColumn("_levels", F.floor(F.log2(F.greatest(F.max("_r").over(area), F.lit(1)))).cast("int"))
    levels = F.sequence(F.lit(0), F.col("_levels"))
    points = ranked.select(
        "area_code", "ingested_at", F.lit(None).cast("string").alias("q_source"), F.lit(1).alias("is_point"),
        F.explode(levels).alias("_l"), "_r",
    ).withColumn("_block", F.expr("shiftright(_r, _l)"))
    queries = (
        ranked.select(
            "area_code", "ingested_at", F.col("source").alias("q_source"), F.lit(0).alias("is_point"),
            F.explode(levels).alias("_l"), "_r",
        )
        .filter(F.expr("shiftright(_r, _l) & 1") == 1)
        .withColumn("_block", F.expr("shiftright(_r, _l) - 1"))
    )
    block = Window.partitionBy("area_code", "_l", "_block").orderBy("ingested_at", "is_point").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = (
        points.unionByName(queries)
        .withColumn("_before", F.sum("is_point").over(block))
        .filter(F.col("is_point") == 0)
        .groupBy(F.col("q_source").alias("source"))
        .agg(F.sum("_before").cast("bigint").alias("overtaken_by"))
        .filter(F.col("overtaken_by") > 0)
    )
    lag_days = F.floor(
        F.expr("timestampdiff(MICROSECOND, modified_at, ingested_at)") / F.lit(86400000000.0)
    ).cast("int")
    return counted.join(s, "source").select(
        "source", "area_code", "period_end", "ingested_at", "overtaken_by", lag_days.alias("lag_days")
    )


def revision_summary(labour: DataFrame, files: DataFrame) -> DataFrame:
    """Per pair of consecutive releases: quarters compared and the mean, mean absolute and
    largest absolute revision of province unemployment rates."""
    d = revision_diff(labour, files)
    r = F.col("revision")
    return d.groupBy("area_code", "older_source", "newer_source").agg(
        F.count(F.lit(1)).alias("compared"),
        F.avg(r).alias("mean_revision"),
        F.avg(F.abs(r)).alias("mean_abs_revision"),
        F.max(F.abs(r)).alias("max_abs_revision"),
    )
