"""Region boundary documents (GeoJSON): feature flattening and the region name check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.layouts import PROVINCE_ALIASES, PROVINCES

# Schema of a boundary document once read from GeoJSON text; geometry is kept as JSON text.
BOUNDARY_SCHEMA = (
    "features array<struct<properties: struct<name: string>, geometry: string>>"
)


def canonical_name(name):
    """Map known aliases to the official name; any other name passes through unchanged."""
    aliases = F.create_map(*[F.lit(x) for kv in PROVINCE_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(aliases, name), name)


def read_geojson(spark: SparkSession, path: str, area_code: str | None = None) -> DataFrame:
    """Read GeoJSON documents (one per file) into the boundary table layout.

    The declared schema keeps geometry objects as their JSON text, so no coordinate is parsed and
    polygons and multipolygons can lie side by side.
    """
    raw = spark.read.schema(BOUNDARY_SCHEMA).option("multiLine", True).json(path)
    return raw.select(
        F.input_file_name().alias("source"), F.lit(area_code).cast("string").alias("area_code"),
        "features",
    )


def boundary_features(bounds: DataFrame) -> DataFrame:
    """One row per feature: (source, area_code, position, name, province, geometry).

    position is the 1-based index in the document; name is ``properties.name`` as written (null
    when properties or name is null); province is the alias-mapped name.
    """
    exploded = bounds.select("source", "area_code", F.posexplode("features").alias("pos", "f"))
    name = F.col("f")["properties"]["name"]
    return exploded.select(
        "source", "area_code", (F.col("pos") + 1).cast("int").alias("position"),
        name.alias("name"), canonical_name(name).alias("province"), F.col("f")["geometry"].alias("geometry"),
    )


def boundary_name_check(bounds: DataFrame) -> DataFrame:
    """Region names of each document against the nine official names, compared as multisets.

    Each feature counts +1 for its name and each official name -1 per document; names with a
    non-zero balance are reported as 'extra' (positive) or 'missing' (negative).  One grouped
    sum, no join.  The check only reports.
    """
    found = boundary_features(bounds).select("source", "area_code", "name", F.lit(1).alias("d"))
    official = bounds.select(
        "source", "area_code", F.explode(F.array(*[F.lit(p) for p in PROVINCES])).alias("name"),
        F.lit(-1).alias("d"),
    )
    balance = found.unionByName(official).groupBy("source", "area_code", "name").agg(F.sum("d").alias("d"))
    return balance.filter(F.col("d") != 0).select(
        "source", "area_code",
        F.when(F.col("d") > 0, F.lit("extra")).otherwise(F.lit("missing")).alias("side"),
        "name", F.abs(F.col("d")).cast("bigint").alias("occurrences"),
    )
