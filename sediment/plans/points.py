"""Point-metadata jobs: bronze/silver geometry layers, catalogue checks and spatial relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.operators import points as P
from sediment.operators.cleaning import with_lineage
from sediment.plans.forecasts import catalogue, load_point_layers
from sediment.sinks.tables import overwrite_table, read_table, replace_table
from sediment.workspace import Workspace

BRONZE_COLUMNS = ("point_id", "point_type_id", "station_abbr", "postal_code", "point_name",
                  "point_height_masl", "point_coordinates_lv95_east",
                  "point_coordinates_lv95_north", "point_coordinates_wgs84_lat",
                  "point_coordinates_wgs84_lon", "_ingested_at", "_source_file")


def point_metadata_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the catalogue as ``;``-separated Latin-1 CSV and load it into bronze (and silver)."""
    ws = Workspace.create(spark, "forecast")
    load_point_layers(ws, catalogue(spark, data_dir))
    return read_table(spark, ws.table("bronze_points")).select(*BRONZE_COLUMNS)


def point_metadata_silver_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze points -> silver points with an EPSG:2056 WKB geometry per row."""
    ws = Workspace.create(spark, "forecast")
    bronze = with_lineage(catalogue(spark, data_dir), source_file=F.lit("point_catalog"))
    overwrite_table(P.silver_points(bronze), ws.table("silver_points"))
    return read_table(spark, ws.table("silver_points"))


def geometry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored WKB geometry of the silver point table back into x, y and SRID."""
    ws = Workspace.create(spark, "forecast")
    replace_table(P.silver_points(catalogue(spark, data_dir)), ws.table("silver_points"))
    return P.decode_geometry(read_table(spark, ws.table("silver_points")))


def point_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue keys on two or more rows, telling exact repeats from conflicting rows."""
    return P.duplicate_keys(catalogue(spark, data_dir))


def point_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct points and height range per point type and 10 km LV95 grid cell."""
    return P.grid_density(catalogue(spark, data_dir))


def point_nearest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's nearest other point in the LV95 plane and its distance (exact, grid search)."""
    return P.nearest_neighbour(P.plane_points(catalogue(spark, data_dir)))


def point_neighbours_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each point, the number of other points within 5 km."""
    return P.neighbours_within(P.plane_points(catalogue(spark, data_dir)), 5_000.0)


def point_proximity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of points linked when at most 2 km apart, labelled by their smallest key, with
    their sizes."""
    return P.proximity_components(P.plane_points(catalogue(spark, data_dir)), 2_000.0)


def point_kmeans_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve k-means regions of the points by LV95 coordinates, with their centroids."""
    return P.kmeans_regions(P.plane_points(catalogue(spark, data_dir)), k=12)


def guarded_overwrite_sequence(ws: Workspace, points: DataFrame) -> DataFrame:
    """Store a table, attempt an overwrite with a new column (must be rejected and leave the
    table untouched), then overwrite with type-1 rows lacking ``station_abbr`` and with a
    float height (accepted: missing optional column, lossless widening)."""
    name = ws.table("points_guarded")
    overwrite_table(points, name)
    try:
        overwrite_table(points.withColumn("extra_flag", F.lit(True)), name)
    except ValueError:
        pass
    else:
        raise AssertionError("an overwrite adding a column was accepted")
    narrowed = (points.where(F.col("point_type_id") == 1).drop("station_abbr")
                .withColumn("point_height_masl", F.col("point_height_masl").cast("float")))
    overwrite_table(narrowed, name)
    return read_table(ws.spark, name)


def table_overwrite_schema_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalogue, show an overwrite with a new column rejected, then a narrower
    compatible overwrite accepted; returns the table."""
    ws = Workspace.create(spark, "forecast")
    return guarded_overwrite_sequence(ws, catalogue(spark, data_dir))
