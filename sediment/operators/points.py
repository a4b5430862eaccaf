"""Forecast point metadata: geometry, key checks, grid summaries and spatial relations.

Spatial relations never compare all pairs. Points are bucketed into square grid cells and a point
is only compared with points of the cells around it (an equi-join on the cell), so the work grows
with the number of nearby pairs, not with the square of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.functions.geometry import LV95_SRID, crs_metadata, wkb_point, wkb_point_xy
from sediment.operators.cleaning import LINEAGE_COLUMNS
from sediment.sinks.tables import materialise

POINT_KEYS = ("point_id", "point_type_id")
EAST, NORTH = "point_coordinates_lv95_east", "point_coordinates_lv95_north"
WGS84_COLUMNS = ("point_coordinates_wgs84_lat", "point_coordinates_wgs84_lon")


# ---------------------------------------------------------------- geometry layers

def silver_points(bronze: DataFrame, srid: int = LV95_SRID) -> DataFrame:
    """Bronze points -> silver: drop lineage and WGS84 columns, add a WKB point ``geometry``
    from LV95 east (x) and north (y), labelled with its CRS. Nothing is filtered."""
    keep = [F.col(f"`{c}`") for c in bronze.columns if c not in (*LINEAGE_COLUMNS, *WGS84_COLUMNS)]
    geometry = wkb_point(EAST, NORTH, srid).alias("geometry", metadata=crs_metadata(srid))
    return bronze.select(*keep, geometry)


def decode_geometry(silver: DataFrame, column: str = "geometry") -> DataFrame:
    """x and y of each row's WKB point, with the SRID recorded on the column."""
    meta = silver.schema[column].metadata or {}
    srid = int(meta.get("srid", LV95_SRID))
    xy = wkb_point_xy(column)
    return silver.select(
        *POINT_KEYS, xy["x"].alias("x"), xy["y"].alias("y"),
        F.when(F.col(column).isNotNull(), F.lit(srid)).cast("int").alias("srid"),
    )


# ---------------------------------------------------------------- catalogue checks

def duplicate_keys(catalogue: DataFrame) -> DataFrame:
    """Keys on two or more rows, with their distinct full rows (null = null, exact text)."""
    per_row = catalogue.groupBy(*catalogue.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*POINT_KEYS)
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") >= 2)
            .withColumn("conflicting", F.col("distinct_rows") > 1))


def grid_density(catalogue: DataFrame, cell_m: float = 10_000.0) -> DataFrame:
    """Distinct points and height range per point type and LV95 grid cell."""
    east, north = F.col(EAST), F.col(NORTH)
    return (catalogue.where(east.isNotNull() & north.isNotNull())
            .groupBy("point_type_id",
                     F.floor(east / cell_m).cast("long").alias("cell_east"),
                     F.floor(north / cell_m).cast("long").alias("cell_north"))
            .agg(F.countDistinct(*POINT_KEYS).alias("points"),
                 F.min("point_height_masl").alias("min_height"),
                 F.max("point_height_masl").alias("max_height")))


# ---------------------------------------------------------------- spatial relations

def plane_points(catalogue: DataFrame) -> DataFrame:
    """Distinct (point_id, point_type_id, east, north) with both coordinates usable."""
    east, north = F.col(EAST), F.col(NORTH)
    return (catalogue.where(east.isNotNull() & north.isNotNull() & ~F.isnan(east)
                            & ~F.isnan(north))
            .select(*POINT_KEYS, east.alias("east"), north.alias("north")).distinct())


def _with_cell(df: DataFrame, cell_m: float, prefix: str = "") -> DataFrame:
    return df.withColumns({
        f"{prefix}cx": F.floor(F.col(f"{prefix}east") / cell_m).cast("long"),
        f"{prefix}cy": F.floor(F.col(f"{prefix}north") / cell_m).cast("long"),
    })


def _offsets(df: DataFrame, reach: int) -> DataFrame:
    """``df`` with one row per cell offset (dx, dy), |dx|, |dy| <= reach (constant-size plan)."""
    span = F.sequence(F.lit(-reach).cast("long"), F.lit(reach).cast("long"))
    return df.select("*", F.explode(span).alias("dx")).select("*", F.explode(span).alias("dy"))


def candidate_pairs(left: DataFrame, right: DataFrame, cell_m: float, reach: int = 1
                    ) -> DataFrame:
    """Pairs (left point, right point) whose grid cells are at most ``reach`` cells apart.

    Every right point within ``reach * cell_m`` of a left point is among the pairs. Left points
    probe the surrounding cells; right points are matched on their own cell with an equi-join.
    Right columns are prefixed ``o_``; ``d2`` is the squared distance.
    """
    probe = (_offsets(_with_cell(left, cell_m), reach)
             .withColumns({"_tx": F.col("cx") + F.col("dx"), "_ty": F.col("cy") + F.col("dy")})
             .drop("dx", "dy"))
    other = _with_cell(right.select(*[F.col(c).alias(f"o_{c}") for c in right.columns]),
                       cell_m, "o_")
    pairs = probe.join(other, (F.col("_tx") == F.col("o_cx")) & (F.col("_ty") == F.col("o_cy")))
    dx = F.col("east") - F.col("o_east")
    dy = F.col("north") - F.col("o_north")
    return pairs.withColumn("d2", dx * dx + dy * dy).drop("_tx", "_ty", "o_cx", "o_cy")


def _other_key() -> Column:
    return ~((F.col("point_id") == F.col("o_point_id"))
             & F.col("point_type_id").eqNullSafe(F.col("o_point_type_id")))


PLANE_COLUMNS = ("point_id", "point_type_id", "east", "north")


def neighbours_within(points: DataFrame, radius_m: float = 5_000.0) -> DataFrame:
    """For each point, the number of other keys with a point at distance <= ``radius_m``."""
    pairs = candidate_pairs(points, points, radius_m, 1)
    near = pairs.where(_other_key() & (F.col("d2") <= radius_m * radius_m))
    counts = near.groupBy(*PLANE_COLUMNS).agg(
        F.countDistinct("o_point_id", "o_point_type_id").alias("neighbours"))
    return (points.join(counts, [*PLANE_COLUMNS], "left")
            .select(*PLANE_COLUMNS, F.coalesce("neighbours", F.lit(0)).cast("long")
                    .alias("neighbours")))


def nearest_neighbour(points: DataFrame, cell_m: float = 5_000.0) -> DataFrame:
    """Exact nearest other key per point (ties: smaller point_id, then point_type_id).

    Each round searches the nine cells around a point. A point whose best candidate lies within
    one cell width is settled, since every point outside the block is farther; the rest go to the
    next round, whose cells are twice as wide. Rounds stop once a cell spans the whole extent.
    """
    spark = points.sparkSession
    ext = points.agg(F.max("east") - F.min("east"), F.max("north") - F.min("north")).first()
    span = max(ext[0] or 0.0, ext[1] or 0.0)
    pending = points.select(*PLANE_COLUMNS)
    settled = []
    while True:
        final = cell_m >= span
        pairs = candidate_pairs(pending, points, cell_m).where(_other_key())
        best = pairs.groupBy(*PLANE_COLUMNS).agg(
            F.min(F.struct("d2", "o_point_id", "o_point_type_id")).alias("_b"))
        scored = pending.join(best, [*PLANE_COLUMNS], "left")
        limit = cell_m ** 2
        done = F.lit(True) if final else (F.col("_b.d2") <= F.lit(limit))
        scored = materialise(scored.withColumn("_done", F.coalesce(done, F.lit(False))))
        settled.append(scored.where("_done").select(
            *PLANE_COLUMNS,
            F.col("_b.o_point_id").alias("nn_point_id"),
            F.col("_b.o_point_type_id").alias("nn_point_type_id"),
            F.sqrt("_b.d2").alias("distance_m")))
        if final:
            break
        pending = scored.where(~F.col("_done")).select(*PLANE_COLUMNS)
        if pending.isEmpty():
            break
        cell_m *= 2
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out if settled else spark.createDataFrame([], out.schema)


def proximity_edges(points: DataFrame, link_m: float = 2_000.0) -> DataFrame:
    """Undirected links ``(a, b)`` between distinct keys with points at most ``link_m`` apart,
    as vertex structs ``(point_id, point_type_id)`` with ``a < b``."""
    pairs = candidate_pairs(points, points, link_m, 1)
    a = F.struct("point_id", "point_type_id")
    b = F.struct(F.col("o_point_id").alias("point_id"), F.col("o_point_type_id")
                 .alias("point_type_id"))
    linked = pairs.where(_other_key() & (F.col("d2") <= link_m * link_m))
    return linked.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("_m")).select(
        "u", F.least("u", "_m").alias("m"))
    out = both.join(low, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("x"), F.col("m").alias("y"))
    return out.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where(
        F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Each edge oriented from the larger vertex u to the smaller v.
    down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    joined = down.join(low, "u")
    out = joined.select(F.col("v").alias("x"), "m").unionByName(
        low.select(F.col("u").alias("x"), "m"))
    return out.select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b")).where(
        F.col("a") != F.col("b")).distinct()


def connected_labels(vertices: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each vertex (struct column ``v``) with the smallest vertex of its component.

    Alternates large-star and small-star steps until the edge set stops changing; at that
    point every edge joins a vertex to its component's smallest vertex. Lineage is cut with a
    checkpoint after each round.
    """
    current = materialise(edges)
    for _ in range(max_rounds):
        nxt = materialise(_small_star(_large_star(current)))
        if nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty():
            break
        current = nxt
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    star = current.groupBy(F.col("b").alias("v")).agg(F.min("a").alias("label"))
    return (vertices.join(star, "v", "left")
            .select("v", F.coalesce("label", "v").alias("label")))


def proximity_components(points: DataFrame, link_m: float = 2_000.0) -> DataFrame:
    """Connected groups of points linked when at most ``link_m`` apart (same key always
    linked), labelled by their smallest key, with the number of keys in the group."""
    vertex = F.struct("point_id", "point_type_id")
    vertices = points.select(vertex.alias("v")).distinct()
    labels = connected_labels(vertices, proximity_edges(points, link_m))
    sized = labels.join(labels.groupBy("label").agg(F.count(F.lit(1)).alias("comp_size")),
                        "label")
    return (points.withColumn("v", vertex).join(sized, "v")
            .select(*PLANE_COLUMNS,
                    F.col("label.point_id").alias("comp_point_id"),
                    F.col("label.point_type_id").alias("comp_point_type_id"),
                    F.col("comp_size").cast("long").alias("comp_size")))


def _nearest_centre(centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre (ties to the smaller index), as a JVM expression."""
    options = []
    for i, (cx, cy) in enumerate(centres):
        dx = F.col("east") - F.lit(cx)
        dy = F.col("north") - F.lit(cy)
        options.append(F.struct((dx * dx + dy * dy).alias("d2"), F.lit(i).alias("i")))
    return F.least(*options)["i"] if len(options) > 1 else options[0]["i"]


def kmeans_regions(points: DataFrame, k: int = 12, seed: int = 17, max_rounds: int = 200
                   ) -> DataFrame:
    """Cluster points into ``k`` regions by LV95 coordinates (k-means, Euclidean metres).

    Centres start from Spark MLlib's k-means|| and are refined with Lloyd steps until the
    assignment stops changing, so the result is a fixed point: every centre is the mean of its
    points and every point is assigned to a nearest centre. Only the ``k`` centres travel to the
    driver; the assignment is a column expression evaluated on the executors.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    base = materialise(points.select(*PLANE_COLUMNS))
    n_distinct = base.select("east", "north").distinct().limit(k).count()
    if n_distinct < k:
        raise ValueError(f"need at least {k} distinct locations, found {n_distinct}")
    features = VectorAssembler(inputCols=["east", "north"], outputCol="_f").transform(base)
    model = KMeans(k=k, seed=seed, featuresCol="_f", maxIter=40).fit(features)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        assigned = base.withColumn("cluster", _nearest_centre(centres))
        stats = {r["cluster"]: (r["e"], r["n"]) for r in assigned.groupBy("cluster").agg(
            F.avg("east").alias("e"), F.avg("north").alias("n")).collect()}
        new = []
        for i in range(len(centres)):
            if i in stats:
                new.append(stats[i])
            else:
                # An empty cluster takes over the point farthest from its centre.
                far = assigned.withColumn("_d", _distance_to(centres)).orderBy(
                    F.col("_d").desc()).select("east", "north").first()
                new.append((far[0], far[1]))
        moved = (base.where(_nearest_centre(new) != _nearest_centre(centres)).limit(1).count())
        centres = new
        if moved == 0 and len(stats) == k:
            break
    else:
        raise RuntimeError(f"k-means did not reach a fixed point in {max_rounds} rounds")
    schema = T.StructType([T.StructField("cluster", T.IntegerType()),
                           T.StructField("centroid_east", T.DoubleType()),
                           T.StructField("centroid_north", T.DoubleType())])
    table = points.sparkSession.createDataFrame(
        [(i, c[0], c[1]) for i, c in enumerate(centres)], schema)
    return (base.withColumn("cluster", _nearest_centre(centres).cast("int"))
            .join(F.broadcast(table), "cluster")
            .select(*PLANE_COLUMNS, "cluster", "centroid_east", "centroid_north"))


def _distance_to(centres: list[tuple[float, float]]) -> Column:
    options = []
    for cx, cy in centres:
        dx = F.col("east") - F.lit(cx)
        dy = F.col("north") - F.lit(cy)
        options.append(dx * dx + dy * dy)
    return F.least(*options) if len(options) > 1 else options[0]
