"""Spatial jobs over current station positions.

Distances are haversine great-circle distances.  Pairs are never formed
for all stations: stations are bucketed in a 3-D grid over earth-centred
coordinates, where the straight-line (chord) distance never exceeds the
great-circle distance, so every pair within a chord radius ``s`` lies in
the 27 grid cells around a station when cells are ``s`` wide.  Dock density
bounds how many stations share a cell.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, chord_for_arc, haversine_m, unit_vector
from ..sources import tables
from .silver import station_information_kept

OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def located_stations(fetches: DataFrame) -> DataFrame:
    """Current stations with coordinates, as degrees and earth-centred metres."""
    s = station_information_kept(fetches).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    return s.select("station_id", "lat", "lon", "capacity", x.alias("x"), y.alias("y"), z.alias("z"))


def _cells(df: DataFrame, size: float, prefix: str = "c") -> DataFrame:
    return df.select("*", *[F.floor(F.col(a) / size).alias(f"{prefix}{a}") for a in "xyz"])


def candidate_pairs(queries: DataFrame, points: DataFrame, size: float) -> DataFrame:
    """(station_id, neighbor_id, distance_m) for all points in the 27 cells around each query."""
    q = _cells(queries.select("station_id", "lat", "lon", "x", "y", "z"), size)
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k")) for i, j, k in OFFSETS])
    q = q.select("station_id", "lat", "lon", F.explode(offsets).alias("o"),
                 "cx", "cy", "cz").select(
        "station_id", "lat", "lon", (F.col("cx") + F.col("o.i")).alias("nx"),
        (F.col("cy") + F.col("o.j")).alias("ny"), (F.col("cz") + F.col("o.k")).alias("nz"))
    p = _cells(points.select(F.col("station_id").alias("neighbor_id"), F.col("lat").alias("nlat"),
                             F.col("lon").alias("nlon"), "x", "y", "z"), size)
    pairs = q.join(p, (q.nx == p.cx) & (q.ny == p.cy) & (q.nz == p.cz)).where(F.col("station_id") != F.col("neighbor_id"))
    return pairs.select("station_id", "neighbor_id",
                        haversine_m(F.col("lat"), F.col("lon"), F.col("nlat"), F.col("nlon")).alias("distance_m"))


def nearest_neighbours(stations: DataFrame, k: int = 3, start_m: float = 250.0) -> DataFrame:
    """The k nearest other stations of every station, exact.

    Rounds search grids of doubling cell size; a station is settled once its
    k-th candidate lies within the round's guaranteed radius (or the radius
    covers the whole earth).  Each round only carries unsettled stations.
    """
    spark = stations.sparkSession
    from ..session import checkpoint_root
    checkpoint_root(spark)
    points = stations.select("station_id", "lat", "lon", "x", "y", "z").checkpoint()
    pending = points
    size = chord_for_arc(start_m)
    settled = []
    while True:
        whole_earth = size >= 2 * EARTH_RADIUS_M
        pairs = candidate_pairs(pending, points, size)
        w = Window.partitionBy("station_id").orderBy("distance_m", "neighbor_id")
        ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        found = ranked.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), F.max("distance_m").alias("dk"))
        chord_k = F.lit(2 * EARTH_RADIUS_M) * F.sin(F.col("dk") / F.lit(2 * EARTH_RADIUS_M))
        done_ids = found.where((F.col("n") >= k) & (chord_k <= F.lit(size))).select("station_id")
        if whole_earth:
            settled.append(ranked)
            break
        settled.append(ranked.join(done_ids, "station_id", "left_semi"))
        pending = pending.join(done_ids, "station_id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        size *= 2
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("station_id", F.col("rank").cast("int"), "neighbor_id", "distance_m")


def nearest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three nearest other stations of every station, by great-circle distance."""
    return nearest_neighbours(located_stations(tables.feed_fetches(spark, tables_dir)))


def station_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and docks per 0.01-degree grid cell, from exact decimal coordinates."""
    s = located_stations(tables.feed_fetches(spark, tables_dir))
    cell = lambda c: F.floor(F.col(c) * F.lit(100)).cast("int")
    return (s.select(cell("lat").alias("cell_lat"), cell("lon").alias("cell_lon"), "capacity")
            .groupBy("cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).alias("stations"),
                 F.coalesce(F.sum("capacity"), F.lit(0)).cast("long").alias("docks")))


def links_within(stations: DataFrame, metres: float) -> DataFrame:
    """Undirected station pairs (both directions) within ``metres`` of each other."""
    pairs = candidate_pairs(stations, stations, chord_for_arc(metres))
    return pairs.where(F.col("distance_m") <= metres).select(F.col("station_id").alias("src"),
                                                             F.col("neighbor_id").alias("dst"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node id of every node's component.

    Min-label propagation over the edges combined with pointer jumping
    (label of the label), which converges in a number of rounds
    logarithmic in the component diameter for chains.  Each round is two
    joins and a grouped minimum; lineage is cut with ``checkpoint``.
    """
    from ..session import checkpoint_root
    checkpoint_root(nodes.sparkSession)
    labels = (nodes.select(F.col("station_id").alias("node"))
              .join(edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m")), "node", "left")
              .select("node", F.least(F.col("node"), F.coalesce(F.col("m"), F.col("node"))).alias("label"))
              .checkpoint())
    while True:
        hooked = (edges.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "l_dst"), "dst")
                  .groupBy(F.col("src").alias("node")).agg(F.min("l_dst").alias("l_nb")))
        step = (labels.join(hooked, "node", "left")
                .select("node", F.least(F.col("label"), F.coalesce(F.col("l_nb"), F.col("label"))).alias("label")))
        jumped = (step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left")
                  .select(F.col("a.node").alias("node"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
                  .checkpoint())
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            return labels


LINK_METRES = 300.0


def connected_station_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stations linked by chains of walking distances of at most 300 m."""
    stations = located_stations(tables.feed_fetches(spark, tables_dir))
    labels = connected_components(stations, links_within(stations, LINK_METRES))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("station_id"), F.col("label").alias("component_id"),
                                              "component_size")


CLUSTERS = 20


def station_location_clusters(spark: SparkSession, tables_dir: str, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """Spatial clusters of stations for planning service areas (k-means on the sphere).

    Stations are clustered by Spark ML's k-means on earth-centred
    coordinates, into ``k`` of them; a lone station is its own cluster.
    Reported per station: cluster id, cluster size, the cluster centre and
    the great-circle distance to it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    stations = located_stations(tables.feed_fetches(spark, tables_dir))
    n = stations.count()
    if n < 2:
        return stations.select("station_id", F.lit(0).alias("cluster_id"), F.lit(1).cast("bigint").alias("cluster_size"),
                               F.col("lat").alias("centre_lat"), F.col("lon").alias("centre_lon"),
                               F.lit(0.0).alias("distance_to_centre_m"))
    k = min(k, n)
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(stations)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id").fit(features)
    assigned = model.transform(features)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, cx double, cy double, cz double")
    norm = F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2 + F.col("cz") ** 2)
    centres = centres.select("cluster_id", F.degrees(F.asin(F.col("cz") / norm)).alias("centre_lat"),
                             F.degrees(F.atan2(F.col("cy"), F.col("cx"))).alias("centre_lon"))
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = assigned.join(sizes, "cluster_id").join(centres, "cluster_id")
    return out.select("station_id", F.col("cluster_id").cast("int"), "cluster_size", "centre_lat", "centre_lon",
                      haversine_m(F.col("lat"), F.col("lon"), F.col("centre_lat"), F.col("centre_lon")).alias("distance_to_centre_m"))
