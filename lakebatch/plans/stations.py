"""The station network: connected components, importance rank and service zones.

Stations are nodes and trips are edges.  The graph is reduced to distinct
(weighted) edges with one aggregation before any iteration, so the iterative
algorithms work on at most one row per station pair, never per trip.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.operators.graph import connected_components, damped_rank
from lakebatch.plans.bikes import station_daily_flow, station_directory
from lakebatch.sources.files import table_job


def station_nodes(trips: DataFrame) -> DataFrame:
    """Every non-null start or end station id, once, as ``id``."""
    ids = trips.select(F.explode(F.array("start_station_id", "end_station_id")).alias("id"))
    return ids.where(F.col("id").isNotNull()).distinct()


def station_edges(trips: DataFrame) -> DataFrame:
    """Directed station pairs with trip counts ``(src, dst, w)``, self loops left out."""
    return (trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
                        & (F.col("start_station_id") != F.col("end_station_id")))
            .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def station_components(trips: DataFrame) -> DataFrame:
    """Each station with the smallest station id of its network and the network size."""
    labels = connected_components(station_nodes(trips), station_edges(trips).select("src", "dst"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "component")
            .select(F.col("id").cast("int").alias("station_id"),
                    F.col("component").cast("int").alias("component"), "size"))


def station_rank(trips: DataFrame) -> DataFrame:
    """Damped random-walk (PageRank, d = 0.85) score of every station; scores sum to 1."""
    ranks = damped_rank(station_nodes(trips), station_edges(trips))
    return ranks.select(F.col("id").cast("int").alias("station_id"), "score")


def station_clusters(trips: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Service zones: k-means over station location and trip-flow profile.

    Features per station are its usual coordinates (from the station
    directory), its mean daily departures and arrivals and its mean net flow,
    standardised so location and flow weigh alike.  Stations without usable
    coordinates are left out.  Returns ``(station_id, zone, latitude,
    longitude, departures_per_day, arrivals_per_day)``.
    """
    directory = station_directory(trips).where(F.col("latitude").isNotNull())
    flow = (station_daily_flow(trips).groupBy("station_id")
            .agg(F.avg("departures").alias("departures_per_day"),
                 F.avg("arrivals").alias("arrivals_per_day"),
                 F.avg("net").alias("net_per_day")))
    feats = directory.join(flow, "station_id", "left").na.fill(
        0.0, ["departures_per_day", "arrivals_per_day", "net_per_day"])
    cols = ["latitude", "longitude", "departures_per_day", "arrivals_per_day", "net_per_day"]
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone").fit(scaled)
    return (model.transform(scaled)
            .select("station_id", F.col("zone").cast("int").alias("zone"), "latitude", "longitude",
                    "departures_per_day", "arrivals_per_day"))




station_components_job = table_job(station_components, "bike_trips")
station_rank_job = table_job(station_rank, "bike_trips")
station_clusters_job = table_job(station_clusters, "bike_trips")


# -- reference SQL (DuckDB) over the landed table ----------------------------------------

# Reachability by recursion (set semantics), then the smallest reachable id.
STATION_COMPONENTS_SQL = """
WITH RECURSIVE
e AS (SELECT DISTINCT a, b FROM (
        SELECT start_station_id AS a, end_station_id AS b FROM bike_trips
        UNION ALL SELECT end_station_id, start_station_id FROM bike_trips)
      WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b),
n AS (SELECT start_station_id AS id FROM bike_trips WHERE start_station_id IS NOT NULL
      UNION SELECT end_station_id FROM bike_trips WHERE end_station_id IS NOT NULL),
r(id, src) AS (SELECT id, id FROM n UNION SELECT e.b, r.src FROM r JOIN e ON e.a = r.id),
c AS (SELECT id, MIN(src) AS component FROM r GROUP BY id)
SELECT CAST(id AS INTEGER) AS station_id, CAST(component AS INTEGER) AS component,
       COUNT(*) OVER (PARTITION BY component)::BIGINT AS size FROM c"""
