"""The closest other licence on the same frequency, to spot likely interference.

Licences at one position are settled first, by grouping.  The other positions are
searched in rounds with cells that grow eightfold: a position meets those in the
cells around it, and is settled once its nearest one is closer than these cells
reach.  What is left for a round has no neighbour within the reach of the last, so
only few such positions share a cell, and no round compares all with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import extra as X
from ..functions.text import is_fixed_site
from ..session import bounded_broadcast, released_key_tables, work_dir
from ..sources import tables
from . import records as R
from .holders import PUBLISHED_RUNS_SQL

EARTH_RADIUS_KM = 6371.0
FIRST_CELL_KM = 0.02
CELL_GROWTH = 8
SITE = ["frequency", "lat", "lon"]


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two positions in degrees; the same both ways."""
    north, east = (F.sin(F.radians(F.abs(a - b)) / 2) for a, b in ((lat, other_lat), (lon, other_lon)))
    part = north * north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * (east * east)
    return F.asin(F.sqrt(F.least(part, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def _in_space(lat: Column, lon: Column) -> list[Column]:
    """The position as x, y and z in km from the earth's centre."""
    a, b = F.radians(lat), F.radians(lon)
    return [F.cos(a) * F.cos(b) * EARTH_RADIUS_KM, F.cos(a) * F.sin(b) * EARTH_RADIUS_KM, F.sin(a) * EARTH_RADIUS_KM]


def _cell(lat: Column, lon: Column, side: float) -> Column:
    return F.struct(*[F.floor(v / side).alias(axis) for v, axis in zip(_in_space(lat, lon), "xyz")])


def _cells_around(lat: Column, lon: Column, side: float) -> Column:
    """The eight cells that hold every point within half a side."""
    low = [F.floor(v / side - 0.5) for v in _in_space(lat, lon)]
    return F.array(*[F.struct(*[(v + (i >> bit & 1)).alias(axis) for bit, (v, axis) in enumerate(zip(low, "xyz"))]) for i in range(8)])


def _nearest_sites(sites: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each licence of ``wanted`` the nearest site on its frequency but its own:
    (licence_id, nearest_id, distance_km).  There must be one."""
    spark, path, side, step = sites.sparkSession, work_dir(sites.sparkSession, "nearest"), FIRST_CELL_KM, 0
    found = []
    while not wanted.isEmpty():
        last = side > 4 * EARTH_RADIUS_KM  # the cells reach all around the earth
        with released_key_tables():
            around = wanted.withColumn("cell", F.explode(_cells_around(F.col("lat"), F.col("lon"), side)))
            others = sites.select("frequency", F.col("licence_id").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"),
                                  _cell(F.col("lat"), F.col("lon"), side).alias("cell"))
            met = others.join(bounded_broadcast(around), ["frequency", "cell"]).filter("other <> licence_id")
            near = met.groupBy("licence_id").agg(F.min(F.struct(
                distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")).alias("distance_km"),
                F.col("other").alias("nearest_id"))).alias("near"))
            # A little less than half a side, for rounding.
            settled = near.filter(F.lit(last) | (F.col("near.distance_km") < side * 0.499)).select("licence_id", "near.nearest_id", "near.distance_km")
            settled.write.parquet(f"{path}/found-{step}")
        found.append(f"{path}/found-{step}")
        wanted.join(spark.read.schema(settled.schema).parquet(found[-1]), "licence_id", "left_anti").write.parquet(f"{path}/left-{step}")
        wanted = spark.read.schema(wanted.schema).parquet(f"{path}/left-{step}")
        side, step = side * CELL_GROWTH, step + 1
    columns = "licence_id long, nearest_id long, distance_km double"
    return spark.read.schema(columns).parquet(*found) if found else spark.createDataFrame([], columns)


def nearest_on_frequency(licences: DataFrame) -> DataFrame:
    """For each licence (licence_id, frequency, lat, lon in degrees) the number of
    licences on its frequency and the nearest other one of them; of equally near
    ones the smallest ID.  A licence alone on its frequency has none."""
    # Positions have one spelling: the 180th meridian and the poles have several.
    lon = F.pmod(F.col("lon") + 180, F.lit(360.0)) - 180
    licences = licences.withColumn("lon", F.when(F.abs("lat") == 90, 0.0).when(F.abs("lon") >= 180, lon).otherwise(F.col("lon")))
    path = work_dir(licences.sparkSession, "placed-licences")
    licences.write.parquet(path)
    licences = tables.read_back(licences, path)
    sites = licences.groupBy(*SITE).agg(F.min("licence_id").alias("first"), F.count(F.lit(1)).alias("here"))
    shared = licences.join(sites.filter("here > 1"), SITE)
    second = shared.filter("licence_id <> first").groupBy(*SITE).agg(F.min("licence_id").alias("second"))
    at_site = shared.join(second, SITE).select(
        "licence_id", F.when(F.col("licence_id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("nearest_id"),
        F.lit(0.0).alias("distance_km"))
    sizes = bounded_broadcast(licences.groupBy("frequency").agg(F.count(F.lit(1)).alias("on_frequency")))
    alone = sites.filter("here = 1").join(sizes.filter("on_frequency > 1"), "frequency").select(F.col("first").alias("licence_id"), *SITE)
    near = at_site.unionByName(_nearest_sites(sites.select(F.col("first").alias("licence_id"), *SITE), alone))
    return licences.join(sizes, "frequency").join(near, "licence_id", "left") \
        .select("licence_id", "frequency", "on_frequency", "nearest_id", "distance_km")


def placed_licences(records: DataFrame) -> DataFrame:
    """A run's fixed licences that have a frequency and a position, each once."""
    extra = X.parse_object("extra")
    placed = records.withColumns({"lat": X.grid_lat(extra), "lon": X.grid_lon(extra)}).filter(
        is_fixed_site("location") & F.col("frequency").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return R.first_row_per_licence(placed, SITE).drop("run_id")


def nearest_cochannel_licence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fixed licence of the newest published run."""
    records = R.latest_published_records(tables.assignments(spark, data_dir), tables.fetch_runs(spark, data_dir))
    return nearest_on_frequency(placed_licences(records))


NEAREST_COCHANNEL_LICENCE_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
g AS (SELECT *, CAST(json_extract(extra, '$.gridRef.lat') AS DOUBLE) AS lat, CAST(json_extract(extra, '$.gridRef.lon') AS DOUBLE) AS lon,
        row_number() OVER (PARTITION BY licence_id ORDER BY feed_id, page, pos) AS nth
      FROM lastrec WHERE json_type(extra) = 'OBJECT' AND licence_id IS NOT NULL AND frequency IS NOT NULL
        AND location <> '' AND location <> 'MOBILE'
        AND json_type(extra, '$.gridRef.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
        AND json_type(extra, '$.gridRef.lon') IN ('DOUBLE', 'UBIGINT', 'BIGINT')),
l AS (SELECT * FROM g WHERE nth = 1),
d AS (SELECT a.licence_id, b.licence_id AS other, 2 * 6371 * asin(sqrt(least(1, sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) AS km
      FROM l a JOIN l b ON a.frequency = b.frequency AND a.licence_id <> b.licence_id)
SELECT l.licence_id, any_value(l.frequency) AS frequency, count(d.other) + 1 AS on_frequency,
  arg_min(d.other, (d.km, d.other)) AS nearest_id, min(d.km) AS distance_km
FROM l LEFT JOIN d ON l.licence_id = d.licence_id GROUP BY l.licence_id"""
