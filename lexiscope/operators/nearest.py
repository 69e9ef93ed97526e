"""Exact nearest neighbours on a sphere, without comparing all pairs.

Points lie in cubes that are split in four along every axis from level to level. Each query keeps the cubes that may
hold its nearest point: those whose nearest corner is no further away than the furthest corner of another. These few
are split and thinned out again until they hold single places, so that the work grows with the number of queries and
not with that of pairs, also where points crowd together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from lexiscope.operators.graph import materialize

EARTH_RADIUS_KM = 6371.0
#: Distances are compared after rounding to this many decimals of a kilometre.
DECIMALS = 3
#: Cubes at the last level are 12 m wide.
LAST_LEVEL = 10
# places whose distances may be equal after rounding, and errors of double numbers
_SLACK = 2 * 10 ** -DECIMALS / EARTH_RADIUS_KM
_AXES = ("x", "y", "z")


def _with_vectors(points: DataFrame) -> DataFrame:
    """Adds x, y and z, the place of latitude and longitude on a sphere of radius 1."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(level: int) -> Column:
    """Number of the cube that holds a place: its position along the three axes."""
    def position(axis: str) -> Column:
        return F.least(F.floor((F.col(axis) + 1) * (4 ** level / 2)), F.lit(4 ** level - 1))

    bits = 2 * level
    return position("x") * F.lit(1 << 2 * bits) + position("y") * F.lit(1 << bits) + position("z")


def _distance(a: str, b: str) -> Column:
    return F.sqrt(sum((F.col(a + axis) - F.col(b + axis)) ** 2 for axis in _AXES))


def _thinned(pairs: DataFrame) -> DataFrame:
    """The pairs (query, ..., distance, radius) whose cube may hold the query's nearest point."""
    furthest = F.min(F.col("distance") + F.col("radius")).over(Window.partitionBy("query"))
    return pairs.withColumn("bound", furthest).where(F.col("distance") - F.col("radius") <= F.col("bound") + _SLACK)


def nearest_points(queries: DataFrame, points: DataFrame) -> DataFrame:
    """(query, point, distance_km) for each query of queries(query, latitude, longitude): the nearest of points(point, latitude, longitude).

    distance_km is the great-circle distance, rounded; of points at equal distances the smallest wins. point and
    distance_km are NULL if there are no points. Ids are unique; coordinates are degrees and not NULL.
    """
    # of points at one place only the smallest can win
    places = materialize(_with_vectors(points.groupBy("latitude", "longitude").agg(F.min("point").alias("point"))))
    asked = materialize(_with_vectors(queries)).select("query", *[F.col(a).alias(f"q{a}") for a in _AXES])
    first = [row[0] for row in places.select(_cube(1)).distinct().collect()]  # 64 at most
    pairs = asked.withColumn("cube", F.explode(F.array(*map(F.lit, first)).cast("array<long>"))).withColumn("bound", F.lit(2.0))
    for level in range(2, LAST_LEVEL + 1):
        # a cube stands for its points by their middle and the distance of the furthest one from it
        middle = [((F.floor((F.col(a) + 1) * (4 ** level / 2)) + 0.5) * (2 / 4 ** level) - 1).alias(f"c{a}") for a in _AXES]
        cubes = (places.select(_cube(level - 1).alias("cube"), _cube(level).alias("inner"), "x", "y", "z", *middle)
                 .groupBy("cube", "inner").agg(*[F.first(f"c{a}").alias(f"c{a}") for a in _AXES], F.max(_distance("", "c")).alias("radius"), F.count("*").alias("places")))
        met = (pairs.join(cubes, "cube").withColumn("distance", _distance("q", "c"))
               .where(F.col("distance") - F.col("radius") <= F.col("bound") + _SLACK)
               .select("query", "qx", "qy", "qz", F.col("inner").alias("cube"), "places", "distance", "radius"))
        pairs = materialize(_thinned(met).drop("distance", "radius"))
        crowded = pairs.where("places > 1").limit(1).count()
        pairs = pairs.drop("places")
        if not crowded:
            break
    exact = pairs.join(places.select(_cube(level).alias("cube"), "point", "x", "y", "z"), "cube")
    across = F.sqrt(sum((F.col("q" + a) + F.col(a)) ** 2 for a in _AXES))  # tells angles near 180 degrees apart
    distance = F.round(2 * EARTH_RADIUS_KM * F.atan2(_distance("q", ""), across), DECIMALS)
    best = exact.groupBy("query").agg(F.min(F.struct(distance.alias("distance_km"), "point")).alias("best"))
    return queries.select("query").join(best, "query", "left").select("query", "best.point", "best.distance_km")
