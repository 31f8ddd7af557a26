"""Places near each other: storm areas merged from neighbours, and weather borrowed from the nearest place.

Coordinates become points on a sphere that fall into a grid of cubes. Only places in cubes
close to each other are compared, so the cost follows the density of places, not their
number, and the date line and the poles need no special case.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrisk.functions.risk import DEFAULT_MODEL, STATUS_NO_FORECAST, RiskModel
from skyrisk.operators.joins import left_join_spread
from skyrisk.operators.scoring import risk_score
from skyrisk.sources.tables import materialize

EARTH_RADIUS_KM = 6371.0
CUBE = ["_x", "_y", "_z"]


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance along the surface of a sphere between two pairs of coordinates in degrees."""
    half_lat, half_lng = F.radians(lat2 - lat1) / 2, F.radians(lng2 - lng1) / 2
    square = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lng), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(square), F.lit(1.0)))


def chord_km(max_km: float) -> float:
    """The straight line between two points that are ``max_km`` apart along the surface."""
    if not max_km > 0:
        raise ValueError("the greatest distance must be above 0 km")
    return 2 * EARTH_RADIUS_KM * math.sin(min(max_km / (2 * EARTH_RADIUS_KM), math.pi / 2))


def in_cubes(places: DataFrame, edge_km: float) -> DataFrame:
    """``places`` with usable ``lat`` and ``lng``, and the cube of the grid that each lies in."""
    usable = places.filter(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]
    return usable.withColumns({c: F.floor(a * (EARTH_RADIUS_KM / edge_km)) for c, a in zip(CUBE, axes)})


def spread_to_near_cubes(df: DataFrame, reach: int) -> DataFrame:
    """A copy of each row for every cube at most ``reach`` steps away, its own included."""
    steps = F.array(*[F.struct(*[F.lit(i).alias(c) for c, i in zip(CUBE, step)]) for step in product(range(-reach, reach + 1), repeat=3)])
    moved = df.withColumn("_step", F.explode(steps))
    return moved.withColumns({c: F.col(c) + F.col(f"_step.{c}") for c in CUBE}).drop("_step")


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``day``, ``node`` and ``group``, the smallest node reachable on that day.

    ``links`` has ``day``, ``a`` and ``b`` in both directions. Every round takes the least
    label among the neighbours and then that label's own label, so labels travel twice as
    far each time, and a chain of any length needs few rounds.
    """
    labels = materialize(nodes.select("day", "node", F.col("node").alias("group")))
    links = materialize(links)
    while True:
        known = labels.select("day", F.col("node").alias("b"), F.col("group").alias("_near"))
        near = links.join(known, ["day", "b"]).groupBy("day", F.col("a").alias("node")).agg(F.min("_near").alias("_near"))
        lower = labels.join(near, ["day", "node"], "left").select("day", "node", "group", F.least("group", "_near").alias("_lower"))
        lower = materialize(lower)
        further = lower.select("day", F.col("node").alias("_lower"), F.col("_lower").alias("_further"))
        moved = lower.join(further, ["day", "_lower"]).select("day", "node", F.col("_further").alias("group"), (F.col("_further") != F.col("group")).alias("_moved"))
        moved = materialize(moved)
        labels = moved.drop("_moved")
        if moved.filter("_moved").isEmpty():
            return labels


def hazard_areas(hazard: DataFrame, locations: DataFrame, by_day: DataFrame, min_hazard: int = 60, max_km: float = 25.0) -> DataFrame:
    """Dangerous places of one day merged into areas, with the high-risk work inside.

    ``hazard`` is ``location_day_hazard`` output and ``by_day`` is ``risk_by_location_day``
    output. Places at most ``max_km`` apart belong to one area, through chains of any
    length. A place without usable coordinates is an area of its own. An area is named
    after its smallest ``location_id``.
    """
    members = hazard.filter(F.col("hazard") >= min_hazard).select(F.col("forecast_date").alias("day"), "location_id", "hazard")
    members = materialize(members.join(locations.select("location_id", "lat", "lng"), "location_id", "left"))
    # Cubes are so small that all places in one are neighbours: each cube is one node, named after its smallest place.
    chord = chord_km(max_km)
    placed = in_cubes(members, chord / math.sqrt(3) * (1 - 1e-9))
    cubes = placed.groupBy("day", *CUBE).agg(F.min("location_id").alias("node"))
    placed = materialize(placed.join(cubes, ["day", *CUBE]))
    cubes = materialize(cubes)
    close = spread_to_near_cubes(cubes, reach=2).withColumnRenamed("node", "a").join(cubes.withColumnRenamed("node", "b"), ["day", *CUBE]).filter("a < b").select("day", "a", "b")
    one, two = (placed.select("day", F.col("node").alias(n), F.col("lat").alias(f"lat_{n}"), F.col("lng").alias(f"lng_{n}")).distinct() for n in "ab")
    apart = distance_km(F.col("lat_a"), F.col("lng_a"), F.col("lat_b"), F.col("lng_b"))
    links = close.join(one, ["day", "a"]).join(two, ["day", "b"]).filter(apart <= max_km).select("day", "a", "b").distinct()
    groups = linked_groups(cubes, links.union(links.select("day", "b", "a")))
    area = placed.join(groups, ["day", "node"]).select("day", "location_id", F.col("group").alias("area_id"))
    work = by_day.select("location_id", F.col("scheduled_local_date").alias("day"), "high", "budget_high")
    whole = members.join(area, ["day", "location_id"], "left").join(work, ["day", "location_id"], "left")
    return whole.groupBy(F.col("day").alias("forecast_date"), F.coalesce("area_id", "location_id").alias("area_id")).agg(
        F.count("*").alias("locations"),
        F.max("hazard").cast("int").alias("max_hazard"),
        F.coalesce(F.sum("high"), F.lit(0)).cast("bigint").alias("high_risk_tasks"),
        F.coalesce(F.sum("budget_high"), F.lit(0)).cast("decimal(18,2)").alias("budget_high"),
    )


def nearest_donors(asking: DataFrame, donors: DataFrame, max_km: float) -> DataFrame:
    """For each ``location_id`` and ``day`` of ``asking``, the nearest other place that ``donors`` has that day.

    Both need ``lat`` and ``lng``; ``donors`` also has ``hazard``. Returns struct ``donor``
    of ``distance_km``, ``location_id`` and ``hazard``; of places equally near to the
    millimetre the smallest id. Places without one at most ``max_km`` away have no row.
    """
    edge = chord_km(max_km) * (1 + 1e-9)
    near = in_cubes(donors, edge).select("day", *CUBE, *[F.col(c).alias(f"_{c}") for c in ("location_id", "lat", "lng", "hazard")])
    pairs = spread_to_near_cubes(in_cubes(asking, edge), reach=1).join(near, ["day", *CUBE]).filter("location_id <> _location_id")
    apart = pairs.withColumn("distance_km", distance_km(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"))).filter(F.col("distance_km") <= max_km)
    donor = F.struct("distance_km", F.col("_location_id").alias("location_id"), F.col("_hazard").alias("hazard"))
    order = F.struct(F.round("distance_km", 6), "_location_id")
    return apart.groupBy("location_id", "day").agg(F.min_by(donor, order).alias("donor"))


def score_from_nearby(mart: DataFrame, hazard: DataFrame, locations: DataFrame, max_km: float = 50.0, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Upcoming tasks without a forecast, scored with the nearest place's hazard of that day.

    A task without such a place stays, with a NULL score and label ``unknown``. The search
    runs once for each place and day, however many tasks wait there.
    """
    gaps = mart.filter(F.col("risk_status") == STATUS_NO_FORECAST).select("task_id", "location_id", "scheduled_local_date", "sensitivity")
    places = locations.select("location_id", "lat", "lng")
    asking = gaps.select("location_id", F.col("scheduled_local_date").alias("day")).distinct().join(places, "location_id")
    known = hazard.filter(F.col("hazard").isNotNull()).select("location_id", F.col("forecast_date").alias("day"), "hazard").join(places, "location_id")
    found = nearest_donors(asking, known, max_km).withColumnRenamed("location_id", "_asking")
    scored = left_join_spread(gaps, found, ["location_id", "scheduled_local_date"], ["_asking", "day"], row_id="task_id")
    score = risk_score(F.col("donor.hazard"), F.col("sensitivity"))
    return scored.select(
        "task_id",
        "location_id",
        "scheduled_local_date",
        F.col("donor.location_id").alias("donor_location_id"),
        F.col("donor.distance_km").alias("distance_km"),
        score.alias("weather_risk_score"),
        model.label(score).alias("weather_risk_label"),
    )
