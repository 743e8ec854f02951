"""Nearest stations on the globe and what they say about a reading. All stations are made up for the tests."""

import math
import random
from datetime import datetime
from statistics import median

from meteoflow.operators.nearest import nearest_stations
from meteoflow.plans.neighbours import compare_with_neighbours

REGISTRY = "id long, wsi string, gh_id string, full_name string, x double, y double, elevation double"


def made_up_stations():
    """A dense region, one across the 180th meridian, the poles, lone stations, and places that lie equally far."""
    rng = random.Random(1)
    places = [(14 + rng.random(), 50 + rng.random()) for _ in range(80)]
    places += [((179.5 + rng.random() + 180) % 360 - 180, rng.random()) for _ in range(15)]
    places += [(rng.uniform(-180, 180), 90 - rng.random()) for _ in range(8)] + [(0.0, -90.0), (-120.0, -30.0)]
    places += [(30.0 + dx, 0.0 + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)] * 2
    return {i: p for i, p in enumerate(rng.sample(places, len(places)), 1)}


def brute(stations, k):
    def far(a, b):
        (x, y), (u, v) = (tuple(map(math.radians, stations[i])) for i in (a, b))
        return round(2 * math.asin(min(1, math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))), 10)
    return {a: [b for _, b in sorted((far(a, b), b) for b in stations if b != a)[:k]] for a in stations}


def test_nearest_stations_equal_all_pairs(spark):
    for stations in (made_up_stations(), {1: (1.0, 1.0), 2: (2.0, 1.0), 3: (-179.0, 1.0)}, {1: (1.0, 1.0)}):
        found = {i: [] for i in stations}
        for r in nearest_stations(spark.createDataFrame([(i, *p) for i, p in stations.items()], "id long, x double, y double"), 10).orderBy("rank").collect():
            found[r.id].append(r.near_id)
        assert found == brute(stations, 10)


def test_readings_are_set_against_their_neighbours(spark):
    stations = {i: (float(i), 50.0) for i in range(1, 14)}
    registry = [(i, f"A-{i}", f"G{i}", "", *p, 0.0) for i, p in stations.items()] + [(99, "B", "G1", "", 90.0, 0.0, 0.0)]
    rng = random.Random(2)
    times = [datetime(2024, 1, 1, h) for h in range(3)]
    points = {(e, i, t): rng.random() for e in ("T", "t") for i in stations for t in times if rng.random() < 0.4}
    rows = [(e, f"G{i}", t, v) for (e, i, t), v in points.items()]
    found = {(r.element, int(r.gh_id[1:]), r.ts): (r.n_neighbours, round(r.neighbour_median, 9), round(r.diff, 9)) for r in compare_with_neighbours(
        spark.createDataFrame(rows, "element string, gh_id string, ts timestamp, value double"), spark.createDataFrame(registry, REGISTRY)).collect()}
    near = brute(stations, 10)
    want = {}
    for (e, i, t), v in points.items():
        if values := [points[e, n, t] for n in near[i] if (e, n, t) in points]:
            want[e, i, t] = (len(values), round(median(values), 9), round(v - median(values), 9))
    assert found == want and want
