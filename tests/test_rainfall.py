"""Heaviest rain within durations and the daily rain map, against plain Python. All rain and stations are made up for the tests."""

import math
import random
from datetime import datetime, timedelta

from meteoflow.plans.rainfall import DURATIONS, intensity_maxima, rain_map


def test_heaviest_windows_equal_all_windows(spark):
    rng = random.Random(3)
    start = datetime(2023, 12, 29)
    rain = {}
    for station in ("a", "b", "dry"):
        for step in range(6 * 24 * 6):
            if rng.random() < 0.8:  # readings are missing
                wet = station != "dry" and rng.random() < 0.2
                rain[station, start + timedelta(minutes=10 * step)] = rng.choice([0.1, 0.2, 1.7]) if wet else 0.0
    rain["once", datetime(2024, 5, 1, 23, 50)] = 2.0
    want = {}
    for (station, ts) in sorted(rain):
        for minutes in DURATIONS:
            total = math.fsum(rain.get((station, ts + timedelta(minutes=m)), 0.0) for m in range(0, minutes, 10))
            want.setdefault((station, ts.year, minutes), []).append((total, ts))
    got = {(r.gh_id, r.year, r.minutes): r for r in intensity_maxima(
        spark.createDataFrame([(*k, v) for k, v in rain.items()], "gh_id string, ts timestamp, value double")).collect()}
    assert got.keys() == want.keys()
    for key, windows in want.items():
        top = max(total for total, _ in windows)
        assert abs(got[key].max_total - top) < 1e-9
        assert got[key].start_ts == min(ts for total, ts in windows if total >= top - 1e-6)


def far(x, y, u, v):
    x, y, u, v = map(math.radians, (x, y, u, v))
    return 6371 * 2 * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))


def test_rain_map_equals_weighing_all_stations(spark):
    rng = random.Random(4)
    places = {i: (rng.uniform(12, 19), rng.uniform(48.5, 51.1)) for i in range(1, 30)}
    places |= {30: (15.0, 50.0), 31: (15.0, 50.0), 32: (14.9, 49.0), 33: (15.1, 49.0)}  # at a grid point, and equally far from one
    registry = [(i, f"W{i}", f"G{i}", "", *p, 0.0) for i, p in places.items()] + [(99, "W", "G1", "", 0.0, 0.0, 0.0)]
    days = [datetime(2024, 1, d) for d in (1, 2, 3)]
    rain = {(i, days[0]): rng.random() for i in places} | {(i, days[1]): rng.random() for i in list(places)[::5]} | {(7, days[2]): 3.0}
    found = rain_map(
        spark.createDataFrame([(f"G{i}", ts, v) for (i, ts), v in rain.items()], "gh_id string, ts timestamp, value double"),
        spark.createDataFrame(registry, "id long, wsi string, gh_id string, full_name string, x double, y double, elevation double")).collect()
    assert len(found) == 3 * 71 * 27 == len({(r.ts, r.x10, r.y10) for r in found})
    for r in found:
        near = sorted((round(far(*places[i], r.x10 / 10, r.y10 / 10), 6), i, v) for (i, ts), v in rain.items() if ts == r.ts)[:10]
        exact = [v for km, _, v in near if km == 0]
        weights = [(1.0, v) for v in exact] or [(km ** -2, v) for km, _, v in near]
        assert r.n_stations == len(near) and abs(r.nearest_km - near[0][0]) < 1e-3
        assert abs(r.rain - sum(w * v for w, v in weights) / sum(w for w, _ in weights)) < 1e-6
