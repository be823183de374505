"""Visits, travel between submissions and the public grid against plain Python (small rows made up for the tests)."""

import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.conftest import norm
from titikcek.plans import tiles, visits

START = datetime(2026, 1, 5)
BREAK = timedelta(minutes=15)


def metres(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_visits_match_a_walk_through_the_log(spark):
    rng = random.Random(4)
    who = lambda: (rng.choice(["u", "v"]), rng.choice(["a", "b"]))
    at = lambda: START + timedelta(minutes=rng.randrange(3000))
    place = lambda: rng.choice([(None, None), (200.0, 1.0), (float("nan"), 1.0), *[(104 + rng.random(), -5 + rng.random())] * 6])
    track = [(k, *who(), *place(), at()) for k in range(600)]
    track += [(1000 + k, "hot", "a", *place(), START + timedelta(minutes=10 * k)) for k in range(60)]  # one visit over ten hours
    track += [(2000, "gap", "a", 104.0, -5.0, START), (2001, "gap", "a", 104.0, -5.0, START + BREAK), (2002, "gap", "a", None, None, START + 2 * BREAK + timedelta(microseconds=1))]
    subs = [(k, *who(), at()) for k in range(300)] + [(900, "gap", "a", START + 2 * BREAK), (901, "hot", "a", START)]
    got = visits.count_submissions(
        visits.visits(spark.createDataFrame(track + track[:50], "fix_id long, gc_username string, idsbr string, longitude double, latitude double, fixed_at timestamp")),
        spark.createDataFrame(subs, "submission_id long, gc_username string, idsbr string, submitted_at timestamp")).collect()
    groups = defaultdict(list)
    for k, u, b, lon, lat, t in track:
        groups[u, b].append((t, k, (lon, lat) if lon and -180 <= lon <= 180 else None))
    want = {}
    for key, fixes in groups.items():
        split = []
        for fix in sorted(fixes, key=lambda f: f[:2]):
            if not split or fix[0] - split[-1][-1][0] > BREAK:
                split.append([])
            split[-1].append(fix)
        for visit in split:
            way = [p for *_, p in visit if p]
            first, last = visit[0][0], visit[-1][0]
            want[*key, first] = (last, len(visit), pytest.approx(sum(map(metres, way, way[1:]))), sum((u, b) == key and first <= t <= last + BREAK for _, u, b, t in subs))
    assert len(got) == len(want) and {(r.gc_username, r.idsbr, r.visit_start): (r.visit_end, r.fix_count, r.path_m, r.submission_count) for r in got} == want
    assert want["gap", "a", START][3] == 1 and want["hot", "a", START][1] == 60


def test_visits_match_the_reference_sql(spark, sf001, duck):
    bag = lambda rows: sorted(tuple(norm(v) for v in r[:5]) + (r[6], r[5]) for r in rows)
    got, want = bag(visits.field_visits(spark, sf001).collect()), bag(duck.sql(visits.FIELD_VISITS_SQL).fetchall())
    assert [r[:6] for r in got] == [r[:6] for r in want]
    assert [r[6] for r in got] == pytest.approx([r[6] for r in want], abs=1e-3)


def test_fast_travel_matches_a_walk_through_the_submissions(spark):
    rng = random.Random(5)
    subs = [(rng.choice(["u", "v", None]), START + timedelta(seconds=rng.randrange(400) * 450.5), k, 104 + rng.random(), -5.0) for k in range(400)]
    got = visits.too_fast(spark.createDataFrame(subs, "gc_username string, submitted_at timestamp, submission_id long, lon double, lat double")).collect()
    want = {}
    for user in ("u", "v", None):
        own = sorted(s[1:] for s in subs if s[0] == user)
        for a, b in zip(own, own[1:]):
            elapsed, far = (b[0] - a[0]).total_seconds(), metres(a[2:], b[2:])
            if far > 1000 + elapsed / 3600 * 100_000:
                want[a[1]] = (user, b[1], elapsed, pytest.approx(far))
    assert 0 < len(want) < 397 and len(got) == len(want)
    assert {r.from_submission_id: (r.gc_username, r.to_submission_id, r.elapsed_s, r.distance_m) for r in got} == want


def plain_cells(points, z=0, x=0, y=0):
    """Cells from the top down, for points given by their deepest tiles."""
    quarters = defaultdict(list)
    for p in points:
        quarters[p[1] >> (13 - z), p[2] >> (13 - z)].append(p) if z < 14 else None
    if quarters and all(len({p[0] for p in q}) >= 10 for q in quarters.values()):
        return {k: v for (qx, qy), q in quarters.items() for k, v in plain_cells(q, z + 1, qx, qy).items()}
    return {(z, x, y): len({p[0] for p in points})}


def test_public_cells_match_the_division_from_the_top(spark):
    rng = random.Random(6)
    near = lambda c, r: (c[0] + r * rng.random(), c[1] + r * rng.random())
    rows = [(f"b{rng.randrange(900)}", *near(c, r)) for c, r in (((104, -5), 1e-4), ((105, -4), 0.5), ((-70, 60), 9)) for _ in range(700)]
    odd = [(None, 10.0, 10.0), ("x", 180.0, 0.0), ("x", 0.0, 86.0), ("x", None, 1.0)]
    schema = "idsbr string, lon double, lat double"
    deepest = []
    for b, lon, lat in rows:
        p = math.radians(lat)
        deepest.append((b, math.floor(2 ** 14 * (lon + 180) / 360), math.floor(2 ** 14 * (1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2)))
    got = tiles.public_cells(spark.createDataFrame(rows + rows[:99] + odd, schema))
    want = plain_cells(deepest)
    assert len(want) > 10 and {(r.z, r.tile_x, r.tile_y): r.business_count for r in got.collect()} == want
    assert tiles.public_cells(spark.createDataFrame([(f"b{k % 9}", 104.0 + k, -5.0) for k in range(40)], schema)).collect() == []


def test_outline_of_a_tile(spark):
    text = spark.createDataFrame([(1, 1, 0)], "z int, tile_x long, tile_y long").select(tiles.tile_outline()).first()[0]
    (ring,) = json.loads(text)["coordinates"]
    assert [[round(v, 6) for v in p] for p in ring] == [[0, 0], [180, 0], [180, 85.051129], [0, 85.051129], [0, 0]]
