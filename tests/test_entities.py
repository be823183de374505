"""Near-duplicate pairs and entity groups on small made-up registers, against brute force."""

import math
import random
import tempfile

from tests.conftest import write_parquet
from titikcek.operators.graph import connected_components
from titikcek.operators.proximity import near_pairs, points_in_cubes
from titikcek.plans import entities
from titikcek.schema import REGISTER_COLUMNS, REGISTER_SCHEMA


def _row(idsbr, name, lon, lat, company=None):
    r = dict.fromkeys(REGISTER_COLUMNS)
    r.update(idsbr=idsbr, nama_usaha=name, longitude_gc=lon, latitude_gc=lat, perusahaan_id=company)
    return tuple(r[c] for c in REGISTER_COLUMNS)


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(min(1.0, max(0.0, a))))


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(3)
    names = ["Toko Maju", "TOKO  MAJU ", "Warung Sari", "ｗａｒｕｎｇ sari", "Bengkel"]
    rows = []
    for i in range(300):
        lon = 105.0 + rnd.randint(0, 40) * 0.0002
        lat = -5.0 + rnd.randint(0, 40) * 0.0002
        rows.append(_row(f"{i:04d}", rnd.choice(names), f"{lon:.6f}", f"{lat:.6f}".replace(".", ",") if i % 7 == 0 else f"{lat:.6f}"))
    folder = tempfile.mkdtemp(prefix="titikcek-dups-")
    write_parquet(spark, rows, REGISTER_SCHEMA, folder, "biz_register")
    got = {(r.idsbr_a, r.idsbr_b): (r.name_key, r.min_distance_m)
           for r in entities.near_duplicate_businesses(spark, folder).collect()}

    def key(n):
        import unicodedata
        return " ".join(unicodedata.normalize("NFKC", n).upper().split())

    pts = [(r[0], key(r[1]), float(r[29 + 1].replace(",", ".")), float(r[29].replace(",", "."))) for r in rows]
    expected = {}
    for a in pts:
        for b in pts:
            if a[0] < b[0] and a[1] == b[1]:
                d = _hav(a[2], a[3], b[2], b[3])
                if d <= 50:
                    cur = expected.get((a[0], b[0]))
                    expected[(a[0], b[0])] = (a[1], d if cur is None else min(cur[1], d))
    assert set(got) == set(expected)
    for k, (name, d) in expected.items():
        assert got[k][0] == name and abs(got[k][1] - d) < 1e-6


def test_connected_components_chain(spark):
    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(30)] + [("x", "y"), ("z", "y")], "src string, dst string")
    comps = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(comps[str(i)] == "0" for i in range(31))
    assert comps["x"] == comps["y"] == comps["z"] == "x"


def test_entity_groups_link_company_and_names(spark):
    rows = [_row("a1", "Alpha", "105.0", "-5.0", "C1"), _row("a2", "Beta", "106.0", "-6.0", "C1"),
            _row("a3", "Beta", "106.0001", "-6.0001"), _row("a4", "Gamma", "107", "-7"),
            _row("a5", "Delta", "107", "-7", "")]
    folder = tempfile.mkdtemp(prefix="titikcek-groups-")
    write_parquet(spark, rows, REGISTER_SCHEMA, folder, "biz_register")
    got = sorted(tuple(r) for r in entities.business_entity_groups(spark, folder).collect())
    assert got == [("a1", "a1", 3), ("a2", "a1", 3), ("a3", "a1", 3)]


def test_density_clusters_match_brute_force(spark):
    from titikcek.operators.clustering import density_clusters

    rnd = random.Random(11)
    pts = []
    for c, (x0, y0) in enumerate([(105.0, -5.0), (105.02, -5.0), (105.5, -5.5)]):
        for i in range(12 if c < 2 else 4):
            pts.append((f"b{c}{i:02d}", x0 + rnd.uniform(-0.004, 0.004), y0 + rnd.uniform(-0.004, 0.004)))
    pts += [(f"s{i}", 104 + rnd.random(), -4 - rnd.random()) for i in range(30)]
    df = spark.createDataFrame(pts, "idsbr string, lon double, lat double")
    got = {(r.idsbr, r.lon, r.lat): (r.cluster_id, r.cluster_size)
           for r in density_clusters(df, "idsbr", 500.0, 5).collect()}
    n = len(pts)
    near = [[j for j in range(n) if _hav(pts[i][1], pts[i][2], pts[j][1], pts[j][2]) <= 500] for i in range(n)]
    core = [i for i in range(n) if len(near[i]) >= 5]
    parent = {i: i for i in core}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in core:
        for j in near[i]:
            if j in parent:
                parent[find(i)] = find(j)
    groups = {}
    for i in core:
        groups.setdefault(find(i), []).append(i)
    expected = {}
    for members in groups.values():
        cid = min(pts[i][0] for i in members)
        for i in members:
            expected[pts[i]] = (cid, len(members))
    assert got == expected


def test_crowded_places_cluster_without_listing_their_pairs(spark):
    """30,000 positions within 400 metres have 450 million pairs."""
    from titikcek.operators.clustering import density_clusters

    rnd = random.Random(4)
    pts = [(f"{i:05d}", 105 + rnd.uniform(0, 0.0025), -5 + rnd.uniform(0, 0.0025)) for i in range(30000)] + [("alone", 105.1, -5.0)]
    got = density_clusters(spark.createDataFrame(pts, "id string, lon double, lat double"), "id", 500.0, 5)
    assert [tuple(r) for r in got.groupBy("cluster_id", "cluster_size").count().collect()] == [("00000", 30000, 30000)]


def test_groups_about_a_radius_apart_join_if_any_two_points_are_near(spark):
    from titikcek.operators.clustering import density_clusters

    rnd, groups = random.Random(6), []
    for g in range(80):
        lon, lat = (100 + g * 0.1, rnd.uniform(-50, 50)) if g % 4 else (180.0, -60 + g)
        turn, apart, wide = rnd.uniform(0, 6.3), rnd.uniform(560, 800), 111195 * math.cos(math.radians(lat))
        pts = []
        for i in range(60):
            r, t = 130 * math.sqrt(rnd.random()), rnd.uniform(0, 6.3)
            x, y = r * math.cos(t) + (i % 2) * apart * math.cos(turn), r * math.sin(t) + (i % 2) * apart * math.sin(turn)
            pts.append((f"{g:02d}-{i:02d}", (lon + x / wide + 180) % 360 - 180, lat + y / 111195))
        groups.append(pts)
    df = spark.createDataFrame([p for pts in groups for p in pts], "id string, lon double, lat double")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in density_clusters(df, "id", 500.0, 5).collect()}
    joined = 0
    for pts in groups:
        one = any(_hav(*a[1:], *b[1:]) <= 500 for a in pts[::2] for b in pts[1::2])
        joined += one
        for i, p in enumerate(pts):
            assert got[p[0]] == ((pts[0][0], 60) if one else (pts[i % 2][0], 30))
    assert 10 < joined < 70


def test_near_pairs_at_the_date_line_and_the_poles(spark):
    rnd = random.Random(5)
    pts = [(f"d{i:03d}", "k", rnd.choice([-180.0, 180.0, 179.9995, -179.9996]), rnd.choice([0.0, 60.0]) + rnd.randint(0, 5) * 0.0002) for i in range(40)]
    pts += [(f"p{i:03d}", "k", rnd.uniform(-180, 180), rnd.choice([-1, 1]) * (90 - rnd.randint(0, 6) * 0.0001)) for i in range(60)]
    pts += [("d001", "k", 10.0, 10.0), ("x", "k", 10.0, 10.0), ("x", None, 10.0, 10.0), ("y", "other", 10.0, 10.0)]
    got = {(r.id_a, r.id_b): r.min_distance_m for r in near_pairs(spark.createDataFrame(pts, "id string, k string, lon double, lat double"), "k", "id", 50.0).collect()}
    expected = {}
    for a in pts:
        for b in pts:
            d = _hav(a[2], a[3], b[2], b[3])
            if a[0] < b[0] and a[1] is not None and a[1] == b[1] and d <= 50:
                expected[a[0], b[0]] = min(d, expected.get((a[0], b[0]), d))
    assert got.keys() == expected.keys() and ("d001", "x") in got
    assert all(math.isclose(got[k], expected[k], abs_tol=1e-6) for k in got)


def test_most_points_are_compared_in_their_own_cube_only(spark):
    """A point goes to an adjacent cube only if it is near it, so the pairs of a register take hardly more rows than it has."""
    rnd = random.Random(8)
    pts = spark.createDataFrame([(f"{i:05d}", "k", rnd.uniform(100, 110), rnd.uniform(-10, 0)) for i in range(4000)],
                                "id string, key string, lon double, lat double")
    placed = points_in_cubes(pts, 50.0)
    assert placed.where("own").count() == 4000 and placed.count() < 8000


def test_a_shared_position_is_one_place_of_its_weight(spark):
    from titikcek.operators.clustering import density_clusters

    pts = [(f"a{i:04d}", 0.0, 0.0) for i in range(3000)] + [("b1", 0.001, -0.0), ("b1", 0.001, 0.0), ("c1", 5.0, 5.0), ("c2", 5.0, 5.0)]
    got = density_clusters(spark.createDataFrame(pts, "id string, lon double, lat double"), "id", 500.0, 5).collect()
    assert len(got) == 3001 and {(r.cluster_id, r.cluster_size) for r in got} == {("a0000", 3001)}
