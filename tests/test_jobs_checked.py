"""Jobs without SQL beside them, checked by brute force, round trips or error bounds."""

import json
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import duck
from transitlake.operators.clusters import stop_clusters
from transitlake.plans import messages, positions, sketches


def test_approx_distinct_within_bound(spark, sf001):
    got = {(r.service_date, r.transport): r.vehicles for r in sketches.approx_distinct_vehicles(spark, sf001).collect()}
    want = duck(sf001).execute("""SELECT CAST(timezone('UTC', timestamp) AS DATE), transport, count(DISTINCT vehicle_number)
                                  FROM silver_gps GROUP BY ALL""").fetchall()
    assert len(got) == len(want)
    for d, t, n in want:
        assert (got[(d, t)] == 0) if n == 0 else abs(got[(d, t)] - n) <= 0.05 * n


def test_approx_quantiles_rank_bounds(spark, odd):
    got = {(r.transport, r.route): r for r in sketches.approx_delay_quantiles(spark, odd).collect()}
    rows = duck(odd).execute("SELECT transport, route, delay_seconds FROM silver_gps WHERE delay_seconds IS NOT NULL").fetchall()
    groups = {}
    for t, r, d in rows:
        groups.setdefault((t, r), []).append(d)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values = np.sort(np.array(values))
        n = len(values)
        assert got[key].rows == n
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[key], field)
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            target = math.ceil(q * n)
            assert hi >= lo and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters(spark, sf001):
    got = {(r.transport, r.route): r for r in sketches.heavy_hitter_routes(spark, sf001).collect()}
    counts = duck(sf001).execute("SELECT transport, route, count(*) FROM silver_gps GROUP BY ALL").fetchall()
    total = sum(c for _, _, c in counts)
    for t, r, c in counts:
        if c >= 0.05 * total:
            assert abs(got[(t, r)].observations - c) <= 0.01 * total
        if c < 0.04 * total:
            assert (t, r) not in got


def test_sample_is_repeatable_and_sized(spark, sf001):
    a = sketches.sample_observations(spark, sf001)
    b = sketches.sample_observations(spark, sf001)
    n = duck(sf001).execute("SELECT count(*) FROM silver_gps").fetchone()[0]
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ewkt_text_rounds_exact_float(spark, sf001):
    got = {(r.message_id, r.line_no): r.ewkt for r in positions.make_points_ewkt(spark, sf001).collect()}
    rows = duck(sf001).execute("SELECT message_id, line_no, longitude, latitude FROM silver_gps").fetchall()

    def text(v):
        return str(Decimal(float(np.float32(v))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))

    for mid, line, lon, lat in rows:
        want = None if lon is None or lat is None else f"SRID=4326;POINT({text(lon)} {text(lat)})"
        assert got[(mid, line)] == want.replace("-0.000000", "0.000000") if want else got[(mid, line)] is None


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(a)))


def test_stop_clusters_by_brute_force(spark):
    rnd = random.Random(3)
    # Made-up standing positions: three stops with noise, one chain, and loose points.
    pts = []
    for lon0, lat0, n in ((25.28, 54.68, 40), (25.30, 54.69, 25), (25.31, 54.70, 10)):
        pts += [(lon0 + rnd.gauss(0, 0.00008), lat0 + rnd.gauss(0, 0.00005)) for _ in range(n)]
    pts += [(25.25 + i * 0.0003, 54.66) for i in range(30)]
    pts += [(25.2 + rnd.random() / 10, 54.6 + rnd.random() / 10) for _ in range(50)]
    rows = [(float(np.float32(x)), float(np.float32(y)), 0, rnd.choice([1, 2, 3])) for x, y in pts]
    df = spark.createDataFrame(rows, "longitude float, latitude float, speed int, vehicle_number int")
    got = sorted((r.anchor_lon, r.anchor_lat, r.points) for r in stop_clusters(df).collect())
    uniq = sorted({(float(np.float32(x)), float(np.float32(y))) for x, y, _, _ in rows})
    parent = list(range(len(uniq)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(uniq)):
        for j in range(i + 1, len(uniq)):
            if _haversine(uniq[i][1], uniq[i][0], uniq[j][1], uniq[j][0]) <= 25:
                parent[find(i)] = find(j)
    comps = {}
    for i in range(len(uniq)):
        comps.setdefault(find(i), []).append(uniq[i])
    want = sorted((min(c)[0], min(c)[1], len(c)) for c in comps.values() if len(c) >= 20)
    assert got == want
    assert len(want) == 3


def test_late_and_duplicate_messages_run(spark, odd):
    assert messages.late_messages(spark, odd).count() >= 0
    assert messages.duplicate_messages(spark, odd).where("copies < 2").count() == 0


def test_fix_times_against_the_time_zone_database(spark, sf001):
    import datetime as dt
    from zoneinfo import ZoneInfo

    from transitlake.operators.movement import fix_timestamps
    from transitlake.sources.tables import read_table

    city = ZoneInfo("Europe/Vilnius")
    got = {(r.message_id, r.line_no): r.fix_time for r in fix_timestamps(read_table(spark, sf001, "silver_gps")).collect()}
    rows = duck(sf001).execute(
        "SELECT message_id, line_no, timestamp, measurement_time FROM silver_gps WHERE measurement_time IS NOT NULL"
    ).fetchall()
    assert set(got) == {(mid, line) for mid, line, _, _ in rows}
    for mid, line, ts, m in rows:
        ts = ts.astimezone(dt.timezone.utc)
        best = None
        if 0 <= m < 86400:
            today = ts.astimezone(city).date()
            for day in (today, today - dt.timedelta(days=1)):
                for fold in (0, 1):
                    local = dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=m)
                    t = local.replace(tzinfo=city, fold=fold).astimezone(dt.timezone.utc)
                    if t.astimezone(city).replace(tzinfo=None) != local:
                        continue
                    if ts - dt.timedelta(days=1) <= t <= ts and (best is None or t > best):
                        best = t
        want = best.replace(tzinfo=None) if best else None
        assert got[(mid, line)] == want, (mid, line, ts, m)


def test_route_shapes_follow_their_routes(spark, sf001):
    from pyspark.sql import functions as F

    from transitlake.plans import spatial

    shapes = spatial.route_shape_inference(spark, sf001)
    rows = shapes.collect()
    assert rows and all(r.vertices == len(r.path) and r.length_m > 0 for r in rows if r.vertices > 1)
    for r in rows:
        assert [v.seq for v in r.path] == list(range(1, len(r.path) + 1))
    # Every vertex is the mean of observations of its own route direction within about 50 m.
    vertices = shapes.select("transport", "route", "direction_type", F.explode("path").alias("v"))
    located = spark.read.parquet(f"{sf001}/silver_gps.parquet").where("longitude <> 0 AND latitude <> 0")
    near = vertices.join(located, ["transport", "route", "direction_type"]).where(
        (F.abs(F.col("v.lon") - F.col("longitude")) < 0.0015) & (F.abs(F.col("v.lat") - F.col("latitude")) < 0.0008)
    ).select("transport", "route", "direction_type", "v.seq").distinct().count()
    assert near == vertices.count()


def test_route_shapes_do_not_depend_on_the_amount_of_data(spark, sf001):
    from transitlake.operators.shapes import route_shapes

    silver = spark.read.parquet(f"{sf001}/silver_gps.parquet")
    once, thrice = (
        {(r.transport, r.route, r.direction_type): r.vertices for r in route_shapes(rows).collect()}
        for rows in (silver, silver.unionByName(silver).unionByName(silver))
    )
    assert once and once == thrice


def test_sample_does_not_depend_on_splits(spark, sf001):
    from transitlake.operators.sketches import sample_observations

    silver = spark.read.parquet(f"{sf001}/silver_gps.parquet")
    few, many = (sorted(map(str, sample_observations(silver.repartition(n)).collect())) for n in (2, 6))
    rows = silver.count()
    assert few == many and abs(len(few) - 0.01 * rows) <= 4 * (0.0099 * rows) ** 0.5 + 1


def test_copies_of_one_line_are_drawn_apart(spark, sf001):
    from transitlake.operators.sketches import sample_observations

    line = spark.read.parquet(f"{sf001}/silver_gps.parquet").limit(1).cache()
    copies = line.crossJoin(spark.range(100_000)).drop("id")
    for seed in range(3):
        assert abs(sample_observations(copies, seed=seed).count() - 1000) <= 4 * 990**0.5


def test_one_row_near_the_pole_changes_no_other_result(spark, sf001):
    from transitlake.operators.shapes import route_shapes
    from transitlake.operators.spatial import bunching_pairs

    silver = spark.read.parquet(f"{sf001}/silver_gps.parquet")
    polar = silver.limit(1).withColumns({"latitude": F.lit(89.9).cast("float"), "route": F.lit("pole"), "vehicle_number": F.lit(1)})
    for job in (bunching_pairs, route_shapes):
        plain, more = (sorted(map(str, job(rows).where("route != 'pole'").collect())) for rows in (silver, silver.unionByName(polar)))
        assert plain == more


@pytest.mark.parametrize("lon,lat", [(25.28, 54.69), (-0.001, -0.001), (-70.5, -33.4)])
def test_bunching_pairs_by_brute_force(spark, lon, lat):
    from transitlake.functions.geo import haversine_m
    from transitlake.operators.spatial import bunching_pairs

    # Made-up positions some hundred metres around a place, with copies, missing keys and two positions for some vehicles.
    rnd = random.Random(7)
    rows = [(at, "bus", rnd.choice(["1", "2", None]), "a", rnd.choice([None, *range(40)]), lon + rnd.uniform(-0.01, 0.01), lat + rnd.uniform(-0.005, 0.005))
            for at in (0, 60) for _ in range(150)]
    silver = spark.createDataFrame(
        rows + rows[:20] + [(0, "bus", "1", "a", 50, None, lat), (0, "bus", "1", "a", 51, 0.0, 0.0)],
        "at long, transport string, route string, direction_type string, vehicle_number int, longitude double, latitude double",
    ).select(F.timestamp_seconds("at").alias("timestamp"), "*").drop("at")
    keys = ["timestamp", "transport", "route", "direction_type"]
    place = lambda s: silver.select(*keys, F.col("vehicle_number").alias(f"vehicle_{s}"), F.col("longitude").alias(f"x_{s}"), F.col("latitude").alias(f"y_{s}"))
    apart = haversine_m(F.col("y_a"), F.col("x_a"), F.col("y_b"), F.col("x_b"))
    all_pairs = place("a").where("x_a != 0").join(place("b").where("x_b != 0"), keys).where("vehicle_a < vehicle_b")
    want = all_pairs.groupBy(*keys, "vehicle_a", "vehicle_b").agg(F.min(apart).alias("distance_m")).where("distance_m <= 150")
    got = sorted(tuple(r) for r in bunching_pairs(silver).collect())
    assert len(got) > 50
    assert got == sorted(tuple(r) for r in want.collect())


def test_map_drift_by_brute_force(spark):
    from transitlake.functions.geo import haversine_m
    from transitlake.operators.drift import map_drift

    # Made-up times close to each other and to full hours, exactly the tolerance apart for some, with copies and missing values.
    rnd = random.Random(11)
    place = lambda: (25.2 + rnd.random() / 10, 54.6 + rnd.random() / 10)
    moment = lambda: rnd.choice([0.0, 3600.0, 7200.0]) + rnd.choice([-600, -1, -0.5, 0, 0.5, 600, rnd.uniform(-1500, 1500)])
    seen = [(rnd.choice([1, 2, 3, None]), moment(), *rnd.choice([*[place()] * 4, (0.0, 0.0), (None, 54.6)])) for _ in range(80)]
    seen += seen[:20] + [(v, t, *place()) for v, t, _, _ in seen[:20]]
    silver = spark.createDataFrame(seen, "vehicle_number int, at double, longitude double, latitude double")
    given = [(i // 2, rnd.choice([1, 2, 3, 4, None]), moment(), *rnd.choice([*[place()] * 4, (0.0, 0.0), (None, None)])) for i in range(200)]
    points = spark.createDataFrame(given, "id long, vehicle_id int, at double, x double, y double")
    silver, points = (df.withColumn("timestamp", F.timestamp_seconds("at")).drop("at") for df in (silver, points))

    usable = silver.where("longitude is not null and latitude is not null and longitude != 0").withColumnRenamed("timestamp", "observed_at")
    age = F.unix_micros("timestamp") - F.unix_micros("observed_at")
    near = points.withColumn("n", F.monotonically_increasing_id()).join(usable, (F.col("vehicle_id") == F.col("vehicle_number")) & age.between(0, 600_000_000), "left")
    apart = F.when(F.col("x") != 0, haversine_m(F.col("latitude"), F.col("longitude"), F.col("y"), F.col("x")))
    best = near.withColumn("drift_m", apart).groupBy("n", "id", "vehicle_id").agg(F.max("observed_at").alias("observed_at"), F.collect_list(F.struct("observed_at", "drift_m")).alias("all"))
    want = best.select("id", "vehicle_id", "observed_at", F.expr("array_min(transform(filter(all, a -> a.observed_at = observed_at), a -> a.drift_m))").alias("drift_m"))
    got = sorted(map(str, map_drift(points, silver).collect()))
    assert len(got) == 200 and sum("drift_m=None" not in r for r in got) > 50
    assert got == sorted(map(str, want.collect()))
