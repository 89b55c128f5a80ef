"""Service areas against a plain hull of all positions."""

from fractions import Fraction

from transitlake.operators.service_area import SQUARE_DEGREE_KM2, route_service_area


def plain_hull(points):
    """Gift wrapping in exact arithmetic, from the westernmost point counter-clockwise."""
    points = sorted({(Fraction(x), Fraction(y)) for x, y in points})
    hull, here = [], points[0]
    while not hull or here != hull[0]:
        hull.append(here)
        ahead = None
        for p in points:
            if p == here:
                continue
            turn = 0 if ahead is None else (ahead[0] - here[0]) * (p[1] - here[1]) - (ahead[1] - here[1]) * (p[0] - here[0])
            far = lambda q: (q[0] - here[0]) ** 2 + (q[1] - here[1]) ** 2
            if ahead is None or turn < 0 or turn == 0 and far(p) > far(ahead):
                ahead = p
        if ahead is None:
            break
        here = ahead
    return hull


def test_areas_equal_plain_hulls(spark, odd):
    silver = spark.read.parquet(f"{odd}/silver_gps.parquet").select("transport", "route", "longitude", "latitude")
    made = {
        "one": [(25.0, 54.0)] * 3, "line": [(25.0 + i / 8, 54.0 + i / 4) for i in range(5)], "upright": [(25.0, 54.0 + i) for i in range(3)],
        "square": [(25.0 + i / 4, 54.0 + j / 4) for i in range(5) for j in range(5)], "none": [(0.0, 0.0), (None, 54.0)],
    }
    extra = spark.createDataFrame([("Autobusai", k, x, y) for k, v in made.items() for x, y in v], "transport string, route string, longitude float, latitude float")
    rows = silver.unionByName(extra)
    places = {}
    for r in rows.distinct().collect():
        if None not in tuple(r) and (r.longitude, r.latitude) != (0, 0):
            places.setdefault((r.transport, r.route), []).append((r.longitude, r.latitude))
    found = {(r.transport, r.route): r for r in route_service_area(rows).collect()}
    assert found.keys() == places.keys()
    for key, points in places.items():
        hull = plain_hull(points)
        assert [(c.longitude, c.latitude) for c in found[key].hull] == hull, key
        twice = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(hull, hull[1:] + hull[:1]))
        assert abs(found[key].area_km2 - float(twice / 2) * SQUARE_DEGREE_KM2) < 1e-6
