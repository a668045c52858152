"""Tests for boundary parsing, point-in-polygon joins, polygon repair and distances."""

import itertools
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from kerbside.functions import projections
from kerbside.functions.polygons import GEOJSON_SQL
from kerbside.operators import dimensions, geography, repair, snapping
from kerbside.sources import boundaries
from tests.support import assert_rows, evaluate, create_df, collect_rows

STOPS_SCHEMA = "stop_id string, stop_name string, stop_lat double, stop_lon double"
SHAPE_POINTS_SCHEMA = "shape_id string, shape_pt_lat double, shape_pt_lon double, shape_pt_sequence string"


def box(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def create_areas_df(spark, **rings_by_name):
    features = [
        (feature_id, name, None, json.dumps({"type": "Polygon", "coordinates": rings}))
        for feature_id, (name, rings) in enumerate(rings_by_name.items())
    ]
    return boundaries.named_polygons(create_df(spark, "area_features", features))


def assign_points_to_areas(spark, areas_df, **points):
    stops_df = create_df(
        spark,
        STOPS_SCHEMA,
        [(name, None, lat, lon) for name, (lon, lat) in points.items()],
    )
    return set(
        collect_rows(dimensions.dim_stops(stops_df, areas_df), "stop_id", "lga_name")
    )


def test_point_in_polygon_handles_holes_overlaps_and_boundaries(spark):
    areas_df = create_areas_df(
        spark,
        Holed=[box(10, 10, 10.01, 10.01), box(10.002, 10.002, 10.004, 10.004)],
        Clockwise=[box(10.008, 10.008, 10.02, 10.02)[::-1]],
        Open=[box(20, 0, 21, 1)[:-1]],
    )
    inside = {"one": (10.001, 10.005), "two": (10.009, 10.009), "open": (20.5, 0.5)}
    inside |= {"under_corner": (10.002, 10.001)}
    outside = {"hole": (10.003, 10.003), "far": (0, 0), "absurd": (1e300, -1e300)}
    outside |= {
        "corner": (10, 10),
        "west": (10, 10.005),
        "east": (21, 0.5),
        "equator": (20.5, 0),
    }
    assert assign_points_to_areas(
        spark, areas_df, **inside, **outside, unlocated=(None, 10)
    ) == {
        ("one", "Holed"),
        ("under_corner", "Holed"),
        ("two", "Holed"),
        ("two", "Clockwise"),
        ("open", "Open"),
        *((name, "Other") for name in outside),
    }


def test_edges_are_great_circles(spark):
    areas_df = create_areas_df(
        spark, Strip=[box(136, -35, 137, -34.9)], Vast=[box(-60, 10, 60, 40)]
    )
    points = {
        "south": (136.5, -35.0005),
        "north": (136.5, -34.9005),
        "high": (0, 55),
        "low": (0, 15),
    }
    expected = {
        ("south", "Strip"),
        ("north", "Other"),
        ("high", "Vast"),
        ("low", "Other"),
    }
    assert assign_points_to_areas(spark, areas_df, **points) == expected


def test_drops_malformed_geometries_and_falls_back_to_full_name(spark):
    # Synthetic geometries, deliberately corrupted for this test.
    coordinates = [
        "[[[0,0,9],[1,0],[1,1],[0,0]]]",
        "[[[0],[1,0]]]",
        '[[["0","0"]]]',
        "[[0,0]]",
        "[null]",
    ]
    features = [
        (i, None, "CITY OF X", f'{{"type":"Polygon","coordinates":{coords_json}}}')
        for i, coords_json in enumerate(coordinates)
    ]
    areas_df = boundaries.named_polygons(create_df(spark, "area_features", features))
    assert_rows(
        boundaries.describe_areas(areas_df),
        [(0, "City Of X", 1, 4, 0.0, 1.0, 0.0, 1.0)],
    )


def test_converts_projected_coordinates_to_lon_lat(spark):
    # The first case is Flinders Peak, the worked example in the GDA94 technical manual.
    cases = {
        (273741.297, 5796489.777, "urn:ogc:def:crs:EPSG::28355"): (
            144.42486789,
            -37.95103342,
        ),
        (500000.0, 0.0, "EPSG:32631"): (3.0, 0.0),
        (20037508.342789244, 20037508.342789244, "EPSG:3857"): (180.0, 85.05112878),
        (138.5, -35.0, "urn:ogc:def:crs:OGC:1.3:CRS84"): (138.5, -35.0),
        (138.5, -35.0, None): (138.5, -35.0),
    }
    lon_lat = projections.to_lon_lat(
        col("x"), col("y"), projections.parse_epsg_code(col("crs"))
    )
    inputs = [*cases, (1.0, 1.0, "EPSG:27700")]
    *actual, unsupported = evaluate(
        spark, "x double, y double, crs string", inputs, lon_lat
    )
    assert [(p["lon"], p["lat"]) for p in actual] == [
        pytest.approx(p, abs=1e-7) for p in cases.values()
    ]
    assert unsupported is None


def test_assigns_stops_to_projected_areas_with_and_without_repair(spark, tmp_path):
    geometry = {
        "type": "Polygon",
        "coordinates": [box(280000, 6130000, 281000, 6131000)],
    }
    collection = {
        "crs": {"type": "name", "properties": {"name": "EPSG:7854"}},
        "features": [
            {"properties": {"abbname": "TOWN"}, "geometry": geometry},
            {"properties": {"abbname": "NOWHERE"}, "geometry": None},
        ],
    }
    (tmp_path / "areas.geojson").write_text(json.dumps(collection, indent=1))
    features_df = boundaries.read_feature_collections(
        spark, str(tmp_path / "areas.geojson")
    )
    unrepaired_df = boundaries.named_polygons(features_df)
    for areas_df in map(
        dimensions.dim_areas, (unrepaired_df, repair.repair_areas(unrepaired_df))
    ):
        assert assign_points_to_areas(spark, areas_df, stop=(138.596, -34.943)) == {
            ("stop", "Town")
        }
    missing_crs_df = create_areas_df(
        spark, Metres=geometry["coordinates"], Degrees=[box(1, 1, 2, 2)]
    )
    assert collect_rows(dimensions.find_invalid_areas(missing_crs_df), "lga_name") == [
        ("Metres",)
    ]


def signed_area(ring):
    translated = [(x - ring[0][0], y - ring[0][1]) for x, y in ring]
    return sum(
        x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in itertools.pairwise(translated)
    )


def contains_point(rings, x, y):
    edges = [edge for ring in rings for edge in itertools.pairwise(ring)]
    return (
        sum(
            (y1 > y) != (y2 > y) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)
            for (x1, y1), (x2, y2) in edges
        )
        % 2
    )


def segments_intersect(segment_a, segment_b):
    return all(
        signed_area([*edge, endpoints[0], edge[0]])
        * signed_area([*edge, endpoints[1], edge[0]])
        < -1e-22
        for edge, endpoints in ((segment_a, segment_b), (segment_b, segment_a))
    )


def test_repair_returns_valid_polygons_and_preserves_coverage(spark):
    rng = random.Random(5)

    def make_random_ring(num_vertices):
        ring = [[rng.random(), rng.random()] for _ in range(num_vertices)]
        return [*ring, ring[0]]

    shapes = {
        "Bowtie": [[[0, 0], [1, 0], [0, 1], [1, 1], [0, 0]]],
        "Nested": [
            box(0, 0, 1, 1)[::-1],
            box(0.2, 0.2, 0.8, 0.8),
            box(0.4, 0.4, 0.6, 0.6),
        ],
        "Pinched": [
            [[0, 0], [0.5, 0.5], [1, 1], [1, 0], [0.5, 0.5], [0, 1], [0, 1], [0, 0]]
        ],
        "Rim": [
            box(0, 0.5, 1, 1),
            box(0.49, 0.9, 0.51, 0.9995)[::-1][1:] + [[0.49, 0.9995]],
        ],
        "Overlap": [box(0, 0, 0.6, 0.6), box(0.3, 0.3, 1, 1)],
        "Abutting": [box(0, 0, 0.5, 1), box(0.5, 0.25, 1, 0.75)],
        "Spike": [[[0, 0], [0.5, 0], [1, 0], [0.5, 0], [0.5, 1], [0, 1], [0, 0]]],
        **{
            f"Scribble{n}": [make_random_ring(n), make_random_ring(4)]
            for n in range(4, 14)
        },
    }
    shapes = {
        name: [[[138 + x, y - 36] for x, y in ring] for ring in rings]
        for name, rings in shapes.items()
    }
    repaired_df = repair.repair_areas(create_areas_df(spark, **shapes))
    geojson_by_name = dict(repaired_df.select("lga_name", expr(GEOJSON_SQL)).collect())
    assert geojson_by_name.keys() == shapes.keys()
    assert list(map(len, json.loads(geojson_by_name["Rim"])["coordinates"])) == [2]
    for name, geojson in geojson_by_name.items():
        polygons = json.loads(geojson)["coordinates"]
        edges = [
            edge
            for rings in polygons
            for ring in rings
            for edge in itertools.pairwise(ring)
        ]
        assert not any(
            segments_intersect(a, b) for a, b in itertools.combinations(edges, 2)
        ), name
        for shell, *holes in polygons:
            assert signed_area(shell) > 0 and all(
                signed_area(hole) < 0 for hole in holes
            ), name
        for x, y in ((138 + rng.random(), rng.random() - 36) for _ in range(300)):
            containing_count = sum(
                contains_point(p[:1], x, y) and not contains_point(p[1:], x, y)
                for p in polygons
            )
            assert containing_count == contains_point(shapes[name], x, y), name


def test_repair_finds_all_intersections_across_shards_of_a_dense_cell(
    spark, monkeypatch
):
    # A {15/7} star polygon (every seventh of 15 points on a circle) has 15 * 6 self-intersections.
    angles = [2 * math.pi * (7 * vertex % 15) / 15 for vertex in range(16)]
    star = [[138 + math.cos(angle) / 4, math.sin(angle) / 4 - 35] for angle in angles]
    monkeypatch.setattr(repair, "_EDGES_PER_SHARD", 2)
    assert (
        repair.repair_areas(create_areas_df(spark, Star=[star])).first().crossings == 90
    )


def test_nearby_pairs_handle_pole_antimeridian_and_dense_clusters(spark):
    rng = random.Random(2)

    def jitter():
        return rng.uniform(-0.004, 0.004)

    locations = [(90 - abs(jitter()), rng.uniform(-180, 180)) for _ in range(25)]
    locations += [(-35 + jitter(), (jitter() + 360) % 360 - 180) for _ in range(25)]
    locations += [(jitter(), jitter()) for _ in range(25)] + [(0.0, 0.0)] * 150
    stops = {f"{i:03}": location for i, location in enumerate(locations)}

    def great_circle_distance_m(*endpoints):
        angles = [map(math.radians, endpoint) for endpoint in endpoints]
        a, b = (
            (math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y))
            for y, x in angles
        )
        return 2 * 6_371_008.8 * math.asin(math.dist(a, b) / 2)

    distances = {
        (a, b): great_circle_distance_m(stops[a], stops[b])
        for a, b in itertools.combinations(stops, 2)
    }
    rows = [(stop_id, None, *location) for stop_id, location in stops.items()]
    rows += [("100", "a second place for one id", 1.0, 1.0), ("x", None, 91.0, 0.0)]
    actual = {
        (a, b): d
        for a, b, d in collect_rows(
            geography.nearby_stop_pairs(create_df(spark, STOPS_SCHEMA, rows))
        )
    }
    assert actual == pytest.approx(
        {pair: d for pair, d in distances.items() if d <= 400}, abs=1e-5
    )


def test_stops_snap_to_nearest_point_on_densely_sampled_path(spark):
    def to_unit_vectors(coords):
        lat, lon = np.radians(coords).T
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1
        )

    def great_circle_distance_m(a, b):
        return 2 * 6_371_008.8 * np.arcsin(np.linalg.norm(a - b, axis=-1) / 2)

    rng = np.random.default_rng(0)
    path = [-35, 179.999] + np.cumsum(rng.normal(scale=2e-4, size=(600, 2)), axis=0)
    stop_locations = [
        *(path[::20] + rng.normal(scale=1e-3, size=(30, 2))),
        (40, 10),
        path[7],
    ]
    path, stop_locations = (
        (np.array(points) + 180) % 360 - 180 for points in (path, stop_locations)
    )
    path[300] = path[299]
    points = [
        ("walk", *location, str(n)) for n, location in enumerate(path.tolist())
    ] * 2
    points += [("walk", 91.0, 0.0, "5"), ("dot", 1.0, 1.0, "1")]
    points += [("equator", 0.0, -40.0, "1"), ("equator", 0.0, 60.0, "2")]
    stops = [
        (str(n), None, *location) for n, location in enumerate(stop_locations.tolist())
    ]
    trips = [("a", "walk"), ("b", "walk"), ("a", "dot"), ("a", "equator")]
    snapped = snapping.snap_stops_to_shapes(
        create_df(
            spark,
            "trip_id string, stop_id string",
            [(t, s[0]) for t in "aab" for s in stops],
        ),
        create_df(spark, "trip_id string, shape_id string", trips),
        create_df(spark, STOPS_SCHEMA, stops),
        create_df(spark, SHAPE_POINTS_SCHEMA, points),
    )
    snapped = {
        (shape_id, int(stop_id)): metrics
        for shape_id, stop_id, *metrics in collect_rows(snapped)
    }
    assert len(snapped) == 2 * len(stops)
    metres_per_degree = math.radians(6_371_008.8)
    assert snapped["equator", 30] == pytest.approx(
        [1, 40 * metres_per_degree, 50 * metres_per_degree / 1000]
    )

    vertices = to_unit_vectors(path)
    fractions = np.linspace(0, 1, 1000)[:, None]
    samples = (
        vertices[:-1, None] * (1 - fractions) + vertices[1:, None] * fractions
    ).reshape(-1, 3)
    samples /= np.linalg.norm(samples, axis=1, keepdims=True)
    cumulative_m = np.append(
        0, np.cumsum(great_circle_distance_m(samples[:-1], samples[1:]))
    )
    for stop_index, stop_vector in enumerate(to_unit_vectors(stop_locations)):
        (trip_count, offset_m, along_km), distances = snapped[
            "walk", stop_index
        ], great_circle_distance_m(samples, stop_vector)
        interpolated_offset_m = np.interp(along_km * 1000, cumulative_m, distances)
        assert trip_count == 2
        assert [offset_m, interpolated_offset_m] == pytest.approx(
            [distances.min()] * 2, abs=0.03
        )
