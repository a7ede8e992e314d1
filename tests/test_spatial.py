"""Tests for point-in-polygon joins and CRS conversion."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from isohyet.operators import spatial
from isohyet.operators.polygons import RINGS_TYPE, to_wgs84
from isohyet.operators.spatial import find_containing_polygons, left_join_within
from isohyet.plans.layers import align_polygon_crs
from tests.support.frames import create_dataframe, session_settings, collect_sorted_rows
from tests.support.geometry import (
    make_rectangle_ring,
    polygon_contains_point,
    to_mercator,
)


def layers(spark, points, polygons):
    return (
        create_dataframe(
            spark,
            "point int, x double, y double",
            [(index, *point) for index, point in enumerate(points)],
        ),
        create_dataframe(
            spark, f"polygon int, rings {RINGS_TYPE}", list(enumerate(polygons))
        ),
    )


def assert_matches_exact_arithmetic(spark, points, polygons):
    expected = [
        (point_id, polygon_id)
        for point_id, point in enumerate(points)
        for polygon_id, rings in enumerate(polygons)
        if polygon_contains_point(rings, *point)
    ]
    assert (
        collect_sorted_rows(
            find_containing_polygons(*layers(spark, points, polygons), "point")
        )
        == expected
    )
    return expected


def generate_star_ring(rng, x, y, radius, num_vertices):
    polar_coords = (
        (radius * rng.uniform(0.3, 1), math.tau * i / num_vertices)
        for i in range(num_vertices)
    )
    ring = [
        (x + distance * math.cos(angle), y + distance * math.sin(angle))
        for distance, angle in polar_coords
    ]
    return [*ring, ring[0]]


def test_points_in_holes_or_on_boundaries_do_not_match(spark):
    points = [
        (2, 2),
        (2, 4),
        (5, 5),
        (4, 5),
        (0, 5),
        (10, 10),
        (11, 5),
        (math.nan, 5),
        (None, None),
        (5, math.inf),
    ]
    joined_df = left_join_within(
        *layers(
            spark,
            points,
            [
                [make_rectangle_ring(0, 0, 10, 10), make_rectangle_ring(4, 4, 6, 6)],
                None,
                [],
            ],
        ),
        "point",
    )
    assert [
        polygon for _, polygon in collect_sorted_rows(joined_df, "point", "polygon")
    ] == [0, 0] + [None] * 8


def test_join_returns_one_row_per_overlapping_polygon(spark):
    joined_df = left_join_within(
        *layers(
            spark,
            [(1, 1)],
            [
                [make_rectangle_ring(0, 0, 2, 2)],
                [make_rectangle_ring(-5, -5, 5, 5)[::-1]],
            ],
        ),
        "point",
    )
    assert collect_sorted_rows(joined_df, "point", "polygon") == [(0, 0), (0, 1)]


def test_join_handles_mixed_polygon_sizes_in_one_layer(spark, either_size):
    rng = random.Random(3)
    polygon_specs = [
        (1e-7, 5),
        (0.003, 16),
        (0.02, 17),
        (0.5, 33),
        (4, 1_500),
        (170, 300),
    ]
    polygons = [
        [generate_star_ring(rng, -0.001, 16, radius, num_vertices)]
        for radius, num_vertices in polygon_specs
    ]
    points = [
        (-0.001 + rng.uniform(-r, r), 16 + rng.uniform(-r, r))
        for r, _ in polygon_specs
        for _ in range(25)
    ]
    duplicate_points = [(-0.001, 16)] * 75
    matches = assert_matches_exact_arithmetic(
        spark, points + duplicate_points, polygons
    )
    assert {polygon for _, polygon in matches} == set(range(len(polygon_specs)))


_VERTEX_STRATEGY = st.tuples(st.integers(-4, 4), st.integers(-4, 4))
_RING_STRATEGY = st.lists(_VERTEX_STRATEGY, min_size=3, max_size=40).map(
    lambda ring: [*ring, ring[0]]
)


@given(
    st.lists(st.lists(_RING_STRATEGY, min_size=1, max_size=3), min_size=3, max_size=6)
)
def test_grid_points_match_exact_arithmetic_for_arbitrary_polygons(spark, polygons):
    grid_points = [(x / 2, y / 2) for x in range(-9, 10) for y in range(-9, 10)]
    assert_matches_exact_arithmetic(spark, grid_points, polygons)


def test_reprojects_web_mercator_to_wgs84(spark):
    ring = make_rectangle_ring(-170.5, -80.25, 151.2, 33.9)
    polygons_df = create_dataframe(
        spark, f"crs string, rings {RINGS_TYPE}", [("EPSG:3857", [to_mercator(ring)])]
    )
    reprojected = to_wgs84(polygons_df, strict=True).first()
    assert (reprojected.source_crs, reprojected.crs, reprojected.status) == (
        "EPSG:3857",
        "EPSG:4326",
        "converted",
    )
    assert [tuple(vertex) for vertex in reprojected.rings[0]] == [
        pytest.approx(vertex, abs=1e-11) for vertex in ring
    ]


def test_strict_alignment_raises_on_unsupported_crs(spark, awkward_dir):
    with pytest.raises(
        SparkRuntimeException, match="Unsupported coordinate system: SITE:GRID"
    ):
        align_polygon_crs(spark, awkward_dir, strict=True).collect()


def test_skewed_grid_cell_is_distributed_across_partitions(
    spark, as_if_large, monkeypatch
):
    x_offsets = [
        0 if polygon_id % 3 == 0 else polygon_id for polygon_id in range(3_000)
    ]
    polygon_rows = [
        (polygon_id, [make_rectangle_ring(x + 0.1, 0.1, x + 0.9, 0.9)])
        for polygon_id, x in enumerate(x_offsets)
    ]
    polygons_df = create_dataframe(
        spark, f"polygon int, rings {RINGS_TYPE}", polygon_rows
    )
    points_df = create_dataframe(
        spark, "id int, x double, y double", [(x, x + 0.5, 0.5) for x in set(x_offsets)]
    )
    monkeypatch.setattr(spatial, "_strictly_inside", lambda candidates, _: candidates)
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"},
    ):
        partition_counts = (
            find_containing_polygons(points_df, polygons_df, "id")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(size for _, size in partition_counts) == 3_000
    assert max(size for _, size in partition_counts) < 2 * 3_000 / 20
