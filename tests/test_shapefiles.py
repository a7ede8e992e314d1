"""Tests for reading shapefile layers. The corrupt files used here are synthetic."""

import struct

import pyarrow.parquet as pq
import pytest

from isohyet.plans.layers import (
    ingest_polygon_layers,
    stations_in_layer_files,
    unreadable_polygon_layers,
)
from isohyet.plans.regions import place_stations_from_shapefiles
from isohyet.sources.outputs import Table
from isohyet.sources.shapefiles import select_unreadable_layers
from isohyet.weather.regions import read_region_layer
from tests.support.frames import collect_sorted_rows
from tests.support.geometry import (
    make_rectangle_ring,
    polygon_contains_point,
    build_dbf_bytes,
    from_mercator,
    layer_files,
    build_shp_bytes,
)
from tests.support.made_up_tables import write_files

SHAPES_BY_LABEL = {
    "Île  du Lac": [make_rectangle_ring(0, 0, 9, 8), make_rectangle_ring(2, 2, 3, 3)],
    "": None,
    " padded": [[(1, 1), (1, 1), (2, 5), (1, 1)]],
}
SHP = build_shp_bytes(list(SHAPES_BY_LABEL.values()))
DBF = build_dbf_bytes(list(SHAPES_BY_LABEL))

INVALID_SHAPEFILES = {
    "missing_shp": {"dbf": DBF},
    "upper_case_extension": {"SHP": SHP, "DBF": DBF},
    "missing_dbf": {"shp": SHP},
    "shp_length_mismatch": {"shp": SHP[:-8], "dbf": DBF},
    "damaged_shp": {
        "shp": SHP[:148] + struct.pack("<i", 10**9) + SHP[152:],
        "dbf": DBF,
    },
    "not_polygons": {
        "shp": build_shp_bytes(list(SHAPES_BY_LABEL.values()), shape_type=3),
        "dbf": DBF,
    },
    "damaged_dbf": {"shp": SHP, "dbf": DBF[:-20]},
    "record_count_mismatch": {"shp": SHP, "dbf": build_dbf_bytes(["one"])},
}


def plain(rings):
    return rings and [[tuple(vertex) for vertex in ring] for ring in rings]


def test_polygon_layers_round_trip(spark, tmp_path):
    files = {
        **layer_files("v1.2/a b", SHAPES_BY_LABEL, epsg=3857),
        **layer_files(
            "no_projection", {"Only": [make_rectangle_ring(1, 2, 3, 4)]}, epsg=None
        ),
        **layer_files("no_records", {}),
        "unnamed.shp": build_shp_bytes([None]),
        "unnamed.dbf": build_dbf_bytes(["Ignored"], attribute="title"),
        "notes.txt": b"not part of any layer",
    }
    polygons_df = ingest_polygon_layers(
        spark, "", layer_dir=write_files(tmp_path, files)
    )
    assert [
        (*row[:4], plain(row.rings), *row[5:])
        for row in polygons_df.orderBy("layer", "record_no").collect()
    ] == [
        (
            "no_projection",
            1,
            "Only",
            None,
            [make_rectangle_ring(1, 2, 3, 4)],
            1,
            2,
            3,
            4,
        ),
        ("unnamed", 1, None, None, None, None, None, None, None),
        (
            "v1.2/a b",
            1,
            "Île  du Lac",
            "EPSG:3857",
            SHAPES_BY_LABEL["Île  du Lac"],
            0,
            0,
            9,
            8,
        ),
        ("v1.2/a b", 2, None, "EPSG:3857", None, None, None, None, None),
        ("v1.2/a b", 3, " padded", "EPSG:3857", SHAPES_BY_LABEL[" padded"], 1, 1, 2, 5),
    ]


def test_unreadable_layers_are_reported_with_reason(spark, tmp_path):
    files = {
        f"{reason}.{extension}": content
        for reason, components in INVALID_SHAPEFILES.items()
        for extension, content in components.items()
    }
    layer_dir = write_files(tmp_path / "layers", files)
    expected = [(reason, reason) for reason in sorted(INVALID_SHAPEFILES)]
    assert (
        collect_sorted_rows(unreadable_polygon_layers(spark, "", layer_dir=layer_dir))
        == expected
    )

    assert ingest_polygon_layers(spark, "", str(tmp_path / "out"), layer_dir).isEmpty()
    assert (
        collect_sorted_rows(
            select_unreadable_layers(
                Table(spark, str(tmp_path / "out" / "polygons")).latest()
            )
        )
        == expected
    )
    with pytest.raises(ValueError, match="Cannot read region layer"):
        read_region_layer(spark, layer_dir)


def test_station_assignment_infers_crs_from_datum(spark, awkward_dir, tmp_path):
    districts = {
        "Far": [make_rectangle_ring(0, 0, 1, 1)],
        "": [make_rectangle_ring(150, -22, 152, -20)],
        "Hubs": [make_rectangle_ring(121, -33, 123, -31)],
    }
    files = {
        **layer_files("A local", {"Everything": [make_rectangle_ring(0, -90, 180, 0)]}),
        "A local.prj": b'PROJCS["grid",GEOGCS["g",DATUM["D_GDA_1994"]]]',
        **layer_files("B", districts),
        "B.prj": b'GEOGCS["GCS_GDA_1994",DATUM["D_GDA_1994",SPHEROID["GRS_1980",6378137,298.257222101]]]',
        **layer_files("a", {"West": [make_rectangle_ring(120, -36, 125.5, -30)]}),
        "a.prj": b'GEOGCS["WGS 84",DATUM["wgs_1984"]]',
        "lone.shp": SHP,
    }
    assignments_df = place_stations_from_shapefiles(
        spark, awkward_dir, str(tmp_path), write_files(tmp_path / "layers", files)
    )
    assert assignments_df.count() == 14
    assert collect_sorted_rows(
        assignments_df.filter(
            "station IN ('Hub', 'Hub Twin', 'In Lake', 'Nameless Land', 'Silent')"
        )
    ) == [
        ("Hub", "B", 3, "EPSG:4283", "Hubs", "polygon"),
        ("Hub Twin", "B", 3, "EPSG:4283", "Annex", "override"),
        ("In Lake", "a", 1, "EPSG:4326", "West", "polygon"),
        ("Nameless Land", "B", 2, "EPSG:4283", None, "polygon"),
        ("Silent", None, None, None, None, "none"),
    ]
    unusable_df = Table(spark, str(tmp_path / "unusable_layers")).latest()
    assert collect_sorted_rows(unusable_df) == [
        ("A local", "no_usable_crs"),
        ("lone", "missing_dbf"),
    ]


def test_reencoded_layers_match_source_bytes(spark, data_dir):
    files = dict(
        row.values()
        for row in pq.read_table(f"{data_dir}/layer_files.parquet").to_pylist()
    )
    polygons = (
        ingest_polygon_layers(spark, data_dir).orderBy("layer", "record_no").collect()
    )
    readable_layers = {row.layer for row in polygons}
    unreadable_layers = {
        row.layer for row in unreadable_polygon_layers(spark, data_dir).collect()
    }
    assert readable_layers and readable_layers ^ unreadable_layers == {
        path.rpartition(".")[0] for path in files
    }

    for layer in readable_layers:
        records = [row for row in polygons if row.layer == layer]
        assert [row.record_no for row in records] == list(
            range(1, (len(files[f"{layer}.shx"]) - 100) // 8 + 1)
        )
        assert len(build_shp_bytes([plain(row.rings) for row in records])) == len(
            files[f"{layer}.shp"]
        )
        for row in records:
            geometry_bytes = build_shp_bytes([plain(row.rings)])[144:]
            assert geometry_bytes in files[f"{layer}.shp"]
            assert (row.polygon_label or "").encode() in files[f"{layer}.dbf"]
            prj_bytes = files.get(f"{layer}.prj")
            assert row.crs == (
                prj_bytes and "EPSG:" + prj_bytes.decode().split('"')[-2]
            )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_counts_stations_per_polygon(spark, request, folder):
    folder = request.getfixturevalue(folder)
    stations = pq.read_table(f"{folder}/stations.parquet").to_pylist()
    expected = []
    for row in ingest_polygon_layers(spark, folder).collect():
        rings = plain(row.rings) or []
        lon_lat_rings = {
            "EPSG:4283": rings,
            "EPSG:4326": rings,
            "EPSG:3857": list(map(from_mercator, rings)),
        }.get(row.crs)
        station_count = sum(
            polygon_contains_point(
                lon_lat_rings, station["longitude"], station["latitude"]
            )
            for station in stations
        )
        expected.append((row.layer, row.record_no, row.polygon_label, station_count))
    assert collect_sorted_rows(stations_in_layer_files(spark, folder)) == sorted(
        expected
    )
