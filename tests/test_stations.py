"""Tests for validation, reporting and quarantining in the station and enrichment jobs."""

import pytest
from pyspark.errors import SparkRuntimeException

from isohyet.operators.screening import quarantined
from isohyet.plans import enrichment_sql
from isohyet.plans.enrichment import enrich_observations
from isohyet.plans.regions import assign_station_regions
from isohyet.plans.stations import geocode_observations, station_lookup_table
from isohyet.sources.outputs import Table
from isohyet.sources.tables import read_observations, read_table
from isohyet.weather.directory import StationLookup
from isohyet.weather.readings import get_enriched_table, write_enriched
from tests.support import made_up_tables
from tests.support.comparison import run_sql
from tests.support.frames import get_physical_plan, collect_sorted_rows
from tests.support.geometry import make_rectangle_ring


@pytest.fixture
def data_with(spark, tmp_path):
    """Return a function that writes the edge-case tables with extra rows appended."""

    def write_tables(**extra_rows):
        tables = {
            name: [*rows, *extra_rows.get(name, [])]
            for name, rows in made_up_tables.awkward().items()
        }
        return made_up_tables.write(tmp_path / "data", tables)

    return write_tables


@pytest.mark.parametrize(
    ("job", "extra"),
    [
        (station_lookup_table, {"stations": [("Tip", 0.0, 0.0)]}),
        (
            station_lookup_table,
            {"station_aliases": [("Tip", "Hub"), ("Tip", "Overlap")]},
        ),
        (assign_station_regions, {"stations": [("Tip", 0.0, 0.0)]}),
        (assign_station_regions, {"region_overrides": [("Tip", "Elsewhere")]}),
    ],
)
def test_duplicate_lookup_key_raises(spark, data_with, job, extra):
    with pytest.raises(SparkRuntimeException, match='Key "Tip" occurs more than once'):
        job(spark, data_with(**extra)).collect()


def test_region_layer_with_unsupported_crs_raises(spark, data_with):
    with pytest.raises(
        SparkRuntimeException, match="Unsupported coordinate system: EPSG:27700"
    ):
        assign_station_regions(
            spark,
            data_with(
                region_polygons=[
                    (50, "Grid", "EPSG:27700", [make_rectangle_ring(0, 0, 1, 1)])
                ]
            ),
        )


def test_stations_without_a_region_are_reported(spark, awkward_dir, tmp_path, caplog):
    assign_station_regions(spark, awkward_dir, str(tmp_path))
    report_df = Table(spark, str(tmp_path / "stations_without_region")).latest()
    assert collect_sorted_rows(report_df, "station", "assigned_by") == [
        ("In Lake", "none"),
        ("Nameless Land", "polygon"),
        ("On Border", "none"),
        ("Swapped", "none"),
    ]
    assert "4 stations have no region" in caplog.text


def test_strict_geocoding_raises_with_unknown_station_name(spark, tmp_path):
    def geocode(*station_names):
        readings = [
            {"obs_id": index, "station": name}
            for index, name in enumerate(station_names)
        ]
        data_dir = made_up_tables.write(
            tmp_path / station_names[-1],
            {**made_up_tables.awkward(), "observations": readings},
        )
        return collect_sorted_rows(
            geocode_observations(spark, data_dir, strict=True), "station", "latitude"
        )

    assert geocode("HubAirport", "Renamed") == [("Hub", -32), ("Overlap", -31)]
    with pytest.raises(SparkRuntimeException, match='Unknown station "HubAirport"'):
        geocode("Hub", "Chain")


def test_quarantine_counts_match_enrichment_funnel(spark, awkward_dir, tmp_path):
    enrich_observations(spark, awkward_dir, str(tmp_path))
    funnel_counts = {
        row["outcome"]: row["row_count"]
        for row in run_sql(awkward_dir, enrichment_sql.FUNNEL).to_pylist()
    }
    quarantine_counts_df = (
        quarantined(get_enriched_table(spark, str(tmp_path)).latest())
        .groupBy("reason")
        .count()
    )
    assert collect_sorted_rows(quarantine_counts_df) == [
        (reason, funnel_counts[reason])
        for reason in ("invalid_target", "unknown_station")
    ]


def test_enrichment_is_not_committed_on_join_fan_out(spark, awkward_dir, tmp_path):
    aliases_df, stations_df = (
        read_table(spark, awkward_dir, name) for name in ("station_aliases", "stations")
    )
    station_lookup = StationLookup(
        aliases_df,
        stations_df,
        stations_df.selectExpr("*", "explode(array('A', 'B')) AS region"),
    )
    with pytest.raises(RuntimeError, match="Enrichment turned"):
        write_enriched(
            read_observations(spark, awkward_dir), station_lookup, str(tmp_path)
        )
    assert not get_enriched_table(spark, str(tmp_path)).versions()


def test_geocoding_prunes_columns_and_avoids_shuffle(spark, small_dir):
    plan = get_physical_plan(geocode_observations(spark, small_dir))
    assert "ReadSchema: struct<obs_id:bigint,station:string>" in plan
    assert "hashpartitioning" not in plan
