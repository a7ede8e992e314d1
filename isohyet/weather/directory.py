"""Resolution of raw station names to canonical names, coordinates and regions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from isohyet.functions.sqltext import named, with_sql_columns
from isohyet.operators.lookups import Lookup, assert_unique_key_sql
from isohyet.sources.tables import read_table
from isohyet.weather.regions import read_stations_with_region
from isohyet.workspace import materialize_columnar

# Every known station has coordinates, so a null latitude after the join means the station is unknown.
IS_KNOWN_STATION = "latitude IS NOT NULL"


class StationLookup:
    """Aliases and stations denormalized into one lookup table, so that readings need a single join.

    ``entries`` has one row per known name: ``raw_station``, its canonical ``station``, and that
    station's columns. Names must match exactly, and aliases are not resolved transitively.
    A duplicate name in either source table fails the job.
    """

    def __init__(
        self,
        aliases: DataFrame,
        stations: DataFrame,
        station_regions: DataFrame | None = None,
        history: DataFrame | None = None,
    ):
        """Build the lookup, including ``region`` if ``station_regions`` (from ``assign_station_regions``) is given.

        ``history`` holds past readings, used to detect hot join keys when the input is a stream.
        """
        station_details = (
            stations
            if station_regions is None
            else station_regions.select(*stations.columns, "region")
        )
        # The join key may be skewed, as any number of aliases can point to the same station.
        self.entries = Lookup(station_details, ["station"]).attach(
            _build_name_mapping(aliases, stations), "raw_station"
        )
        self._history = None if history is None else _rename_to_raw_station(history)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> StationLookup:
        """Load the lookup from ``data_dir``, with ``latitude`` and ``longitude``."""
        return cls(
            read_table(spark, data_dir, "station_aliases"),
            read_table(spark, data_dir, "stations"),
        )

    @classmethod
    def read_with_regions(
        cls,
        spark: SparkSession,
        data_dir: str,
        region_layer: DataFrame | None = None,
        history: DataFrame | None = None,
    ) -> StationLookup:
        """Load the lookup including ``region``. The spatial join runs per station, not per reading."""
        aliases, stations = (
            read_table(spark, data_dir, name)
            for name in ("station_aliases", "stations")
        )
        return cls(
            aliases,
            stations,
            read_stations_with_region(spark, data_dir, region_layer),
            history,
        )

    def resolve(self, readings: DataFrame, *, strict: bool = False) -> DataFrame:
        """Join readings to their canonical ``station`` and its columns, keeping ``raw_station``.

        Unknown names pass through with null station attributes, or fail the job if ``strict``.
        """
        resolved = _with_canonical_names(
            self._lookup.attach(_rename_to_raw_station(readings), "obs_id")
        )
        if not strict:
            return resolved
        error_expr = """raise_error(format_string('Unknown station "%s"', station))"""
        return resolved.filter(f"if({IS_KNOWN_STATION}, true, {error_expr})")

    def resolve_totals(self, totals: DataFrame) -> DataFrame:
        """Like :meth:`resolve`, for rows already aggregated by station name, which need no skew handling."""
        return _with_canonical_names(
            _rename_to_raw_station(totals).join(self.entries, "raw_station", "left")
        )

    def locate(
        self, readings: DataFrame, columns: Sequence[str], *, reused: bool = False
    ) -> DataFrame:
        """Join readings to a narrow lookup containing only ``region``, then select ``columns``.

        If the result is ``reused`` and the lookup is too large to broadcast, the result is materialized
        so that the readings are shuffled by station only once.
        """
        joined = self._regions.attach(
            _rename_to_raw_station(readings), "obs_id"
        ).select(*columns)
        return (
            materialize_columnar(joined)
            if reused and not self._regions.is_broadcast
            else joined
        )

    def for_many_passes(self, resolved: DataFrame) -> DataFrame:
        """Materialize the output of :meth:`resolve` if each pass would otherwise repeat a shuffle."""
        return resolved if self._lookup.is_broadcast else materialize_columnar(resolved)

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self.entries, ["raw_station"], history=self._history)

    @cached_property
    def _regions(self) -> Lookup:
        return Lookup(
            self.entries.select("raw_station", "region").dropna(),
            ["raw_station"],
            history=self._history,
        )


def apply_aliases(totals: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``station`` in aggregated rows with its alias target (non-transitively), keeping ``raw_station``."""
    alias_mapping = aliases.withColumnRenamed("raw_name", "raw_station")
    return _with_canonical_names(
        _rename_to_raw_station(totals).join(alias_mapping, "raw_station", "left")
    )


def _build_name_mapping(aliases: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ``(raw_station, station)``, mapping each name to its alias target, or to itself if it has none."""
    all_names = aliases.selectExpr(
        "raw_name AS raw_station", "station AS target"
    ).union(stations.selectExpr("station", "string(NULL)"))
    key_count_expr = "greatest(count(target), count_if(target IS NULL))"
    canonical_name_expr = assert_unique_key_sql(
        "coalesce(max(target), raw_station)", "raw_station", key_count_expr
    )
    return all_names.groupBy("raw_station").agg(
        *named({"station": canonical_name_expr})
    )


def _rename_to_raw_station(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("station", "raw_station")


def _with_canonical_names(df: DataFrame) -> DataFrame:
    return with_sql_columns(df, {"station": "coalesce(station, raw_station)"})
