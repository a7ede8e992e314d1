"""Readers for the input tables, each stored as a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from isohyet.operators.columns import nan_to_null
from isohyet.operators.polygons import RINGS_TYPE
from isohyet.schema import FIELDS

# Explicit schemas avoid one Spark job per table to infer the schema from Parquet footers.
SCHEMAS = {
    "observations": ", ".join(
        ["obs_id bigint", *(f"{field.name} {field.data_type}" for field in FIELDS)]
    ),
    "observation_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "stations": "station string, latitude double, longitude double",
    "station_aliases": "raw_name string, station string",
    "region_overrides": "station string, region_label string",
    "region_polygons": f"polygon_id bigint, region_label string, crs string, rings {RINGS_TYPE}",
    "catchment_polygons": f"polygon_id bigint, catchment_label string, crs string, rings {RINGS_TYPE}",
    "layer_files": "file_path string, file_bytes binary",
    "rain_forecasts": "obs_id bigint, forecaster string, forecast string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS` without transforming it."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def fingerprint_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> str:
    """Hash the path, size and modification time of every file in the given tables, without opening any file."""
    paths = [f"{data_dir}/{name}.parquet" for name in table_names]
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).collect()[0][0]


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations table, normalizing NaN to null."""
    return nan_to_null(read_table(spark, data_dir, "observations"))


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that picks up both existing and newly arriving files in a folder."""
    # By default Spark ignores files over a week older than the newest one, which could skip late-arriving files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming equivalent of :func:`read_table`."""
    # The file stream source rejects a literal path to a single file but accepts a glob that matches it.
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )


def stream_observations(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming equivalent of :func:`read_observations`."""
    return nan_to_null(stream_table(spark, data_dir, "observations", files_per_batch))
