"""Read folders of shapefile layers into a single polygon table.

Spark groups the files by layer and distributes the layers across tasks; only the binary
decoding runs in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from isohyet.functions.sqltext import named
from isohyet.operators.screening import REASON, quarantined, with_outcome
from isohyet.sources.files import relative_path_sql
from isohyet.sources.shapefile_records import (
    UnreadableLayerError,
    decode_attribute,
    decode_rings,
)

# The files that make up a layer: geometry, attributes and projection.
_EXTENSIONS = ("shp", "dbf", "prj")

_AUTHORITY_CODE_PATTERN = r'AUTHORITY\s*\[\s*"[^"]*"\s*,\s*"?([0-9]+)'
_GEOGRAPHIC_DATUM_PATTERN = r'(?s)\AGEOGCS.*?DATUM\s*\[\s*"(?:D_)?([^"]*)"'

# Fallback CRS by datum name, for projection files that have no authority code.
_DATUM_TO_CRS = {"GDA_1994": "EPSG:4283", "GDA94": "EPSG:4283", "WGS_1984": "EPSG:4326"}

_DECODED_SCHEMA = pa.schema(
    {
        "layer": pa.string(),
        "record_no": pa.int32(),
        "polygon_label": pa.string(),
        "crs": pa.string(),
        "rings": pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))),
        REASON: pa.string(),
    }
)
_RECORDS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 1 << 20


def read_layer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all layer files under ``folder`` as ``(file_path, file_bytes)``."""
    case_insensitive_globs = (
        "".join(f"[{letter}{letter.upper()}]" for letter in extension)
        for extension in _EXTENSIONS
    )
    glob_filter = "*.{" + ",".join(case_insensitive_globs) + "}"
    files_df = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=glob_filter,
    )
    return files_df.selectExpr(
        f"{relative_path_sql(spark, folder)} AS file_path", "content AS file_bytes"
    )


def decode_layers(files_df: DataFrame, label_attribute: str = "label") -> DataFrame:
    """Decode layers into one accepted row per shape record and one quarantined row per unreadable layer.

    Files whose paths differ only in the extension form a layer. An accepted row has ``layer``,
    ``record_no`` (1-based), ``polygon_label``, ``crs`` and ``rings`` in the layer's native units.
    Extensions must be lowercase; a layer that is incomplete for that reason is reported as ``upper_case_extension``.
    """
    layer_files_df = files_df.where(
        f"lower(right(file_path, 4)) IN {tuple(f'.{extension}' for extension in _EXTENSIONS)}"
    ).selectExpr(
        "left(file_path, length(file_path) - 4) AS layer",
        "right(file_path, 3) AS extension",
        "file_bytes",
    )
    content_exprs = {
        extension: f"any_value(if(extension = '{extension}', file_bytes, NULL), true)"
        for extension in _EXTENSIONS
    }
    layers_df = layer_files_df.groupBy("layer").agg(
        *named({**content_exprs, "listed": "collect_set(lower(extension))"})
    )
    authority_code_sql = f"try_element_at(regexp_extract_all(string(prj), r'{_AUTHORITY_CODE_PATTERN}'), -1)"
    crs_map_entries = ", ".join(
        f"'{datum}', '{crs}'" for datum, crs in _DATUM_TO_CRS.items()
    )
    datum_crs_sql = f"try_element_at(map({crs_map_entries}), regexp_extract(upper(string(prj)), r'{_GEOGRAPHIC_DATUM_PATTERN}'))"
    layers_with_crs_df = layers_df.selectExpr(
        "layer",
        f"coalesce('EPSG:' || {authority_code_sql}, {datum_crs_sql}) AS crs",
        "shp",
        "dbf",
        "listed",
    )
    decode = partial(_decode_batches, label_attribute=label_attribute)
    return with_outcome(
        layers_with_crs_df.mapInArrow(decode, from_arrow_schema(_DECODED_SCHEMA))
    )


def select_unreadable_layers(decoded_df: DataFrame) -> DataFrame:
    """Return ``(layer, reason)`` for every layer that failed to decode."""
    return quarantined(decoded_df).select("layer", REASON)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], label_attribute: str
) -> Iterator[pa.RecordBatch]:
    """Copy and decode one layer at a time, flushing the buffer as soon as it fills a small batch."""
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for row_index in range(len(batch)):
            buffer.append(
                _decode_layer(
                    label_attribute=label_attribute,
                    **batch.slice(row_index, 1).to_pylist()[0],
                )
            )
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= _BYTES_PER_BATCH or row_index == len(batch) - 1:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches(
                    _RECORDS_PER_BATCH
                )
                buffer, buffered_bytes = [], 0


def _decode_layer(
    layer: str,
    crs: str | None,
    shp: bytes | None,
    dbf: bytes | None,
    listed: list[str],
    label_attribute: str,
) -> pa.RecordBatch:
    try:
        for extension, content in {"shp": shp, "dbf": dbf}.items():
            if content is None:
                raise UnreadableLayerError(
                    "upper_case_extension"
                    if extension in listed
                    else f"missing_{extension}"
                )
        rings = decode_rings(shp)
        labels = decode_attribute(dbf, label_attribute)
        if len(rings) != len(labels):
            raise UnreadableLayerError("record_count_mismatch")
    except UnreadableLayerError as error:
        return pa.RecordBatch.from_pylist(
            [{"layer": layer, REASON: str(error)}], _DECODED_SCHEMA
        )
    record_count = len(labels)
    columns = [
        [layer] * record_count,
        range(1, record_count + 1),
        labels,
        [crs] * record_count,
        rings,
        [None] * record_count,
    ]
    return pa.record_batch(columns, schema=_DECODED_SCHEMA)
