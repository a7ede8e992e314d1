"""Decode the polygons of a ``.shp`` file and one text attribute of its ``.dbf`` file.

The byte layouts follow the ESRI Shapefile Technical Description (1998) and the dBASE III format.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

_SHP_FILE_CODE = 9994
_SHP_HEADER_BYTES = 100
_NULL_SHAPE = 0
# Polygon, PolygonZ and PolygonM. The last two append Z and M values, which 2D geometry does not need.
_POLYGON_SHAPES = (5, 15, 25)

_DBF_BLOCK_BYTES = 32
_DBF_END_OF_FIELDS = 0x0D


class UnreadableLayerError(ValueError):
    """Raised when a layer's files are missing, corrupt or inconsistent. The message is the rejection reason."""


def decode_rings(shp: bytes) -> pa.ListArray:
    """Decode the rings of every record in file order, returning null for null shapes."""
    if len(shp) < _SHP_HEADER_BYTES or 2 * struct.unpack_from(">i", shp, 24)[0] != len(
        shp
    ):
        raise UnreadableLayerError("shp_length_mismatch")
    if struct.unpack_from(">i", shp)[0] != _SHP_FILE_CODE:
        raise UnreadableLayerError("damaged_shp")

    shapes = []
    start = _SHP_HEADER_BYTES
    content = memoryview(shp)
    try:
        while start < len(shp):
            end = start + 8 + 2 * struct.unpack_from(">I", shp, start + 4)[0]
            shapes.append(_decode_record_rings(content[start + 8 : end]))
            start = end
    except struct.error as error:
        raise UnreadableLayerError("damaged_shp") from error

    rings = [ring for shape in shapes for ring in shape or ()]
    points = np.concatenate([np.empty((0, 2)), *rings])
    vertices = pa.StructArray.from_arrays(
        [pa.array(points[:, 0]), pa.array(points[:, 1])], names=["x", "y"]
    )
    return pa.ListArray.from_arrays(
        _lengths_to_offsets([len(shape or ()) for shape in shapes]),
        pa.ListArray.from_arrays(
            _lengths_to_offsets([len(ring) for ring in rings]), vertices
        ),
        mask=pa.array([shape is None for shape in shapes], pa.bool_()),
    )


def decode_attribute(dbf: bytes, attribute: str) -> list[str | None]:
    """Decode one attribute of every record as UTF-8, returning ``None`` where it is blank or does not exist."""
    try:
        record_count, header_bytes, record_bytes = struct.unpack_from("<IHH", dbf, 4)
        field_offset, width = _locate_attribute(dbf[:header_bytes], attribute)
    except struct.error as error:
        raise UnreadableLayerError("damaged_dbf") from error
    if (
        field_offset + width > record_bytes
        or len(dbf) < header_bytes + record_count * record_bytes
    ):
        raise UnreadableLayerError("damaged_dbf")

    offsets = (
        header_bytes + record_index * record_bytes + field_offset
        for record_index in range(record_count)
    )
    return [
        dbf[offset : offset + width].rstrip(b" \0").decode(errors="replace") or None
        for offset in offsets
    ]


def _decode_record_rings(record: memoryview) -> list[np.ndarray] | None:
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == _NULL_SHAPE:
        return None
    if shape_type not in _POLYGON_SHAPES:
        raise UnreadableLayerError("not_polygons")
    ring_count, point_count = struct.unpack_from("<II", record, 36)
    points_start = 44 + 4 * ring_count
    if points_start + 16 * point_count > len(record):
        raise UnreadableLayerError("damaged_shp")
    ring_starts = np.frombuffer(record, "<i4", ring_count, 44)
    points = np.frombuffer(record, "<f8", 2 * point_count, points_start).reshape(-1, 2)
    return np.split(points, ring_starts[1:]) if ring_count else []


def _locate_attribute(header: bytes, attribute: str) -> tuple[int, int]:
    """Return the attribute's byte offset within a record and its width. Records start with a one-byte deletion flag."""
    field_offset = 1
    for descriptor_offset in range(_DBF_BLOCK_BYTES, len(header), _DBF_BLOCK_BYTES):
        if header[descriptor_offset] == _DBF_END_OF_FIELDS:
            break
        name, width = struct.unpack_from("<11s5xB", header, descriptor_offset)
        if name.partition(b"\0")[0].lower() == attribute.lower().encode():
            return field_offset, width
        field_offset += width
    return 1, 0


def _lengths_to_offsets(lengths: list[int]) -> pa.Array:
    return pa.array(np.cumsum([0, *lengths]), pa.int32())
