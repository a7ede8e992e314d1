"""Synthetic polygons and shapefiles, and an exact-arithmetic point-in-polygon check."""

from __future__ import annotations

import math
import struct
from fractions import Fraction
from itertools import accumulate, pairwise

Ring = list[tuple[float, float]]


def make_rectangle_ring(left: float, bottom: float, right: float, top: float) -> Ring:
    """Return a closed rectangular ring."""
    return [(left, bottom), (right, bottom), (right, top), (left, top), (left, bottom)]


def to_mercator(ring: Ring) -> Ring:
    """Project a ring from degrees to spherical Mercator metres."""
    return [
        (6378137 * math.radians(x), 6378137 * math.asinh(math.tan(math.radians(y))))
        for x, y in ring
    ]


def from_mercator(ring: Ring) -> Ring:
    """Convert a ring from spherical Mercator metres to degrees; the inverse of :func:`to_mercator`."""
    return [
        (
            math.degrees(x / 6378137),
            math.degrees(2 * math.atan(math.exp(y / 6378137))) - 90,
        )
        for x, y in ring
    ]


def polygon_contains_point(rings: list[Ring] | None, x: float, y: float) -> bool:
    """Return whether the point is strictly inside the polygon, using northward ray casting with rational arithmetic."""
    inside = False
    for ring in rings or []:
        for start, end in pairwise(ring):
            if not min(start[0], end[0]) <= x <= max(start[0], end[0]):
                continue
            (x1, y1), (x2, y2) = sorted(
                (Fraction(a), Fraction(b)) for a, b in (start, end)
            )
            if x1 == x2:
                if y1 <= y <= y2:
                    return False
                continue
            intersection_y = y1 + (y2 - y1) * (Fraction(x) - x1) / (x2 - x1)
            if intersection_y == y:
                return False
            inside ^= x < x2 and intersection_y > y
    return inside


def build_shp_bytes(shapes: list[list[Ring] | None], shape_type: int = 5) -> bytes:
    """Build a ``.shp`` geometry file with one record per shape."""
    body = b""
    for record_number, rings in enumerate(shapes, 1):
        content = struct.pack("<i", 0)
        if rings is not None:
            ring_offsets = list(accumulate(map(len, rings), initial=0))
            coordinates = [
                value for ring in rings for vertex in ring for value in vertex
            ]
            record_format = f"<i32x2i{len(rings)}i{len(coordinates)}d"
            content = struct.pack(
                record_format,
                shape_type,
                len(rings),
                ring_offsets.pop(),
                *ring_offsets,
                *coordinates,
            )
        body += struct.pack(">2i", record_number, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, (100 + len(body)) // 2)
        + struct.pack("<2i64x", 1000, shape_type)
        + body
    )


def build_dbf_bytes(labels: list[str], attribute: str = "label") -> bytes:
    """Build a ``.dbf`` attribute file with the label field between two other fields."""
    widths = {"code": 3, attribute: 30, "year": 4}
    header = struct.pack(
        "<B3xIHH20x", 3, len(labels), 33 + 32 * len(widths), 1 + sum(widths.values())
    )
    fields = b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", width)
        for name, width in widths.items()
    )
    records = b"".join(b" A17" + label.encode().ljust(30) + b"2020" for label in labels)
    return header + fields + b"\r" + records + b"\x1a"


def layer_files(
    layer: str, shapes_by_label: dict[str, list[Ring] | None], epsg: int | None = 4283
) -> dict[str, bytes]:
    """Build the files of one shapefile layer and return their contents keyed by path."""
    files = {
        f"{layer}.shp": build_shp_bytes(list(shapes_by_label.values())),
        f"{layer}.dbf": build_dbf_bytes(list(shapes_by_label)),
    }
    if epsg:
        files[f"{layer}.prj"] = (
            f'PROJCS["p",GEOGCS["g",AUTHORITY["EPSG","1"]],AUTHORITY["EPSG","{epsg}"]]'.encode()
        )
    return files
