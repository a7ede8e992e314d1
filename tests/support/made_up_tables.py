"""A small edge-case dataset. Everything here, including the malformed text, is synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from isohyet.schema import DIRECTIONS, FIELDS, MEASUREMENTS, READING_COLUMNS
from isohyet.sources.tables import SCHEMAS
from tests.support.frames import arrow_table
from tests.support.geometry import make_rectangle_ring, layer_files, to_mercator

CSV_HEADER = ",".join(field.header for field in FIELDS)

_STATIONS = [
    ("Hub", -32.0, 122.0),
    ("Hub Twin", -32.0, 122.0),
    ("In Lake", -35.0, 125.0),
    ("On Island", -35.0, 125.7),
    ("On Border", -33.0, 130.0),
    ("On Corner", -30.0, 130.0),
    ("Overlap", -31.0, 138.0),
    ('O\'Dune, "New"', -38.0, 135.0),
    ("Nameless Land", -21.0, 151.0),
    ("Tip", -29.0, 139.0),
    ("Offshore", -45.0, 175.0),
    ("Swapped", 122.0, -32.0),
    ("Renamed", -39.0, 121.0),
    ("Silent", -39.0, 139.0),
]
_ALIASES = [
    ("HubAirport", "Hub"),
    ("Hub", "Hub"),
    ("Chain", "HubAirport"),
    ("Ghost", "Nowhere"),
    ("Renamed", "Overlap"),
]
_OVERRIDES = [
    ("Offshore", "\U0001f30a it's ${far} \\ away"),
    ("Tip", "Ａ Cape"),
    ("Hub Twin", "Annex"),
    ("Overlap", "west-flats"),
    ("On Corner", "west-flats"),
    ("Nowhere", "Void"),
]
_REGIONS = [
    (
        7,
        "West Flats",
        [
            make_rectangle_ring(120, -40, 130, -30),
            make_rectangle_ring(124, -36, 126, -34),
            make_rectangle_ring(125.5, -35.5, 125.9, -34.5),
        ],
    ),
    (3, "west-flats", [make_rectangle_ring(130, -40, 140, -30)[::-1]]),
    (9, "Wedge", [[(136, -32), (141, -32), (139, -28), (139, -28), (136, -32)]]),
    (1, None, [make_rectangle_ring(150, -22, 152, -20)]),
    (2, "Sunken", None),
    (4, "Hollow", []),
]
_CATCHMENTS = [
    (
        1,
        "Hub Creek",
        "EPSG:4326",
        [make_rectangle_ring(121.99, -32.01, 122.01, -31.99)],
    ),
    (2, None, "EPSG:3857", [to_mercator(make_rectangle_ring(121, -36, 126, -31))]),
    (
        3,
        "Hub Creek",
        "EPSG:4283",
        [
            make_rectangle_ring(100, -50, 180, 0),
            make_rectangle_ring(137, -32, 139, -30),
        ],
    ),
    (4, "Local", "SITE:GRID", [make_rectangle_ring(0, -90, 200, 0)]),
    (5, "Unknown", None, [make_rectangle_ring(0, -90, 200, 0)]),
    (6, "Dry", "EPSG:3857", None),
    (7, "Point", "EPSG:4283", [[(122, -32)], [], [(122, -32), (122, -32)]]),
]

_UNKNOWN_STATION_NAMES = [
    "",
    " Hub",
    "hub",
    "Hu\u0301b",
    "H\u00fab",
    "TipAirport",
    None,
]
_OBSERVED_STATION_NAMES = [
    *(name for name, _, _ in _STATIONS[:-1]),
    "HubAirport",
    "Chain",
    "Ghost",
    *_UNKNOWN_STATION_NAMES,
]
_OBSERVATION_DATES = [
    None,
    *(date(2022, month, day) for month in (1, 4, 7, 10, 12) for day in (1, 2, 30)),
]


def awkward() -> dict[str, list]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(7)
    readings = [_generate_reading(rng) for _ in range(500)]
    readings += readings[:20] + readings[:5]
    ids = [*range(-5, 400), *rng.sample(range(10**6, 2**62), len(readings) - 405)]
    rng.shuffle(ids)
    forecasts = [
        (
            rng.choice(ids),
            rng.choice("ab"),
            rng.choice(["Yes", "No", "No", "yes", None]),
        )
        for _ in range(200)
    ]
    return {
        "observations": [
            {"obs_id": obs_id, **reading}
            for obs_id, reading in zip(ids, readings, strict=True)
        ],
        "observation_lines": build_line_rows(_generate_csv_files(rng)),
        "stations": _STATIONS,
        "station_aliases": _ALIASES,
        "region_overrides": _OVERRIDES,
        "region_polygons": [
            (polygon_id, label, "EPSG:4283", rings)
            for polygon_id, label, rings in _REGIONS
        ],
        "catchment_polygons": _CATCHMENTS,
        "layer_files": list(
            layer_files("maps/west", {"West": _REGIONS[0][2], "": None}).items()
        ),
        "rain_forecasts": [
            *forecasts,
            *forecasts[:1] * 100,
            *((i, "dry", "No") for i in ids[:30]),
            (-99, "lost", "Yes"),
        ],
    }


def write(
    folder: Path, tables: dict[str, list], row_group_rows: int | None = None
) -> str:
    """Write tables to a data directory as Parquet files and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(SCHEMAS[name], rows),
            folder / f"{name}.parquet",
            row_group_size=row_group_rows,
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes | list[str]]) -> str:
    """Write files, given as bytes or lists of lines, to a directory and return its path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content
            if isinstance(content, bytes)
            else "\n".join([*content, ""]).encode()
        )
    return str(folder)


def read_observation_files(data_dir: str) -> dict[str, list[str]]:
    """Read a data directory's ``observation_lines`` table and return the lines grouped by file name."""
    files = {}
    for row in (
        pq.read_table(f"{data_dir}/observation_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        files.setdefault(row["file_name"], []).append(row["line_text"])
    return files


def build_csv_line(**values: object) -> str:
    """Build an observation CSV line from the given field values, filling the other fields with ``NA``."""
    texts = (
        "NA" if values.get(name) is None else str(values[name]).replace("nan", "NaN")
        for name in READING_COLUMNS
    )
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text
        for text in texts
    )


def build_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Build ``observation_lines`` rows from a mapping of file names to lines."""
    lines = [
        (name, line_no, text)
        for name in sorted(files)
        for line_no, text in enumerate(files[name], 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, 1)]


def _generate_reading(rng: random.Random) -> dict:
    """Generate a random reading, skewed so that about a third come from one station.

    ``sunshine`` is always null or NaN, ``evaporation`` has one distinct value, and ``temp_3pm`` values never repeat.
    """
    values = {name: float(rng.randint(0, 40)) / 2 for name in MEASUREMENTS}
    values.update(
        rainfall=rng.choice([0.0] * 8 + [-0.0, 91.4]),
        evaporation=0.1,
        sunshine=math.nan,
        pressure_9am=1000 + rng.randint(0, 30) / 10,
        cloud_9am=rng.choice([0.0, -0.0, 4.0, 9.0]),
        temp_3pm=rng.gauss(20, 5),
        rain_today=rng.choice(["Yes", "No", "No", "Y"]),
        **{
            name: rng.choice(["N", "NNW", "E", "SW", "CALM", "sw", ""])
            for name in DIRECTIONS
        },
    )
    will_rain = values["humidity_3pm"] + rng.gauss(0, 3) > 14
    return {
        **{
            name: None if rng.random() < 0.3 else value
            for name, value in values.items()
        },
        "obs_date": rng.choice(_OBSERVATION_DATES),
        "station": (
            "Hub" if rng.random() < 1 / 3 else rng.choice(_OBSERVED_STATION_NAMES)
        ),
        "rain_tomorrow": rng.choice(
            ["Yes" if will_rain else "No"] * 17 + [None, "yes", "No "]
        ),
    }


def _generate_csv_files(rng: random.Random) -> dict[str, list[str]]:
    valid_lines = [build_csv_line(**_generate_reading(rng)) for _ in range(300)]
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-04-31",
        "2024-1-05",
        "31/01/2024",
        "0000-01-01",
        " 2024-01-01",
        "null",
    ]
    numbers = [
        "+1.5e1",
        "-.5",
        "7.",
        "1d",
        "Infinity",
        " 3",
        "3,4",
        "0x1F",
        "1e",
        "-",
        "٣",
        "NULL",
        "n/a",
    ]
    edge_case_lines = [
        *(build_csv_line(obs_date=text, station="Hub") for text in dates),
        *(build_csv_line(station="Tip", temp_3pm=text) for text in numbers),
        build_csv_line(obs_date="soon", min_temp="cold"),
        ",".join(
            f'"{text}"'
            for text in build_csv_line(
                obs_date="2024-03-01", station="Hub", rainfall=2
            ).split(",")
        ),
        "," * 22,
        "," * 30_000,
        "",
        " ",
        CSV_HEADER,
        valid_lines[0] + valid_lines[1],
        '2024-01-01,"Cut, off',
        build_csv_line(station='"' * 20_000),
    ]
    return {
        "a b+c%.csv": [CSV_HEADER, *valid_lines[:200]],
        "bare.csv": [CSV_HEADER],
        "late/é.csv": [CSV_HEADER, *edge_case_lines, *valid_lines[200:]],
    }
