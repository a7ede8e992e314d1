"""Helpers for building small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import create_dataframe

# Column names that collide with the operators' temporary columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "found",
    "root",
    "host",
    "path",
    "label",
    "shard",
    "order",
    "data",
    "copies",
    "_salt",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences from random syllables. Texts with different seeds share no long substrings."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa té vi wo ña".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with null, empty, blank and very long texts, null IDs, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Word"),
        (5, generate_text(5, 60_000)),
        (6, generate_text(6, 120)),
        (6, generate_text(6, 120)),
        (7, generate_text(7, 120)),
        (7, generate_text(70, 120)),
        (None, generate_text(8, 120)),
        (None, generate_text(9, 120)),
        (-(2**63), "nul\x00 \U0001f327 é\xa0x"),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add the :data:`CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        create_dataframe(spark, "doc_id bigint, text string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert [
        tuple(row)
        for row in df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    ] == [CONFLICTING_COLUMNS]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.support.frames.collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
