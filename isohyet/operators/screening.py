"""Row-level validation that quarantines invalid rows instead of dropping them.

A screened table contains both valid and invalid rows. Writing it partitioned by :data:`OUTCOME` produces
the clean table and the quarantine table in one pass over the input and in one commit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

OUTCOME = "outcome"
REASON = "reason"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def screen(df: DataFrame, rejection_rules: Mapping[str, Column]) -> DataFrame:
    """Add ``outcome`` and ``reason``, the name of the first rejection rule that the row matches, if any."""
    reason = coalesce(
        *(when(condition, name) for name, condition in rejection_rules.items())
    )
    return with_outcome(df.withColumn(REASON, reason))


def with_outcome(df: DataFrame) -> DataFrame:
    """Derive ``outcome`` from an existing ``reason`` column."""
    return df.withColumn(
        OUTCOME, expr(f"if({REASON} IS NULL, '{ACCEPTED}', '{QUARANTINED}')")
    )


def accepted(screened_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return screened_df.filter(f"{OUTCOME} = '{ACCEPTED}'").drop(OUTCOME, REASON)


def quarantined(screened_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reason."""
    return screened_df.filter(f"{OUTCOME} = '{QUARANTINED}'").drop(OUTCOME)
