"""Classification metrics for any number of classes and groups.

Only :func:`confusion_counts` scans the predictions. The other functions take its output,
``(*group_cols, actual, predicted, pair_count)``, and infer the grouping columns from it.
A ratio of 0/0 is reported as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline, lit

from isohyet.functions.sqltext import named, quoted, with_sql_columns

SCORES = {
    "precision_score": "coalesce(try_divide(hits, calls), 0)",
    "recall_score": "coalesce(try_divide(hits, support), 0)",
    "f1_score": "coalesce(try_divide(2 * hits, calls + support), 0)",
}

_SUMMARY_AGGREGATES = {
    "accuracy": "try_divide(sum(hits), sum(support))",
    "macro avg": "avg({score})",
    "weighted avg": "try_divide(sum({score} * support), sum(support))",
}

_CORRECT_COUNT_SQL = "if(actual = predicted, pair_count, 0)"


def confusion_counts(
    df: DataFrame,
    actual_col: str,
    predicted_col: str,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count rows by actual and predicted class. ``weight`` names a column with the number of pairs each row represents."""
    pair_count = F.sum(weight) if weight else count("*")
    return df.groupBy(
        *group_cols,
        col(actual_col).alias("actual"),
        col(predicted_col).alias("predicted"),
    ).agg(pair_count.alias("pair_count"))


def add_missing_classes(counts_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add zero-count rows to ungrouped confusion counts so that all of ``classes`` are present."""
    classes_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(classes))).alias("actual")
    )
    return counts_df.unionByName(
        classes_df.selectExpr("actual", "actual AS predicted", "0L AS pair_count")
    )


def accuracy(counts_df: DataFrame) -> DataFrame:
    """Return ``(*group_cols, pair_count, correct_count, accuracy)``."""
    agg_exprs = {
        "pair_count": "coalesce(sum(pair_count), 0)",
        "correct_count": f"coalesce(sum({_CORRECT_COUNT_SQL}), 0)",
    }
    totals_df = counts_df.groupBy(*_group_columns(counts_df)).agg(*named(agg_exprs))
    return with_sql_columns(
        totals_df, {"accuracy": "coalesce(try_divide(correct_count, pair_count), 0)"}
    )


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Return each group's full confusion matrix in long format, with 0 for class pairs that never occur.

    A group's classes are the union of its actual and predicted classes. ``counts_df`` is read
    several times, so pass a materialized table.
    """
    group_cols = [quoted(name) for name in _group_columns(counts_df)]
    # Wrap the group keys in a struct to make the join null-safe.
    group_key = f"struct({', '.join(['0', *group_cols])}) AS _group"
    classes_df = counts_df.selectExpr(
        group_key, "explode(array(actual, predicted)) AS actual"
    ).distinct()
    class_pairs_df = classes_df.join(
        classes_df.withColumnRenamed("actual", "predicted"), "_group"
    )
    zero_counts_df = class_pairs_df.selectExpr(
        *(f"_group.{name}" for name in group_cols),
        "actual",
        "predicted",
        "0L AS pair_count",
    )
    return confusion_counts(
        counts_df.unionByName(zero_counts_df),
        "actual",
        "predicted",
        _group_columns(counts_df),
        "pair_count",
    )


def scores_for_class(counts_df: DataFrame, positive_class: str) -> DataFrame:
    """Return ``(*group_cols, pair_count, accuracy, *SCORES)``, with the scores computed for ``positive_class``."""
    flagged_df = counts_df.withColumns(
        {
            "_is": col("actual") == positive_class,
            "_called": col("predicted") == positive_class,
        }
    )
    agg_exprs = {
        "pair_count": "sum(pair_count)",
        "accuracy": f"coalesce(try_divide(sum({_CORRECT_COUNT_SQL}), sum(pair_count)), 0)",
        "hits": "sum(if(_is AND _called, pair_count, 0))",
        "calls": "sum(if(_called, pair_count, 0))",
        "support": "sum(if(_is, pair_count, 0))",
    }
    group_cols = _group_columns(counts_df)
    return (
        flagged_df.groupBy(*group_cols)
        .agg(*named(agg_exprs))
        .select(*group_cols, "pair_count", "accuracy", *named(SCORES))
    )


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Return ``(*group_cols, entry, class_name, *SCORES, support)``.

    Each group has one ``class`` entry per class, plus ``accuracy``, ``macro avg`` and
    ``weighted avg`` entries with a null class name.
    """
    group_cols = _group_columns(counts_df)
    per_class_df = with_sql_columns(
        _class_counts(counts_df), {"entry": "'class'", **SCORES}
    )
    report_df = per_class_df.select(
        *group_cols, "entry", "class_name", *SCORES, "support"
    )
    return report_df.unionByName(
        _build_summary_rows(per_class_df, group_cols), allowMissingColumns=True
    )


def _class_counts(counts_df: DataFrame) -> DataFrame:
    """Compute ``support``, predicted positives (``calls``) and true positives (``hits``) per group and class."""
    group_cols = _group_columns(counts_df)
    # Each row counts twice: toward the support of its actual class and the predicted positives of its predicted class.
    stack_sql = f"stack(2, actual, {_CORRECT_COUNT_SQL}, pair_count, 0L, predicted, 0L, 0L, pair_count)"
    stacked_df = counts_df.selectExpr(
        *map(quoted, group_cols), f"{stack_sql} AS (class_name, hits, support, calls)"
    )
    return stacked_df.groupBy(*group_cols, "class_name").agg(
        *named({n: f"sum({n})" for n in ("hits", "support", "calls")})
    )


def _build_summary_rows(
    per_class_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build the accuracy, macro average and weighted average rows for each group."""
    entries = []
    for entry, template in _SUMMARY_AGGREGATES.items():
        scores_sql = ", ".join(
            f"coalesce({template.format(score=score)}, 0) AS {score}"
            for score in SCORES
        )
        entries.append(
            f"struct('{entry}' AS entry, {scores_sql}, coalesce(sum(support), 0) AS support)"
        )
    summaries_df = per_class_df.groupBy(*group_cols).agg(
        expr(f"array({', '.join(entries)}) AS entries")
    )
    return summaries_df.select(*group_cols, inline("entries"))


def _group_columns(counts_df: DataFrame) -> list[str]:
    return [
        name
        for name in counts_df.columns
        if name not in ("actual", "predicted", "pair_count")
    ]
