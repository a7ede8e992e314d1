"""Binary classification metrics across decision thresholds.

Only :func:`counts_by_score` scans the scored rows. The other functions read its result more than
once, so materialize it before passing it to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from isohyet.functions.sqltext import named, quoted, with_sql_columns
from isohyet.operators.metrics import SCORES
from isohyet.operators.ordering import with_running_totals
from isohyet.operators.reshaping import create_placeholder_rows


def counts_by_score(df: DataFrame, probability_col: str, label_col: str) -> DataFrame:
    """Return ``(score, positives, negatives)``: the counts of labels 1 and 0 at each predicted probability."""
    agg_exprs = {
        "positives": f"count_if({quoted(label_col)} = 1)",
        "negatives": f"count_if({quoted(label_col)} = 0)",
    }
    return df.groupBy(*named({"score": quoted(probability_col)})).agg(*named(agg_exprs))


def threshold_curve(counts_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix and metrics per ``threshold_percent`` (0-100), predicting higher scores positive."""
    # Bucket by the lowest threshold not exceeded. Rounding the product alone could misplace a score equal to a threshold.
    bucket_expr = "int(rint(100 * score)) + int(score > rint(100 * score) / 100)"
    bucketed_df = counts_df.selectExpr(
        f"{bucket_expr} AS position", "positives", "negatives"
    )
    bucketed_df = bucketed_df.unionByName(
        create_placeholder_rows(counts_df.sparkSession, 1), allowMissingColumns=True
    )
    bucket_counts_df = bucketed_df.groupBy("position").agg(
        *named({name: f"sum({name})" for name in ("positives", "negatives")})
    )

    def build_count_expr(count_col: str, predicted_positive: bool) -> str:
        return f"coalesce(sum({count_col}) FILTER (WHERE (position > threshold_percent) = {predicted_positive}), 0)"

    confusion_exprs = {
        "true_yes": build_count_expr("positives", True),
        "false_yes": build_count_expr("negatives", True),
        "true_no": build_count_expr("negatives", False),
        "false_no": build_count_expr("positives", False),
    }
    exploded_df = bucket_counts_df.selectExpr(
        "*", "explode(sequence(0, 100)) AS threshold_percent"
    )
    curve_df = exploded_df.groupBy("threshold_percent").agg(*named(confusion_exprs))
    metric_inputs = {
        "hits": "true_yes",
        "calls": "true_yes + false_yes",
        "support": "true_yes + false_no",
    }
    return with_sql_columns(curve_df, metric_inputs).select(
        *curve_df.columns, *named(SCORES)
    )


def roc_auc(counts_df: DataFrame) -> float | None:
    """Compute the exact ROC AUC, counting tied positive-negative pairs as half. Return None if either class is absent."""
    cumulative_df = with_running_totals(counts_df, [], ["score"], ["negatives"])
    auc_expr = "sum(positives * (negatives_before + negatives / 2)) / nullif(double(sum(positives)) * sum(negatives), 0)"
    return cumulative_df.selectExpr(auc_expr).collect()[0][0]
