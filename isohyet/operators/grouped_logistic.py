"""Class-balanced logistic regression that fits one model per group, for all groups at once.

Fitting with MLlib would require a separate series of jobs per group, and ``applyInPandas`` would
load an entire group into one task. Instead, all models run Newton's method together. Rows are packed
once into single-group blocks. Each iteration joins the blocks to their group's coefficients and
computes a partial loss, gradient and Hessian per block. Spark sums these, and each group's Newton
step is solved in a task. Convergence takes about six iterations. The objective is the same as in
``logistic``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, posexplode

from isohyet.functions.sqltext import named, quoted
from isohyet.operators.logistic import L2_PENALTY
from isohyet.operators.lookups import Lookup
from isohyet.workspace import materialize

_MAX_PASSES = 100

# A model stops after a step whose predicted relative decrease in the objective is within this tolerance.
_TOLERANCE = 1e-7


def fit_balanced_per_group(
    df: DataFrame,
    group_col: str,
    features_col: str,
    label_col: str,
    copies: str | None = None,
    penalty: float = L2_PENALTY,
) -> DataFrame:
    """Return ``(group_col, coefficients, intercept)`` for each non-null group containing both classes, 0 and 1.

    ``features_col`` is an array column. ``copies`` names a frequency weight column: the number of
    identical rows that each row represents. There is no limit on the number or size of groups.
    """
    example_sql = f"concat({quoted(features_col)}, array(1D, {quoted(label_col)}, {quoted(copies) if copies else 1}))"
    examples_df = df.select(
        *named({"key": quoted(group_col), "example": example_sql})
    ).where("key IS NOT NULL")
    schema = f"key {examples_df.schema['key'].dataType.simpleString()}, block binary, size int, no double, yes double"
    blocks = materialize(
        examples_df.sortWithinPartitions("key").mapInArrow(_pack_blocks, schema)
    )

    states_df = _init_solver_states(blocks)
    for _ in range(_MAX_PASSES):
        state_lookup = Lookup(
            states_df, ["key"], figures={"running": "count_if(NOT finished)"}
        )
        if not state_lookup.figures.running:
            model_exprs = {
                "coefficients": "slice(point, 1, size(point) - 1)",
                "intercept": "element_at(point, -1)",
            }
            return state_lookup.rows.select(
                col("key").alias(group_col), *named(model_exprs)
            )
        derivatives_df = _aggregate_derivatives(
            state_lookup.attach(blocks, "block", how="inner").where("NOT finished")
        )
        updated_df = state_lookup.rows.join(derivatives_df, "key").mapInArrow(
            partial(_update_solver_states, penalty=penalty), states_df.schema
        )
        states_df = updated_df.union(state_lookup.rows.where("finished"))
    raise RuntimeError(f"The models did not converge in {_MAX_PASSES} passes.")


def with_group_probability(
    df: DataFrame, group_col: str, features_col: str, models_df: DataFrame, row_id: str
) -> DataFrame:
    """Add the ``probability`` predicted by each row's group model, or null if the group has no model."""
    joined_df = Lookup(
        models_df.toDF(group_col, "_coefficients", "_intercept"), [group_col]
    ).attach(df, row_id)
    products_sql = f"zip_with({quoted(features_col)}, _coefficients, (value, weight) -> value * weight)"
    logit_sql = (
        f"aggregate({products_sql}, _intercept, (total, product) -> total + product)"
    )
    return joined_df.selectExpr(
        *map(quoted, df.columns), f"1 / (1 + exp(-{logit_sql})) AS probability"
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive examples with the same key into a matrix of features, constant 1, label and frequency weight."""
    for batch in batches:
        matrix = (
            batch["example"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        if not np.isfinite(matrix).all():
            raise ValueError("Features must be finite and not null.")
        runs = pc.run_end_encode(batch["key"])
        blocks = np.split(matrix, runs.run_ends.to_numpy()[:-1])
        negative_counts, positive_counts = (
            [block[block[:, -2] == label, -1].sum() for block in blocks]
            for label in (0, 1)
        )
        param_counts = np.full(len(blocks), matrix.shape[1] - 2, np.int32)
        serialized = [block.tobytes() for block in blocks]
        yield pa.record_batch(
            {
                "key": runs.values,
                "block": serialized,
                "size": param_counts,
                "no": negative_counts,
                "yes": positive_counts,
            }
        )


def _init_solver_states(blocks: DataFrame) -> DataFrame:
    """Build each group's initial solver state. ``point`` holds the coefficients followed by the intercept."""
    class_counts_df = blocks.groupBy("key").agg(
        *named({"size": "max(size)", "no": "sum(no)", "yes": "sum(yes)"})
    )
    initial_state = {
        "class_weights": "array((no + yes) / (2 * no), (no + yes) / (2 * yes))",
        "point": "array_repeat(0D, size)",
        "step": "array_repeat(0D, size)",
        "objective": "double('inf')",
        "finished": "false",
    }
    return class_counts_df.where("no > 0 AND yes > 0").select(
        "key", *named(initial_state)
    )


def _aggregate_derivatives(blocks: DataFrame) -> DataFrame:
    """Return ``(key, sums)``: each group's loss, gradient and Hessian at its current parameters, as a flat array."""
    partial_sums = arrow_udf(_block_derivatives, "array<double>")(
        "block", "point", "class_weights"
    )
    element_sums_df = (
        blocks.select("key", posexplode(partial_sums))
        .groupBy("key", "pos")
        .agg(F.sum("col").alias("amount"))
    )
    return element_sums_df.groupBy("key").agg(
        expr("sort_array(collect_list(struct(pos, amount))).amount AS sums")
    )


def _block_derivatives(
    blocks: pa.Array, points: pa.Array, class_weights: pa.Array
) -> pa.Array:
    partial_sums = []
    for block, params, block_class_weights in zip(
        blocks, points, class_weights, strict=True
    ):
        matrix = np.frombuffer(block.as_py()).reshape(-1, len(params) + 2)
        x = matrix[:, :-2]
        y = matrix[:, -2]
        copies = matrix[:, -1]
        weight = copies * block_class_weights.values.to_numpy()[y.astype(int)]
        logits = x @ params.values.to_numpy()
        softplus = np.logaddexp(0, logits)
        prob = np.exp(logits - softplus)
        hessian = (x.T * (weight * prob * (1 - prob))) @ x
        partial_sums.append(
            np.hstack(
                [
                    weight @ (softplus - y * logits),
                    x.T @ (weight * (prob - y)),
                    hessian.ravel(),
                ]
            )
        )
    return pa.array(partial_sums, pa.list_(pa.float64()))


def _update_solver_states(
    batches: Iterator[pa.RecordBatch], penalty: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        states = batch.drop_columns(["sums"])
        pairs = zip(states.to_pylist(), batch["sums"], strict=True)
        updated_states = [
            state | _newton_step(state, sums.values.to_numpy(), penalty)
            for state, sums in pairs
        ]
        yield pa.RecordBatch.from_pylist(updated_states, states.schema)


def _newton_step(state: dict, sums: np.ndarray, penalty: float) -> dict:
    """Return the state updates for one Newton step, or backtrack by half the last step if the objective increased."""
    params = np.array(state["point"])
    num_params = len(state["point"])
    ridge = np.append(np.full(num_params - 1, penalty), 0.0)
    objective = sums[0] + ridge @ params**2 / 2
    if objective > state["objective"]:
        step = np.array(state["step"]) / 2
        return {"point": params - step, "step": step}
    gradient = sums[1 : num_params + 1] + ridge * params
    step = -np.linalg.solve(
        sums[num_params + 1 :].reshape(num_params, num_params) + np.diag(ridge),
        gradient,
    )
    converged = bool(-gradient @ step / 2 <= _TOLERANCE * objective)
    return {
        "point": params + step,
        "step": step,
        "objective": objective,
        "finished": converged,
    }
