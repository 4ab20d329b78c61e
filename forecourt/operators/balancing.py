"""Matrix balancing: fit a table with missing cells as the product of row factors and column factors."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    try_element_at,
)

from forecourt.operators.joins import lookup_join
from forecourt.sources.workspace import materialize, materialize_and_count

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Solver state per table: column factors, their latest relative change, and recent solutions and steps in log space.
_STATE_SCHEMA = (
    "table string, factors map<int,double>, change double, "
    "solutions array<array<double>>, steps array<array<double>>"
)
# Number of previous iterations used for Anderson acceleration, and the step size below which they are just noise.
_ANDERSON_DEPTH = 5
_NOISE_FLOOR = 1e-10


class ConvergenceError(RuntimeError):
    """Raised when a solver does not converge within its iteration limit."""


def with_fitted_values(
    cells: DataFrame, tolerance: float = 1e-9, max_passes: int = 100
) -> DataFrame:
    """Add a ``fitted`` value for each positive ``amount``, preserving the row and column totals.

    ``cells`` has one amount per ``row`` and integer ``column``, and each row belongs to one ``table``.
    A table may have any number of rows, but only about as many columns as there are calendar months.

    Iterative proportional fitting needs hundreds of iterations when rows share few columns. The spectral
    method of Maystre and Grossglauser (2015) needs only a few: each iteration aggregates the flow between
    every pair of columns and uses the stationary distribution of those flows as the column factors.
    """
    row_window = Window.partitionBy("row")
    row_aggregates = {
        "_columns": array_sort(collect_list("column").over(row_window)),
        "_total": F.sum("amount").over(row_window),
    }
    enriched_df = materialize(cells.withColumns(row_aggregates))
    # Pre-aggregate rows with the same sparsity pattern. They act as one row, so each iteration reads far less data.
    patterns = materialize(
        enriched_df.groupBy("table", "_columns", "column").agg(
            F.sum("amount").alias("amount")
        )
    )

    state = cells.sparkSession.createDataFrame([], _STATE_SCHEMA).limit(0)
    for _ in range(max_passes):
        cogrouped = (
            _compute_flows(lookup_join(patterns, state, ["table"], "left"))
            .groupBy("table")
            .cogroup(state.groupBy("table"))
        )
        state, num_unconverged = materialize_and_count(
            cogrouped.applyInPandas(_next_state, _STATE_SCHEMA),
            col("change") > tolerance,
        )
        if not num_unconverged:
            fitted = (
                col("_total").cast("double")
                * _column_factor(col("column"))
                / _row_exposure()
            )
            return lookup_join(enriched_df, state, ["table"]).select(
                *cells.columns, fitted.alias("fitted")
            )
    raise ConvergenceError(
        f"The column factors still moved by more than {tolerance} after {max_passes} passes"
    )


def _column_factor(column: Column) -> Column:
    return coalesce(try_element_at("factors", column), lit(1.0))


def _row_exposure() -> Column:
    return aggregate(
        "_columns", lit(0.0), lambda acc, column: acc + _column_factor(column)
    )


def _compute_flows(patterns: DataFrame) -> DataFrame:
    """Compute the flow from each ``source`` column to each ``column`` of a table, using the current factors."""
    return (
        patterns.withColumn("flow", col("amount").cast("double") / _row_exposure())
        .withColumn("source", explode("_columns"))
        .groupBy("table", "source", "column")
        .agg(F.sum("flow").alias("flow"))
    )


def _next_state(flows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    """Solve for one table's column factors and apply Anderson acceleration over the last few iterations."""
    rates = flows.pivot(index="source", columns="column", values="flow").fillna(0.0)
    solution = np.log(stationary_distribution(rates.to_numpy()))
    solutions, steps = [solution], [solution]
    if not state.empty:
        previous = state.iloc[0]
        steps = [solution - np.log(rates.columns.map(previous.factors).to_numpy())]
        # Only use the history while the steps are shrinking and larger than rounding noise.
        if _NOISE_FLOOR < np.linalg.norm(steps[0]) < np.linalg.norm(previous.steps[-1]):
            solutions = [*previous.solutions[-_ANDERSON_DEPTH:], solution]
            steps = [*previous.steps[-_ANDERSON_DEPTH:], *steps]
            coefficients = np.linalg.lstsq(
                np.diff(steps, axis=0).T, steps[-1], rcond=1e-10
            )[0]
            solution = solution - coefficients @ np.diff(solutions, axis=0)
    factors = dict(zip(rates.columns, np.exp(solution)))
    return pd.DataFrame(
        [(flows["table"].iloc[0], factors, np.abs(steps[-1]).max(), solutions, steps)]
    )


def stationary_distribution(rates: np.ndarray) -> np.ndarray:
    """Return a Markov chain's stationary weights, scaled so the first state of each connected component is 1.

    Uses Grassmann-Taksar-Heyman (GTH) elimination, which is numerically stable because it never subtracts.
    """
    rates = rates.copy()
    outflow = np.zeros(len(rates))
    for state in range(len(rates) - 1, 0, -1):
        outflow[state] = rates[state, :state].sum()
        if outflow[state]:
            rates[:state, :state] += (
                np.outer(rates[:state, state], rates[state, :state]) / outflow[state]
            )
    weights = np.ones(len(rates))
    for state in np.flatnonzero(outflow):
        weights[state] = weights[:state] @ rates[:state, state] / outflow[state]
    return weights
