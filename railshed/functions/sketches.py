"""Fixed-size quantile sketches for approximate ranking without a global sort."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railshed.functions.columns import ColumnOrName

# A sketch of 2**9 - 1 quantiles estimates the percentile rank of any value to within 0.0015.
SKETCH_DEPTH = 9


def sketch_size(depth: int = SKETCH_DEPTH) -> int:
    """Return the number of quantiles that a binary search of ``depth`` steps can cover."""
    return 2**depth - 1


def quantile_sketch(value: ColumnOrName, depth: int = SKETCH_DEPTH) -> Column:
    """Aggregate values into evenly spaced approximate quantiles, each representing an equal fraction of rows."""
    num_quantiles = sketch_size(depth)
    probabilities = ", ".join(
        f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles)
    )
    return F.percentile_approx(
        value, F.expr(f"array({probabilities})"), 4 * num_quantiles
    )


def sketch_search_exprs(
    sketch: str, condition: str, output_col: str, depth: int = SKETCH_DEPTH
) -> list[str]:
    """Build select expressions that count the quantiles satisfying ``condition`` into ``output_col``.

    ``condition`` is a SQL fragment such as ``< value``. The binary search is unrolled into one temporary
    column per step, which, unlike a higher-order function over the array, stays in whole-stage codegen.
    """
    current_count, exprs = "0", []
    for power in reversed(range(depth)):
        step_col = f"{output_col}_{power}" if power else output_col
        pivot = f"get({sketch}, {current_count} | {2**power - 1})"
        exprs.append(
            f"{current_count} | IF({pivot} {condition}, {2**power}, 0) AS {step_col}"
        )
        current_count = step_col
    return exprs


def percentile_rank_exprs(sketch: str, value: str, output_col: str) -> list[str]:
    """Build select expressions for the approximate percentile rank of ``value``, counting ties as half.

    The upper bound of a tie is found with a higher-order function. This also breaks up whole-stage codegen,
    whose output would otherwise grow too large for the JVM to compile when several columns are ranked.
    """
    lower_bound = f"{output_col}_under"
    step_sizes = ", ".join(str(2**power) for power in reversed(range(SKETCH_DEPTH)))
    step_fn = f"(_at, _by) -> _at + IF(get({sketch}, _at + _by - 1) <= {value}, _by, 0)"
    upper_bound = f"IF(get({sketch}, {lower_bound}) = {value}, aggregate(array({step_sizes}), 0, {step_fn}), {lower_bound})"
    return [
        *sketch_search_exprs(sketch, f"< {value}", lower_bound),
        f"({lower_bound} + {upper_bound}) / {2 * sketch_size()} AS {output_col}",
    ]
