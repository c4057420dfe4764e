"""Column expressions for percentages, probabilities and losses. Arguments are column names or SQL function calls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEUTRAL = 0.5

# Below this count, floating-point division error cannot create a false tie when rounding to two decimals.
_MAX_EXACT_DOUBLE_COUNT = 4 * 10**11


def percent(count: str, total: str) -> Column:
    """Return 100 * count / total, rounded half to even at two decimals, or null when `total` is 0."""
    double_expr = f"bigint(rint(try_divide({count} * 10000D, {total}))) / 100"
    decimal_expr = f"double(bround(try_divide({count}::DECIMAL(19, 0), {total}::DECIMAL(19, 0)), 4) * 100)"
    return F.expr(
        f"IF(abs(double({count})) < {_MAX_EXACT_DOUBLE_COUNT}, {double_expr}, {decimal_expr})"
    )


def is_probability(value: str) -> Column:
    """Check whether `value` is in [0, 1]. Never true for null or NaN."""
    return F.expr(f"{value} BETWEEN 0 AND 1")


def sigmoid(logit: str) -> Column:
    return F.expr(f"1 / (1 + exp(-{logit}))")


def cross_entropy(probability: str, label: str) -> Column:
    """Compute binary cross-entropy against a soft label, clamping `probability` to keep the loss finite at 0 and 1."""
    clamped = f"least(greatest({probability}, 0.0000001D), 0.9999999D)"
    return F.expr(f"-{label} * ln({clamped}) - (1 - {label}) * ln(1 - {clamped})")


def logit_cross_entropy(logit: str, label: str) -> Column:
    """Compute binary cross-entropy from a logit, which needs no clamping."""
    return F.expr(
        f"greatest({logit}, 0D) - {logit} * {label} + log1p(exp(-abs({logit})))"
    )


def wilson_lower_bound(successes: str, total: str, z: float) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion `successes / total`."""
    n = f"double({total})"
    proportion = f"({successes} / {total})"
    z_squared = f"{z * z}D"
    margin = f"{z}D * sqrt({proportion} * (1 - {proportion}) / {n} + {z_squared} / (4 * {n} * {n}))"
    return F.expr(
        f"({proportion} + {z_squared} / (2 * {n}) - {margin}) / (1 + {z_squared} / {n})"
    )


def two_proportion_z_score(
    positive: str, total: str, other_positive: str, other_total: str
) -> Column:
    """Return the pooled z statistic for the difference between two proportions, or 0 when they are equal."""
    difference = f"({positive} / {total} - {other_positive} / {other_total})"
    pooled = f"(({positive} + {other_positive}) / ({total} + {other_total}))"
    standard_error = (
        f"sqrt({pooled} * (1 - {pooled}) * (1 / {total} + 1 / {other_total}))"
    )
    return F.expr(f"IF({difference} = 0, 0D, {difference} / {standard_error})")
