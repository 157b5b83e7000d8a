"""Statistical expressions that Spark lacks, or whose built-in versions fail on constant data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Hourly means of a constant series differ by rounding error, so a range within this tolerance counts as constant.
ROUNDING_TOLERANCE = 1e-9

# Rational approximation of the normal tail (Hart, Computer Approximations, 1968), highest power first.
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Rational approximation of its inverse (Abramowitz and Stegun, formula 26.2.23), highest power first.
QUANTILE_NUMERATOR = (0.010328, 0.802853, 2.515517)
QUANTILE_DENOMINATOR = (0.001308, 0.189269, 1.432788, 1.0)


def over(aggregate: Column, window: WindowSpec | None) -> Column:
    """Apply an aggregate over ``window`` if given; otherwise leave it as a group aggregate."""
    return aggregate.over(window) if window else aggregate


def span(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute the range (max minus min) over a group or window."""
    return over(F.max(value), window) - over(F.min(value), window)


def pearson(
    x: Column, y: Column, tolerance: float = 0.0, window: WindowSpec | None = None
) -> Column:
    """Aggregate non-null pairs into a Pearson correlation, or null if either range is at most ``tolerance``."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    stddev_product = over(F.stddev_pop(x), window) * over(F.stddev_pop(y), window)
    correlation = clip(
        F.try_divide(over(F.covar_pop(x, y), window), stddev_product), -1.0, 1.0
    )
    return F.when(
        (span(x, window) > tolerance) & (span(y, window) > tolerance), correlation
    )


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip ``value`` to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts into their mode, ignoring nulls and breaking ties by the smallest value."""
    return F.min(
        F.when(
            value.isNotNull(), F.struct((-count).alias("rarity"), value.alias("value"))
        )
    )["value"]


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF, with an absolute error of about 1e-15."""
    # Cap |z| at 40 to keep the polynomials from overflowing; the tail is 0 well before that.
    abs_z = F.least(F.abs(z), F.lit(40.0))
    ratio = _evaluate_polynomial(TAIL_NUMERATOR, abs_z) / _evaluate_polynomial(
        TAIL_DENOMINATOR, abs_z
    )
    return 0.5 + F.signum(z) * (0.5 - F.exp(-z * z / 2) * ratio)


def normal_quantile(p: Column) -> Column:
    """Approximate the inverse standard normal CDF at probability ``p`` in (0, 1), with an error below 5e-4."""
    t = F.sqrt(-2 * F.log(F.least(p, 1 - p)))
    return F.signum(p - 0.5) * (
        t
        - _evaluate_polynomial(QUANTILE_NUMERATOR, t)
        / _evaluate_polynomial(QUANTILE_DENOMINATOR, t)
    )


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        F.lit(coefficients[0]),
    )
