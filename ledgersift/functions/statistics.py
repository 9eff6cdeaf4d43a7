"""Statistical functions that Spark lacks, or defines differently under the same name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCORE_EPSILON = 1e-15
_KOLMOGOROV_TERMS = 100


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(margin: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(F.negative(margin)))


def log_loss(is_positive: Column, score: Column | str = "score") -> Column:
    """Return the negative log-likelihood of the true label, clamping the score to keep it finite."""
    clamped = F.least(
        F.greatest(score, F.lit(_SCORE_EPSILON)), F.lit(1 - _SCORE_EPSILON)
    )
    return -F.log(F.when(is_positive, clamped).otherwise(1 - clamped))


def signed_log1p(value: Column | str) -> Column:
    """Apply a log transform that preserves sign, order and zero."""
    return F.signum(value) * F.log1p(F.abs(value))


def is_constant(value: Column | str) -> Column:
    """Aggregate: return whether all values are equal. Rounding error makes a zero-variance check unreliable."""
    return F.min(value) == F.max(value)


def sample_skewness(value: Column | str) -> Column:
    """Aggregate: return bias-adjusted skewness; null for fewer than three values, 0 for constant values."""
    n = F.count(value).cast("double")
    adjusted = F.try_divide(F.skewness(value) * F.sqrt(n * (n - 1)), n - 2)
    return F.when(n >= 3, F.when(is_constant(value), 0.0).otherwise(adjusted))


def equal_width_bin(
    column: str, low: float | None, high: float | None, num_bins: int
) -> Column:
    """Return the bin (1 to ``num_bins``) of a value between ``low`` and ``high``. The last bin includes ``high``."""
    if low == high:
        return F.lit(1)
    position = num_bins * (F.col(column).cast("double") - low) / (high - low)
    return F.least(F.floor(position) + 1, F.lit(num_bins)).cast("int")


def kolmogorov_pvalue(
    ks_statistic: Column, first_size: Column, second_size: Column
) -> Column:
    """Return the asymptotic two-sample Kolmogorov-Smirnov p-value with Stephens' (1970) correction."""
    sqrt_effective_n = F.sqrt(
        F.try_divide(first_size.cast("double") * second_size, first_size + second_size)
    )
    scaled = (
        sqrt_effective_n + 0.12 + F.try_divide(F.lit(0.11), sqrt_effective_n)
    ) * ks_statistic
    series = 2 * F.aggregate(
        F.sequence(F.lit(1), F.lit(_KOLMOGOROV_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.pow(F.lit(-1.0), k - 1) * F.exp(-2 * F.pow(k * scaled, 2)),
    )
    # The series converges too slowly to be used below 0.2, where the p-value is 1 to twelve decimal places.
    return (
        F.when(scaled < 0.2, 1.0)
        .when(series > 1, 1.0)
        .when(series < 1e-300, 0.0)
        .otherwise(series)
    )


def checksum(*columns: str) -> Column:
    """Aggregate: sum the row hashes. The result is order-independent but sensitive to duplicates and nulls."""
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20)"))
