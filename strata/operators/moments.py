"""Exact, mergeable summary statistics: count, sum, mean, population variance, min and max.

Partials hold the count, the sum and the sum of squares, which add up to the same numbers however the rows are grouped.
A single square of a 64-bit value may have 38 digits, as many as a decimal holds, so the sum of squares is kept as two
decimals, ``squares_high * UNIT + squares_low``. Spark plans every aggregation here as a partial
aggregate in each task, one exchange of one row per group and task, and a final merge; a
group holding most of the rows is therefore combined map-side and never lands whole in one
task.

Mean and variance are derived exactly from the integers. With ``q`` the sum divided by n
rounded to an integer and ``r = S - q n``::

    n * variance = sum((x - q)^2) - r^2 / n,   sum((x - q)^2) = SS - q (S + r)

The difference on the right is taken in integers, again in two parts, and only then becomes a double. So nothing is lost
for values near 10^9 with a spread of 2, nor for values at the limits of 64 bits.

Speed: decimal accumulators cost a big-number addition per row. Values and squares that fit in 64 bits
are therefore cut into three limbs of 21 bits, whose sums stay in 64 bits for up to two million million
rows per group, and only the finished sums are put together as decimals. Larger squares alone are summed as
decimals. All of it is one aggregation over one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIG = "decimal(38,0)"
_SQUARE_SAFE = 3_037_000_499
LIMB_BITS = 21
PARTIAL_COLUMNS = ["n", "total_sum", "total_sum_sq", "minimum", "maximum"]
STATE_COLUMNS = [*PARTIAL_COLUMNS, "squares_high", "squares_low"]
STATS_COLUMNS = ["n", "total_sum", "mean", "variance", "minimum", "maximum"]


#: The weight of the high part of a sum of squares.
UNIT = 10**19


def _unit() -> Column:
    return F.lit(str(UNIT)).cast("decimal(20,0)")


def _divided(value: Column) -> tuple[Column, Column]:
    """How often ``UNIT`` goes into a decimal, and what is left, of the same sign."""
    high = F.call_function("div", value, _unit()).cast("decimal(19,0)")
    return high, value - (high * _unit()).cast(BIG)


def _limb_sums(value: Column, name: str) -> list[Column]:
    """Sums of the three limbs of a 64-bit value; the highest one carries the sign."""
    mask = F.lit((1 << LIMB_BITS) - 1)
    low, middle = value.bitwiseAND(mask), F.shiftright(value, LIMB_BITS).bitwiseAND(mask)
    limbs = [low, middle, F.shiftright(value, 2 * LIMB_BITS)]
    return [F.sum(limb).alias(f"{name}{place}") for place, limb in enumerate(limbs)]


def _joined(name: str) -> Column:
    parts = [
        (F.col(f"{name}{place}").cast("decimal(19,0)") * F.lit(str(1 << place * LIMB_BITS)).cast("decimal(14,0)")).cast(BIG)
        for place in range(3)
    ]
    return (parts[0] + parts[1] + parts[2]).cast(BIG)


def partial_moments(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Partial state per group: ``keys`` and ``STATE_COLUMNS``, in one aggregation.

    ``total_sum_sq`` is NULL when it needs more than 38 digits; the two parts of it always hold.
    """
    v = F.col(value).cast("long")
    # x * x fits in 64 bits exactly when |x| <= floor(sqrt(2^63 - 1)).
    fits = v.between(-_SQUARE_SAFE, _SQUARE_SAFE)
    large = v.cast("decimal(19,0)")
    high, low = _divided((large * large).cast(BIG))
    summed = df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        *_limb_sums(v, "_s"),
        *_limb_sums(F.when(fits, v * v).otherwise(F.when(v.isNotNull(), F.lit(0))), "_q"),
        *[F.coalesce(F.sum(F.when(~fits, part.cast(BIG))), F.lit(0).cast(BIG)).alias(name) for name, part in (("_high", high), ("_low", low))],
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    )
    parts = summed.select(
        *keys, "n", _joined("_s").alias("total_sum"), "minimum", "maximum",
        F.when(F.col("n") > 0, F.col("_high")).alias("squares_high"),
        (_joined("_q") + F.col("_low")).cast(BIG).alias("squares_low"),
    )
    return parts.select(*keys, *[_total_squares() if name == "total_sum_sq" else F.col(name) for name in STATE_COLUMNS])


def _total_squares() -> Column:
    """The sum of squares as one decimal; NULL if it needs more than 38 digits."""
    high = F.try_multiply(F.col("squares_high"), _unit()).cast(BIG)
    return F.try_add(high, F.col("squares_low")).cast(BIG).alias("total_sum_sq")


def merge_aggs() -> list[Column]:
    """Aggregate expressions that merge partial states (any grouping, any order)."""
    return [
        F.sum("n").alias("n"),
        *[F.sum(name).cast(BIG).alias(name) for name in ("total_sum", "squares_high", "squares_low")],
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    ]


def finish(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Turn merged partial state into ``n, total_sum, mean, variance, minimum, maximum``.

    A group with ``n = 0`` keeps NULL statistics.
    """
    n = F.col("n")
    s = F.col("total_sum")
    q = (s / n).cast(BIG)
    r = s - q * n
    # SS - q (S + r), part by part. The low part is brought between 0 and UNIT; both parts are then positive, so that
    # their sum as doubles loses nothing.
    factor_high, factor_low = _divided((s + r).cast(BIG))
    carry, low = _divided((F.col("squares_low") - (q * factor_low).cast(BIG)).cast(BIG))
    borrowed = F.when(low < 0, F.lit(1)).otherwise(F.lit(0))
    high = F.col("squares_high") - (q * factor_high).cast(BIG) + carry - borrowed
    dev_sq = high.cast("double") * float(UNIT) + (low + borrowed * _unit()).cast("double")
    has = n > 0
    mean = F.when(has, s.cast("double") / n)
    variance = F.when(has, dev_sq / n - F.pow(r.cast("double") / n, F.lit(2.0)))
    return partials.select(
        *keys,
        n.cast("bigint").alias("n"),
        s.cast(BIG).alias("total_sum"),
        mean.alias("mean"),
        variance.alias("variance"),
        F.col("minimum"),
        F.col("maximum"),
    )


def exact_stats(
    df: DataFrame, value: str, keys: list[str] | None = None, strict: bool = False
) -> DataFrame:
    """Exact statistics of a whole-number column, per group of ``keys`` (or overall).

    Without values the overall statistics are NULL (and no group appears); with ``strict``
    an input without any value raises ``ValueError`` instead.
    """
    keys = keys or []
    if strict and df.where(F.col(value).isNotNull()).isEmpty():
        raise ValueError("no values to summarise")
    return finish(partial_moments(df, value, keys), keys)


def merge_partials(partials: DataFrame, keys: list[str], strict: bool = False) -> DataFrame:
    """Merge partial states per ``keys`` into final statistics.

    With ``strict``, partials that hold no values at all raise ``ValueError``. Partials may lack the two parts of the sum
    of squares; where one of them also lacks the sum itself, the merged variance is NULL.
    """
    if strict and partials.where(F.col("n") > 0).isEmpty():
        raise ValueError("no values to merge")
    if "squares_high" not in partials.columns:
        whole = F.col("total_sum_sq")
        unknown = F.max((whole.isNull() & (F.col("n") > 0)).cast("int")) == 1
        high, low = _divided(whole)
        given = partials.withColumns({"squares_high": high.cast(BIG), "squares_low": low.cast(BIG)})
        merged = given.groupBy(*keys).agg(*merge_aggs(), unknown.alias("_unknown"))
        return finish(merged.withColumn("squares_high", F.when(~F.col("_unknown"), F.col("squares_high"))), keys)
    return finish(partials.groupBy(*keys).agg(*merge_aggs()), keys)


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    rel_tol: float = 1e-9,
    abs_tol: float = 1e-12,
    carry_left: tuple[str, ...] = (),
    carry_right: tuple[str, ...] = (),
) -> DataFrame:
    """Compare two statistics tables group by group (full outer match on ``keys``).

    Sums, minima and maxima must be equal (or both NULL); means and variances must satisfy
    ``|a - b| <= max(abs_tol, rel_tol * max(|a|, |b|))``. A group missing on one side
    fails every check. ``matches`` is the AND of the five checks. Columns named in
    ``carry_left`` / ``carry_right`` are passed through from that side under their own names.
    """
    lcols = ["total_sum", "minimum", "maximum", "mean", "variance"]
    a = left.select(
        *keys, *[F.col(c).alias(f"_l_{c}") for c in lcols], F.lit(True).alias("_l"),
        *[F.col(c).alias(f"_cl_{c}") for c in carry_left],
    )
    b = right.select(
        *keys, *[F.col(c).alias(f"_r_{c}") for c in lcols], F.lit(True).alias("_r"),
        *[F.col(c).alias(f"_cr_{c}") for c in carry_right],
    )
    j = a.join(b, keys, "full")
    both = F.col("_l").isNotNull() & F.col("_r").isNotNull()

    def equal(c: str) -> Column:
        return both & F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}"))

    def close(c: str) -> Column:
        x, y = F.col(f"_l_{c}"), F.col(f"_r_{c}")
        within = F.abs(x - y) <= F.greatest(F.lit(abs_tol), F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y)))
        same_nan = F.isnan(x) & F.isnan(y)
        return both & F.coalesce(within | same_nan, x.isNull() & y.isNull())

    out = j.select(
        *keys,
        equal("total_sum").alias("sum_equal"),
        equal("minimum").alias("min_equal"),
        equal("maximum").alias("max_equal"),
        close("mean").alias("mean_close"),
        close("variance").alias("variance_close"),
        *[F.col(f"_cl_{c}").alias(c) for c in carry_left],
        *[F.col(f"_cr_{c}").alias(c) for c in carry_right],
    )
    return out.withColumn(
        "matches",
        F.col("sum_equal") & F.col("min_equal") & F.col("max_equal") & F.col("mean_close") & F.col("variance_close"),
    )
