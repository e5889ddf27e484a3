"""Exact order statistics over groups of any size, from counts alone.

Both exact percentiles (interpolated between order statistics) and weighted percentiles
reduce to one question: per group, which is the first value, in ascending order, whose
cumulative weight reaches a threshold ``t``? (For the r-th order statistic the weight
is the row count and ``t = r + 1``.)

The value is found digit by digit. A double's bits, read as a whole number, sort like the
double itself. They are cut into three digits; for each digit in turn, weights are summed per
digit among the values that share the digits found so far, and the running sum over those few
sums tells the next digit. Sums combine before they are shuffled, so one recording that holds
a large share of all rows costs no task more than another, and no values are ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.session import materialize

DIGITS = (42, 21, 0)  # lowest bit of each digit
TIE_TOLERANCE = 1e-9
SMALLEST = 2.0 ** -1022  # below it a double's exponent no longer falls


def sort_key(value: str) -> Column:
    """The bits of a finite double as a whole number that sorts like the double."""
    size = F.abs(F.col(value))
    # The logarithm may be a rounding error off at a power of two.
    guess = F.floor(F.log2(F.greatest(size, F.lit(SMALLEST)))).cast("int")
    two = lambda e: F.pow(F.lit(2.0), e)
    exponent = F.when(two(guess) > size, guess - 1).when(two(guess + 1) <= size, guess + 1).otherwise(guess)
    exponent = F.greatest(exponent, F.lit(-1022))
    # Twice the leading bit is counted in the exponent's place, as in the double itself.
    bits = (exponent + 1022).cast("long") * (1 << 52) + (size / two(exponent) * float(1 << 52)).cast("long")
    return F.when(F.col(value) < 0, -bits).otherwise(bits)


def first_reaching(per_value: DataFrame, group, value: str, targets: DataFrame) -> DataFrame:
    """Per group and target: the first value whose cumulative weight reaches ``t``.

    ``per_value``: group columns, ``value`` and its weight ``_w``. ``targets``: group columns, a
    target id ``_tid`` and threshold ``t``. Returns group columns, ``_tid`` and ``value``; a
    threshold above the group's total weight finds nothing.
    """
    g = list(group)
    keys = [*g, "_tid"]
    rows = materialize(per_value.select(*g, value, "_w", sort_key(value).alias("_bits")))
    found = targets.select(*keys, F.col("t").alias("_t"))
    for low in DIGITS:
        digits, sums = F.shiftright("_bits", low).alias("_digits"), [F.sum("_w").alias("_sum"), F.min(value).alias(value)]
        if low == DIGITS[0]:
            sums = rows.groupBy(*g, digits).agg(*sums).join(found, g)
        else:
            known = F.shiftright("_bits", above) == F.col("_prefix")
            sums = rows.join(found, g).where(known).groupBy(*keys, digits).agg(*sums, F.first("_t").alias("_t"))
        upto = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_digits"))
        found = (sums.withColumn("_upto", upto).where(F.col("_upto") >= F.col("_t")).groupBy(*keys)
                 .agg(F.min(F.struct("_digits", "_upto", "_sum", "_t", value)).alias("_c"))
                 .select(*keys, (F.col("_c._t") - (F.col("_c._upto") - F.col("_c._sum"))).alias("_t"),
                         F.col("_c._digits").alias("_prefix"), F.col(f"_c.{value}").alias("_found")))
        above = low
    return found.select(*keys, F.col("_found").alias(value))


def running_sums(rows: DataFrame, group, order: str, columns: list[str], rows_together: int = 1_000_000) -> DataFrame:
    """Adds ``<column>_upto`` per group: the sum over all rows up to this one by ``order`` (distinct values).

    The rows are cut by range into parts of about ``rows_together``. A sum is that of the parts before,
    and a running one within its own, so that no task sorts a whole group.
    """
    g, rows = list(group), materialize(rows)
    ranged = materialize(rows.repartitionByRange(1 + rows.count() // rows_together, *g, order).withColumn("_part", F.spark_partition_id()))
    parts, inner = Window.partitionBy(*g).orderBy("_part"), Window.partitionBy(*g, "_part").orderBy(order)
    before = ranged.groupBy(*g, "_part").agg(*[F.sum(c).alias(c) for c in columns]).select(
        *g, "_part", *[(F.sum(c).over(parts) - F.col(c)).alias(f"_{c}_before") for c in columns])
    return (ranged.withColumns({f"_{c}_within": F.sum(c).over(inner) for c in columns}).join(before, [*g, "_part"])
            .select(*rows.columns, *[(F.col(f"_{c}_within") + F.col(f"_{c}_before")).alias(f"{c}_upto") for c in columns]))


def _wide(found: DataFrame, group: list[str], value: str, targets: int) -> DataFrame:
    """One column per target, named by its number."""
    return found.groupBy(*group).agg(*[F.max(F.when(F.col("_tid") == i, F.col(value))).alias(str(i)) for i in range(targets)])


def exact_percentiles(df: DataFrame, value: str, qs: dict[str, float], group) -> DataFrame:
    """Per group: for each output name, the q-th percentile of ``value`` interpolated
    linearly between order statistics (position q * (n - 1) from 0). NULLs are ignored;
    repeated values count.
    """
    g = list(group)
    used = df.where(F.col(value).isNotNull())
    per_value = used.groupBy(*g, value).agg(F.count(F.lit(1)).cast("double").alias("_w"))
    n = materialize(used.groupBy(*g).agg(F.count(F.lit(1)).cast("double").alias("_n")))
    places = [F.lit(float(q)) * (F.col("_n") - 1) for q in qs.values()]
    ranks = [rank(pos) + 1 for pos in places for rank in (F.floor, F.ceil)]
    targets = n.select(*g, F.posexplode(F.array(*[r.cast("double") for r in ranks])).alias("_tid", "t"))
    out = _wide(first_reaching(per_value, g, value, targets), g, value, len(ranks)).join(n, g)
    between = lambda i, pos: F.col(str(2 * i)) + (pos - F.floor(pos)) * (F.col(str(2 * i + 1)) - F.col(str(2 * i)))
    return out.select(*g, *[between(i, pos).alias(name) for i, (name, pos) in enumerate(zip(qs, places))])


def weighted_percentiles(df: DataFrame, value: str, weight: str, qs: dict[str, float],
                         group=("recordingId", "laneId"), count_name: str = "n_frames") -> DataFrame:
    """One row per group: the weighted percentile for each output name in ``qs``.

    Rows with a NULL value or a weight not above 0 are dropped first; ``count_name``
    counts the rows used. ``q`` is clipped to [0, 1]; no interpolation.
    """
    g = list(group)
    used = df.where(F.col(value).isNotNull() & (F.col(weight) > 0))
    per_value = used.groupBy(*g, value).agg(F.sum(weight).alias("_w"))
    tot = materialize(used.groupBy(*g).agg(F.sum(weight).alias("_total"), F.count(F.lit(1)).cast("bigint").alias(count_name)))
    # A cumulative sum equal to q * total in exact arithmetic may land a rounding error
    # below it, depending on the summation order; such near-ties count as reached.
    shares = [min(max(float(q), 0.0), 1.0) - TIE_TOLERANCE for q in qs.values()]
    targets = tot.select(*g, F.posexplode(F.array(*[F.lit(q) * F.col("_total") for q in shares])).alias("_tid", "t"))
    wide = _wide(first_reaching(per_value, g, value, targets), g, value, len(shares))
    return (tot.join(wide, g, "left")
            .select(*g, *[F.col(str(i)).alias(n) for i, n in enumerate(qs)], count_name))


def lane_weighted_percentiles(df: DataFrame, value: str, weight: str, qs: dict[str, float]) -> DataFrame:
    return weighted_percentiles(df, value, weight, qs, ("recordingId", "laneId"))
