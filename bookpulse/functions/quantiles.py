"""Exact lower medians computed in a distributed way.

The lower median of n values is the smallest value v such that at least half
of the values are <= v (an element, never an average: 2 for {1, 2, 3, 4}).

Spark's exact percentile aggregates keep every distinct value of a group in
one task. Here the work stays distributed instead:

1. one aggregation computes, per group, the count n and an approximate
   bracket [lo, hi] around the median rank with `percentile_approx`, whose
   rank error is at most n / accuracy;
2. a second pass counts the values below lo and the distinct values inside
   the bracket, which holds only about 8 / accuracy of the group's rows;
3. a running sum over those few distinct values finds the first value whose
   cumulative count reaches ceil(n / 2).

Repeated values collapse into one row with a count in step 2, so a value
held by a third of all rows costs one row. NULL values are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
_HALF_WIDTH = 4.0


def bracket_aggregates(value: Column, accuracy: int = DEFAULT_ACCURACY) -> list[Column]:
    """Aggregates giving `_n` (non-NULL count) and the bracket `_q` = [lo, hi] of `value`."""
    w = _HALF_WIDTH / accuracy
    return [
        F.count(value).alias("_n"),
        F.percentile_approx(value, [0.5 - w, 0.5 + w], accuracy).alias("_q"),
    ]


def _pick(candidates: DataFrame, groups: list[str]) -> DataFrame:
    """From (groups, _n, _c, _k) rows, the lower median per group as `_m`."""
    order = Window.partitionBy(*groups).orderBy(F.col("_c").asc_nulls_first())
    running = candidates.withColumn(
        "_cum", F.sum("_k").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    rank = F.ceil(F.col("_n") / F.lit(2))
    picked = running.groupBy(*groups, "_n").agg(
        F.min(F.when(F.col("_c").isNotNull() & (F.col("_cum") >= rank), F.col("_c"))).alias("_m"),
        F.max(F.when(F.col("_c").isNull(), F.col("_k"))).alias("_below"),
    )
    missed = F.col("_m").isNull() | (F.coalesce(F.col("_below"), F.lit(0)) >= rank)
    return picked.select(
        *groups,
        "_n",
        F.when(missed, F.raise_error(F.lit("median bracket missed the median rank")))
        .otherwise(F.col("_m"))
        .cast("double")
        .alias("_m"),
    )


def _candidates(values: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, _n, _v, _lo, _hi) rows to (groups, _n, _c, _k); rows below the bracket collapse to _c NULL."""
    return (
        values.where(F.col("_v").isNotNull() & (F.col("_v") <= F.col("_hi")))
        .select(*groups, "_n", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_c"))
        .groupBy(*groups, "_n", "_c")
        .agg(F.count(F.lit(1)).alias("_k"))
    )


def lower_median_by_group(
    df: DataFrame,
    value: str | Column,
    groups: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    out: str = "median",
    few_groups: bool = False,
) -> DataFrame:
    """Exact lower median of `value` for each group; NULL keys form groups.

    `value` must hold no NaN; NULL values are ignored. Returns the group
    columns, `n` (the group's non-NULL count) and `out`. Set `few_groups`
    when the number of groups has a small fixed bound (weekdays, say): the
    per-group brackets are then broadcast, so a group holding most rows is
    never shuffled to one task.
    """
    groups = list(groups)
    if not groups:
        return exact_lower_median(df, value, accuracy).select("n", F.col("median").alias(out))
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*groups, v.alias("_v"))
    brackets = (
        values.groupBy(*groups)
        .agg(*bracket_aggregates(F.col("_v"), accuracy))
        .select(
            *[F.col(g).alias(f"_b_{g}") for g in groups],
            "_n",
            F.col("_q")[0].alias("_lo"),
            F.col("_q")[1].alias("_hi"),
        )
    )
    if few_groups:
        brackets = F.broadcast(brackets)
    cond = None
    for g in groups:
        c = values[g].eqNullSafe(brackets[f"_b_{g}"])
        cond = c if cond is None else cond & c
    tagged = values.join(brackets, cond, "inner").drop(*[f"_b_{g}" for g in groups])
    picked = _pick(_candidates(tagged, groups), groups)
    return picked.select(*groups, F.col("_n").alias("n"), F.col("_m").alias(out))


def lower_median_from_bracket(tagged: DataFrame) -> DataFrame:
    """One row `_m`: the lower median of `_v`, given columns `_n`, `_lo` and `_hi` on every row."""
    return _pick(_candidates(tagged, []), []).select("_m")


def median_of(values: DataFrame, stats: Column) -> Column:
    """The lower median of `values._v` as a scalar subquery.

    `stats` is a scalar struct (_n, _lo, _hi) from `bracket_aggregates` over
    the same values, so callers can compute it in an aggregation they run
    anyway.
    """
    tagged = values.select(
        "_v",
        stats.getField("_n").alias("_n"),
        stats.getField("_lo").alias("_lo"),
        stats.getField("_hi").alias("_hi"),
    )
    return _pick(_candidates(tagged, []), []).select("_m").scalar()


def bracket_struct(n: Column, q: Column) -> Column:
    """The (_n, _lo, _hi) struct `median_of` reads, from `_n` and `_q` aggregates."""
    return F.struct(n.alias("_n"), q[0].alias("_lo"), q[1].alias("_hi"))


def exact_lower_median(df: DataFrame, value: str | Column, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact lower median over all rows: one row (n, median), median NULL when n = 0."""
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(v.alias("_v"))
    stats = values.agg(*bracket_aggregates(F.col("_v"), accuracy)).select(
        bracket_struct(F.col("_n"), F.col("_q")).alias("s")
    )
    return stats.select(F.col("s._n").alias("n"), median_of(values, stats.select("s").scalar()).alias("median"))
