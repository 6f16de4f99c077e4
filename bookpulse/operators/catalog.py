"""Catalog cleaning: duration imputation and genre-list parsing.

The catalog grows with the data, so its median is computed without holding
all values in one task (see `functions.quantiles`). Runs evaluate it once,
bringing one number to the driver, and pass it on as a literal; the lazy
form is a scalar subquery that Spark evaluates once per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.functions.columns import genre_tokens
from bookpulse.functions.quantiles import (
    DEFAULT_ACCURACY,
    bracket_aggregates,
    bracket_struct,
    lower_median_from_bracket,
    median_of,
)


NO_POSITIVE_DURATION = "catalog has no positive duration to impute missing durations from"


def usable_duration(c: Column | str = S.DURATION) -> Column:
    """True for a duration that is present, not NaN and positive."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def median_value(catalog: DataFrame, exact: bool = True) -> Column:
    """The imputation median as a scalar subquery over every catalog row.

    Exact mode gives the lower median of the usable durations (an element of
    them); approximate mode gives `percentile_approx` with a rank error of at
    most 1 / 10000. Evaluating it fails with a clear error when no duration
    is usable.
    """
    usable = F.when(usable_duration(), F.col(S.DURATION))
    if exact:
        stats = catalog.agg(*bracket_aggregates(usable)).select(bracket_struct(F.col("_n"), F.col("_q")))
        s = stats.scalar()
        n, m = s.getField("_n"), median_of(catalog.select(usable.alias("_v")), s)
    else:
        stats = catalog.agg(
            F.struct(
                F.count(usable).alias("_n"), F.percentile_approx(usable, 0.5, DEFAULT_ACCURACY).alias("_m")
            )
        )
        s = stats.scalar()
        n, m = s.getField("_n"), s.getField("_m")
    return F.when(n == 0, F.raise_error(F.lit(NO_POSITIVE_DURATION))).otherwise(m).cast("double")


def median_duration(catalog: DataFrame, exact: bool = True) -> DataFrame:
    """One row: the imputation median and how many rows supply or receive it."""
    return catalog.agg(
        F.count_if(usable_duration()).alias("positive_count"),
        F.count_if(~usable_duration()).alias("imputed_count"),
    ).select(median_value(catalog, exact).alias("median_duration"), "positive_count", "imputed_count")


def imputation_median(catalog: DataFrame, exact: bool = True) -> float:
    """Evaluate the imputation median once, as two small jobs returning one row each.

    The first aggregates the count and an approximate bracket of the usable
    durations; in exact mode the second counts the durations below the
    bracket and the distinct ones inside it, and picks the lower median.
    Runs use this so that every later plan carries the median as a literal.
    Raises ValueError when no duration is usable.
    """
    usable = F.when(usable_duration(), F.col(S.DURATION))
    if not exact:
        row = catalog.agg(
            F.count(usable).alias("n"), F.percentile_approx(usable, 0.5, DEFAULT_ACCURACY).alias("m")
        ).first()
        if row["n"] == 0:
            raise ValueError(NO_POSITIVE_DURATION)
        return float(row["m"])
    stats = catalog.agg(*bracket_aggregates(usable)).first()
    if stats["_n"] == 0:
        raise ValueError(NO_POSITIVE_DURATION)
    tagged = catalog.select(
        usable.alias("_v"),
        F.lit(stats["_n"]).alias("_n"),
        F.lit(stats["_q"][0]).alias("_lo"),
        F.lit(stats["_q"][1]).alias("_hi"),
    )
    return float(lower_median_from_bracket(tagged).first()["_m"])


def impute_median_duration(catalog: DataFrame, exact: bool = True, median: float | None = None) -> DataFrame:
    """Replace NULL, NaN, zero and negative durations by the catalog median.

    The median is taken over every catalog row, whatever filters the sessions
    get. Rows with a usable duration keep it exactly. Pass `median` when it is
    already known (see `imputation_median`); otherwise it is a scalar subquery.
    """
    m = F.lit(median) if median is not None else median_value(catalog, exact)
    return catalog.withColumn(S.DURATION, F.when(usable_duration(), F.col(S.DURATION)).otherwise(m))


def parse_genre_list(catalog: DataFrame) -> DataFrame:
    """Each catalog row's id with its genre text parsed to a list of tokens."""
    return catalog.select(S.TITLE, genre_tokens(S.GENRES).alias(S.GENRES))


def clean_catalog(catalog: DataFrame, exact: bool = True, median: float | None = None) -> DataFrame:
    """The clean catalog: imputed durations and parsed genre lists, one row per stored row."""
    return impute_median_duration(catalog, exact, median).withColumn(S.GENRES, genre_tokens(S.GENRES))


# Per-title profiles. A title listed k times in the catalog pairs every one of
# its sessions with k catalog rows, so every session-level sum over enriched
# sessions equals the plain session sum times k. The marts aggregate sessions
# first and apply these multiplicities afterwards, on far fewer rows.


def title_profile(clean: DataFrame) -> DataFrame:
    """(title, copies, max_duration): catalog rows per title and their largest duration."""
    return clean.groupBy(S.TITLE).agg(
        F.count(F.lit(1)).alias("copies"), F.max(S.DURATION).alias("max_duration")
    )


def title_types(clean: DataFrame) -> DataFrame:
    """(title, main_content_type, copies): catalog rows per title and type, NULL type included."""
    return clean.groupBy(S.TITLE, S.CONTENT_TYPE).agg(F.count(F.lit(1)).alias("copies"))


def title_genres(clean: DataFrame) -> DataFrame:
    """(title, genre, occurrences): how often each non-empty token appears across a title's rows."""
    return (
        clean.select(S.TITLE, F.explode(S.GENRES).alias("genre"))
        .where(F.col("genre").isNotNull() & (F.col("genre") != ""))
        .groupBy(S.TITLE, "genre")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
