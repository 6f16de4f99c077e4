"""Session-level joins with the catalog, for callers that need every session row.

The marts do not go through these: they aggregate sessions first and join
the catalog to the aggregates (see `marts`). These operators keep one row
per session and leave the physical join to Spark: adaptive execution
broadcasts the catalog when it is small at run time and otherwise runs a
sort-merge join whose skewed partitions (one title can hold a tenth of all
sessions) it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse import schema as S


def enrich_sessions(clean_sessions: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Clean sessions joined to every catalog row of their title.

    Sessions of titles missing from the catalog drop out; a title listed
    twice yields two rows per session. Columns: the title id, the other
    eleven session columns, then the catalog's five other columns.
    """
    return clean_sessions.join(clean_catalog, S.TITLE, "inner")


def explode_genres(enriched: DataFrame) -> DataFrame:
    """One row per enriched session and non-empty genre token, hours not split."""
    return (
        enriched.select(
            S.SESSION_ID,
            S.USER,
            S.TITLE,
            F.explode(S.GENRES).alias("genre"),
            S.HOURS,
            S.ADULT,
            S.KIDS,
            S.DATE,
        )
        .where(F.col("genre").isNotNull() & (F.col("genre") != ""))
    )


def orphan_titles(clean_sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Titles named by clean sessions but absent from the catalog.

    `sessions` counts the clean rows the join loses, `users` their distinct
    non-NULL users. A NULL title matches nothing and is reported as a NULL key.
    Sessions are counted per title before the anti-join, so the join sees one
    row per title.
    """
    per_title = clean_sessions.groupBy(S.TITLE).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct(S.USER).alias("users")
    )
    return per_title.join(catalog.select(S.TITLE), S.TITLE, "left_anti")


def enriched_rollup(
    clean_sessions: DataFrame, clean_catalog: DataFrame, keys: list[str], measures: dict[str, str]
) -> DataFrame:
    """Sums over enriched sessions grouped by `keys`, without the session-level join.

    Sessions are first summed per title, user and the session-side keys; each
    catalog row of a title then joins those sums, so a title listed k times
    contributes k times, as in the enriched sessions. `measures` maps output
    names to session columns to sum, or to "*" for a row count. The user is
    kept in the result so callers can count distinct users.
    """
    session_keys = [k for k in keys if k in clean_sessions.columns and k not in (S.TITLE, S.USER)]
    catalog_keys = [k for k in keys if k not in clean_sessions.columns]
    sums = [
        (F.count(F.lit(1)) if col == "*" else F.sum(col)).alias(name) for name, col in measures.items()
    ]
    per_pair = clean_sessions.groupBy(S.TITLE, S.USER, *session_keys).agg(*sums)
    return per_pair.join(clean_catalog.select(S.TITLE, *catalog_keys), S.TITLE, "inner")


def session_completion(enriched: DataFrame, user_content_mart: DataFrame) -> DataFrame:
    """Each enriched session of a known user with the user's completion of its title."""
    return enriched.where(F.col(S.USER).isNotNull()).select(S.SESSION_ID, S.USER, S.TITLE, S.HOURS).join(
        user_content_mart.select(S.USER, S.TITLE, "is_completed"), [S.USER, S.TITLE], "inner"
    ).select(S.SESSION_ID, S.USER, S.TITLE, S.HOURS, "is_completed")
