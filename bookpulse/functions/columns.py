"""Scalar column expressions: date parsing, validity, genre lists and labels.

Each helper returns a Catalyst expression, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookpulse import schema as S

# A session may last from 0 to 24 hours, both ends included.
MAX_SESSION_HOURS = 24.0

# Label given to sessions that carry no application version.
DEFAULT_APP_VERSION = "unknown"

# Lower-case Russian weekday names in dayofweek() order: 1 = Sunday ... 7 = Saturday.
WEEKDAY_LABELS_RU = (
    "воскресенье",
    "понедельник",
    "вторник",
    "среда",
    "четверг",
    "пятница",
    "суббота",
)

# The text form of a business day: four, two and two ASCII digits.
_ISO_DAY = r"^\s*(\d{4}-\d{2}-\d{2})\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd` text, ignoring white space at both ends.

    Anything else, including impossible days such as 2024-11-31, gives NULL
    instead of failing the job.
    """
    day = F.regexp_extract(_col(text), _ISO_DAY, 1)
    return F.when(day != "", day.try_cast("date"))


def hours_in_range(c: Column | str) -> Column:
    """True when the value is present, not NaN and within 0..24 hours."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c <= MAX_SESSION_HOURS)


def valid_session_hours() -> Column:
    """The session validity rule: both hour measures are usable."""
    return hours_in_range(S.HOURS) & hours_in_range(S.LONG_HOURS)


def genre_tokens(text: Column | str) -> Column:
    """Split a quoted genre list such as `'A', 'B'` into its tokens.

    The list is cut at every comma followed by one space; each piece loses
    spaces at both ends, then one leading and one trailing apostrophe. The
    rule is deliberately not quote-aware: `'Prose, poetry'` yields two tokens.
    """
    return F.transform(
        F.split(_col(text), ", "),
        lambda token: F.regexp_replace(F.trim(token), r"^'|'\z", ""),
    )


def weekday_label(day: Column | str, labels: tuple[str, ...] = WEEKDAY_LABELS_RU) -> Column:
    """Weekday name of a date, Sunday first; NULL for a NULL date."""
    day = _col(day)
    names = F.array(*[F.lit(x) for x in labels])
    return F.when(day.isNotNull(), F.element_at(names, F.dayofweek(day)))


def round_half_up(c: Column | str, places: int = 4) -> Column:
    """Round to a number of decimal places, halves away from zero."""
    return F.round(_col(c), places)
