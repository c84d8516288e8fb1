"""Clock and identifier functions on Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_SECONDS = 1200
CLOCK_PATTERN = r"^(\d+):(\d+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def game_seconds(period, period_time) -> Column:
    """Seconds since the start of the game: ``(period - 1) * 1200 + 60 * MM + SS``.

    NULL when the period or the ``MM:SS`` text is missing or malformed.
    """
    p, t = _col(period), _col(period_time)
    ok = p.isNotNull() & t.rlike(CLOCK_PATTERN)
    minutes = F.regexp_extract(t, CLOCK_PATTERN, 1).try_cast("int")
    seconds = F.regexp_extract(t, CLOCK_PATTERN, 2).try_cast("int")
    return F.when(ok, (p - 1) * PERIOD_SECONDS + minutes * 60 + seconds).cast("int")


def clock_seconds(period_time) -> Column:
    """Seconds elapsed in the period from ``MM:SS`` text, NULL when malformed."""
    t = _col(period_time)
    minutes = F.regexp_extract(t, CLOCK_PATTERN, 1).try_cast("int")
    seconds = F.regexp_extract(t, CLOCK_PATTERN, 2).try_cast("int")
    return F.when(t.rlike(CLOCK_PATTERN), minutes * 60 + seconds)


def period_time_left(period_time) -> Column:
    """20:00 minus the period clock, as ``MM:SS``; NULL when the clock is missing."""
    left = F.lit(PERIOD_SECONDS) - clock_seconds(period_time)
    return F.when(
        left.isNotNull(),
        F.format_string("%02d:%02d", F.floor(left / 60).cast("int"), F.pmod(left, F.lit(60))),
    )


def season_of(game_id) -> Column:
    """Season: the first four digits of a 10-digit game id."""
    return F.floor(_col(game_id) / 1000000).cast("int")


def game_type_of(game_id) -> Column:
    """Game type: digits five and six (2 regular season, 3 playoffs)."""
    return F.pmod(F.floor(_col(game_id) / 10000), F.lit(100)).cast("int")


def game_number_of(game_id) -> Column:
    """Game number: the last four digits."""
    return F.pmod(_col(game_id), F.lit(10000)).cast("int")


def date_prefix(text) -> Column:
    """The date in the first 10 characters of an ISO timestamp text."""
    return F.substring(_col(text), 1, 10).try_cast("date")


def utc_timestamp(text) -> Column:
    """An ISO timestamp text such as ``2019-10-02T23:00:00Z`` read as UTC."""
    return F.try_to_timestamp(_col(text))
