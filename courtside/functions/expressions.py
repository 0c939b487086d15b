"""Scalar column expressions used across the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Parsing is strict: under ANSI mode (Spark's default) a value
that cannot be parsed fails the job instead of turning into null.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

GAME_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
TIPOFF_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ansi() -> bool:
    # a thread without an active session gets the explicit check, which works in both modes
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.ansi.enabled", "true").lower() == "true"


def _strict(text: Column, parsed: Column, what: str) -> Column:
    """``parsed``, failing the job on text that is present but did not parse.

    Used when the session does not run in ANSI mode, where the plain parsers
    would return null instead of failing.  It parses twice (Spark does not
    share work across CASE branches), so ANSI sessions use the plain parsers.
    """
    bad = text.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text))).otherwise(parsed)


def local_datetime(c: str | Column, fmt: str | None = None) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' (or a plain date) as a timestamp without zone; strict.

    ``fmt`` is a Spark datetime pattern for other layouts, e.g. 'yyyy/MM/dd'.
    """
    c = col_(c)
    if _ansi():
        return F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt)) if fmt else F.try_to_timestamp(c)
    return _strict(c, parsed.cast("timestamp_ntz"), "date-time")


def instant(c: str | Column, fmt: str | None = None) -> Column:
    """Parse an ISO local date-time with offset to the instant it names; strict.

    The calendar fields of the result (year, date) are UTC ones because the
    jobs run the session in UTC.  ``fmt`` is a Spark datetime pattern for
    other layouts.
    """
    c = col_(c)
    if _ansi():
        return F.to_timestamp(c, fmt) if fmt else F.to_timestamp(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt)) if fmt else F.try_to_timestamp(c)
    return _strict(c, parsed, "tip-off")


def try_instant(c: str | Column) -> Column:
    """Like ``instant`` but null for text that is not 'YYYY-MM-DDTHH:MM:SS+HH:MM'."""
    c = col_(c)
    return F.when(c.rlike(TIPOFF_PATTERN), F.try_to_timestamp(c))


def try_local_datetime(c: str | Column) -> Column:
    """Like ``local_datetime`` but null for text that is not 'YYYY-MM-DD HH:MM:SS'."""
    c = col_(c)
    return F.when(c.rlike(GAME_DATE_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def local_date_of_tipoff(c: str | Column) -> Column:
    """The home city's calendar date of an ISO tip-off text (its first ten characters)."""
    return F.to_date(F.substring(col_(c), 1, 10))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator with IEEE results on a zero denominator.

    0/0 gives NaN and x/0 gives an infinity, as floating-point division does;
    Spark's own division would give null there, which averages would skip.
    Null inputs give null.
    """
    return F.when(denominator == 0, numerator * F.lit(float("inf"))).otherwise(
        numerator / denominator
    )


def null_if_zero_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in double precision, null when the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def round_half_even_1(c: Column) -> Column:
    """Round to one decimal, ties to even, for the pipeline's season means.

    The value is first scaled and rounded to six places so that the last bits
    of a floating-point sum, which depend on summation order, cannot decide a
    tie.  Adding 0.0 turns a negative zero into zero.
    """
    return F.rint(F.round(c.cast("double") * 10, 6)) / 10 + 0.0


def round_half_up_1(c: Column) -> Column:
    """Round to one decimal, ties away from zero, for the reports."""
    return F.round(c.cast("double") * 10, 0) / 10 + 0.0


def start_year_of_game(game_id: str | Column) -> Column:
    """Season start year encoded in a game id: 2000 + (id div 10^11) mod 100."""
    g = col_(game_id)
    return (F.lit(2000) + F.pmod(F.floor(g / F.lit(10**11)), F.lit(100))).cast("int")


GAME_BLOCK = 10**5


def game_block(game_id: str | Column, block: int = GAME_BLOCK) -> Column:
    """Block of ``block`` consecutive game numbers within one season type and year.

    Game ids number a season's games in order, so the deliveries of one
    stretch of the calendar fall in few blocks, and a correction of an old
    game touches only its own block.  A key's block never changes.
    """
    return F.floor(col_(game_id) / F.lit(block)).cast("long")


def game_type_digit(game_id: str | Column) -> Column:
    """Leading digit of a game id: 1 pre season, 2 regular, 4 playoffs, 5 play-in."""
    return F.floor(col_(game_id) / F.lit(10**13)).cast("int")


def season_type_digit(season_id: str | Column) -> Column:
    """First digit of a season id such as 22019."""
    return F.floor(col_(season_id) / F.lit(10**4)).cast("int")


REGULAR_SEASON_DIGIT = 2
PRE_SEASON_DIGIT = 1
