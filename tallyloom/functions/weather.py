"""Fields of fixed-width NCDC weather observation lines.

Offsets below are 0-based and end-exclusive, as in the record layout;
Spark's ``substring`` is 1-based and takes a length, hence the +1.

Layout: [4,10) USAF station id, [10,15) WBAN id, [15,27) observation time
``yyyyMMddHHmm``, [87] temperature sign, [88,92) temperature in tenths of a
degree Celsius, [92] quality code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value of the temperature field that means "no reading".
MISSING_TEMPERATURE = 9999
# Quality codes of trusted readings.
VALID_QUALITY_CODES = ["0", "1", "4", "5", "9"]
# Shortest line that holds every field up to the quality code.
MIN_LINE_LENGTH = 93

FOUR_DIGITS = r"\A[0-9]{4}\z"
TWELVE_DIGITS = r"\A[0-9]{12}\z"


def _field(line: Column, start: int, end: int) -> Column:
    return F.substring(line, start + 1, end - start)


def station_id(line: Column) -> Column:
    """USAF and WBAN ids joined by a hyphen, taken as they are."""
    return F.concat(_field(line, 4, 10), F.lit("-"), _field(line, 10, 15))


def year_text(line: Column) -> Column:
    return _field(line, 15, 19)


def year(line: Column) -> Column:
    """Observation year, NULL unless the four characters are ASCII digits."""
    text = year_text(line)
    return F.when(text.rlike(FOUR_DIGITS), text.cast("int"))


def obs_ts(line: Column) -> Column:
    """Observation time as a zone-free timestamp with zero seconds.

    NULL when the twelve characters are not digits or do not name a real
    calendar date and time (30 February, hour 24 and the like never roll
    over into the next period)."""
    text = _field(line, 15, 27)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        text.rlike(TWELVE_DIGITS),
        F.try_make_timestamp_ntz(
            part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0)
        ),
    )


def obs_instant(line: Column) -> Column:
    """The observation time as an instant, reading the wall-clock fields as
    UTC; for event-time watermarks and windows, which need zone-aware
    timestamps.  NULL exactly where :func:`obs_ts` is."""
    text = _field(line, 15, 27)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        text.rlike(TWELVE_DIGITS),
        F.try_make_timestamp(
            part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0), timezone=F.lit("UTC")
        ),
    )


def sign(line: Column) -> Column:
    return _field(line, 87, 88)


def has_sign(line: Column) -> Column:
    return sign(line).isin("+", "-")


def is_short(line: Column) -> Column:
    return F.length(line) < F.lit(MIN_LINE_LENGTH)


def is_bad_temperature(line: Column) -> Column:
    """A sign that is not followed by four ASCII digits."""
    return has_sign(line) & ~_field(line, 88, 92).rlike(FOUR_DIGITS)


def bad_reason(line: Column) -> Column:
    """Why a line cannot be decoded, or NULL when it can."""
    return F.when(is_short(line), F.lit("short")).when(
        is_bad_temperature(line), F.lit("bad_temperature")
    )


def is_bad(line: Column) -> Column:
    return is_short(line) | is_bad_temperature(line)


def temperature_text(line: Column) -> Column:
    """The digits after a plus sign, or the minus sign with its digits."""
    s = sign(line)
    return F.when(s == "+", _field(line, 88, 92)).when(s == "-", _field(line, 87, 92))


def temperature(line: Column) -> Column:
    """Signed temperature in tenths of a degree, never rescaled; NULL without
    a sign.  Assumes the line is not bad (four digits follow the sign)."""
    return F.when(has_sign(line), _field(line, 87, 92).try_cast("int"))


def quality(line: Column) -> Column:
    return _field(line, 92, 93)


def is_malformed(line: Column) -> Column:
    return ~has_sign(line)


def is_missing(line: Column) -> Column:
    return has_sign(line) & (_field(line, 87, 92) == F.lit("+%04d" % MISSING_TEMPERATURE))


def is_valid(line: Column) -> Column:
    """A signed, present temperature with a trusted quality code.  Bad lines
    must be excluded before this is applied."""
    return (
        has_sign(line)
        & ~is_missing(line)
        & quality(line).isin(*VALID_QUALITY_CODES)
    )
