"""Fixed-width NCDC weather records as a typed table.

A line is *bad* when it is shorter than the quality code needs (93
characters) or when its temperature sign is followed by something other than
four ASCII digits; bad lines are quarantined with a reason.  Every other line
decodes into a row with its station, time, year, temperature, quality and
three flags that are never NULL:

* ``is_malformed`` - the sign is neither ``+`` nor ``-``;
* ``is_missing``   - the temperature is the sentinel +9999;
* ``is_valid``     - neither, and the quality code is 0, 1, 4, 5 or 9.

Impossible dates give a NULL ``obs_ts`` but never drop or fail a row.  The
decoding is one projection of built-in expressions: no UDF, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import weather as W

DECODED_COLUMNS = [
    "station_id",
    "obs_ts",
    "year_text",
    "year",
    "temperature_text",
    "temperature",
    "quality",
    "is_malformed",
    "is_missing",
    "is_valid",
]


def decode_weather(lines: DataFrame, line: str = "line") -> DataFrame:
    """All input columns plus ``reason`` (NULL unless bad) and the decoded
    fields (meaningful only where ``reason`` is NULL)."""
    text = F.col(line)
    fields = lines.select(
        "*",
        W.bad_reason(text).alias("reason"),
        W.station_id(text).alias("station_id"),
        W.obs_ts(text).alias("obs_ts"),
        W.year_text(text).alias("year_text"),
        W.year(text).alias("year"),
        W.temperature_text(text).alias("temperature_text"),
        W.temperature(text).alias("temperature"),
        W.quality(text).alias("quality"),
    )
    return flag_readings(fields, line)


def _fail_on_bad(df: DataFrame, line: str) -> DataFrame:
    check = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("bad weather line ("), F.col("reason"), F.lit("): "), F.col(line))),
    ).otherwise(F.lit(True))
    return df.where(check)


def scan_weather_records(lines: DataFrame, line: str = "line", on_error: str = "drop") -> DataFrame:
    """Decoded rows of every line that is not bad.

    ``on_error='drop'`` leaves bad lines out (see :func:`quarantine_weather`);
    ``'fail'`` stops the job at the first bad line.
    """
    decoded = decode_weather(lines, line)
    if on_error == "fail":
        decoded = _fail_on_bad(decoded, line)
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return decoded.where(F.col("reason").isNull()).drop("reason")


def quarantine_weather(lines: DataFrame, line: str = "line") -> DataFrame:
    """Bad lines with every input column and ``reason``: 'short' or 'bad_temperature'."""
    text = F.col(line)
    return lines.select("*", W.bad_reason(text).alias("reason")).where(F.col("reason").isNotNull())


def flag_readings(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``is_malformed``, ``is_missing`` and ``is_valid`` to decodable
    lines; none of the flags is ever NULL.  Apply after bad lines are
    removed (see :func:`scan_weather_records`)."""
    text = F.col(line)
    return lines.withColumns(
        {
            "is_malformed": F.coalesce(W.is_malformed(text), F.lit(True)),
            "is_missing": F.coalesce(W.is_missing(text), F.lit(False)),
            "is_valid": F.coalesce(W.is_valid(text), F.lit(False)),
        }
    )


def filter_valid_readings(lines: DataFrame, line: str = "line", on_error: str = "drop") -> DataFrame:
    """``key`` = temperature, ``value`` = the untouched line, for the valid
    readings; a narrow filter and projection, no shuffle."""
    return valid_readings(lines, line, on_error).select(
        F.col("temperature").alias("key"), F.col(line).alias("value")
    )


def valid_readings(lines: DataFrame, line: str = "line", on_error: str = "drop") -> DataFrame:
    """Input columns plus ``temperature`` for the valid readings only.

    A cheaper path than :func:`scan_weather_records` for jobs that need only
    the temperature: the filter needs the sign, digits and quality code, and
    Catalyst prunes every other field.
    """
    text = F.col(line)
    df = lines
    if on_error == "fail":
        df = _fail_on_bad(df.select("*", W.bad_reason(text).alias("reason")), line).drop("reason")
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return df.where(~W.is_bad(text) & W.is_valid(text)).select("*", W.temperature(text).alias("temperature"))
