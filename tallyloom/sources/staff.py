"""Tab-separated person records: ``name<TAB>age<TAB>salary``.

Lines are split on TAB only; there is no quoting and no trimming.  A line
needs at least three fields (more are ignored).  The name is the first field
exactly, empty allowed.  Age and salary must each be an optional sign
followed by ASCII digits that fit a 32-bit signed integer; anything else
(blanks, decimal points, CR, other digits, overflow) makes the line bad.
Bad lines are never silently dropped: they go to a quarantine table with
their id, text and reason, or fail the job, as the caller chooses.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import strict_int

PERSON_COLUMNS = ["name", "age", "salary"]
# Decimal digits of all scripts but ASCII, and the ASCII digits of their values.
OTHER_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
THEIR_VALUES = "".join(str(unicodedata.digit(c)) for c in OTHER_DIGITS)


def decode_staff(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``name, age, salary`` and ``reason`` (NULL for good lines)."""
    fields = F.split(F.col(line), "\t", -1)
    age = strict_int(F.get(fields, 1))
    salary = strict_int(F.get(fields, 2))
    reason = (
        F.when(F.size(fields) < 3, F.lit("few_fields"))
        .when(age.isNull(), F.lit("bad_age"))
        .when(salary.isNull(), F.lit("bad_salary"))
    )
    return lines.select(
        "*",
        F.get(fields, 0).alias("name"),
        age.alias("age"),
        salary.alias("salary"),
        reason.alias("reason"),
    )


def scan_tsv_records(lines: DataFrame, line: str = "line", on_error: str = "drop") -> DataFrame:
    """Typed person rows of the good lines.

    ``on_error='drop'`` leaves bad lines out (read them with
    :func:`quarantine_staff`); ``'fail'`` stops the job at the first bad line
    with its text in the message.
    """
    decoded = decode_staff(lines, line)
    if on_error == "fail":
        check = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("bad person line ("), F.col("reason"), F.lit("): "), F.col(line))),
        ).otherwise(F.lit(True))
        decoded = decoded.where(check)
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return decoded.where(F.col("reason").isNull()).drop("reason")


def quarantine_staff(lines: DataFrame, line: str = "line") -> DataFrame:
    """The bad lines, every input column kept, plus ``reason``."""
    decoded = decode_staff(lines, line)
    return decoded.where(F.col("reason").isNotNull()).drop(*PERSON_COLUMNS)


def repaired_line(line: Column) -> Column:
    """The line with faults of mere formatting mended: commas for tabs where
    there is no tab at all, and in age and salary outer blanks or CRs and the
    digits of other scripts.  The name and further fields stay as they are."""
    tabbed = F.when(F.contains(line, F.lit("\t")), line).otherwise(F.translate(line, ",", "\t"))
    number = lambda text: F.translate(F.trim(text, F.lit(" \r")), OTHER_DIGITS, THEIR_VALUES)
    fields = F.transform(F.split(tabbed, "\t", -1), lambda text, i: F.when(i.isin(1, 2), number(text)).otherwise(text))
    return F.array_join(fields, "\t")


def replay_quarantine(bad: DataFrame, line: str = "line") -> DataFrame:
    """Quarantined lines after repair: all columns, ``is_repaired``, and name,
    age and salary, which are NULL where the line still does not parse."""
    columns = [c for c in bad.columns if c not in (*PERSON_COLUMNS, "reason", "is_repaired")]
    again = decode_staff(bad.select(*columns, repaired_line(F.col(line)).alias("_repaired")), "_repaired")
    good = F.col("reason").isNull()
    return again.select(*columns, good.alias("is_repaired"), *(F.when(good, F.col(c)).alias(c) for c in PERSON_COLUMNS))
