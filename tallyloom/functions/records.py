"""Rendering rows as text records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of one person, as the record sink writes it.  Quotes inside the
# name are not escaped.
PERSON_TEMPLATE = "Person{name='%s', age=%d, salary=%d}"


def person_record(name: Column, age: Column, salary: Column) -> Column:
    return F.format_string(PERSON_TEMPLATE, name, age, salary)


def kv_line(key: Column, value: Column) -> Column:
    """``key<TAB>value`` with NULL written as an empty field."""
    return F.concat(
        F.coalesce(key.cast("string"), F.lit("")),
        F.lit("\t"),
        F.coalesce(value.cast("string"), F.lit("")),
    )
