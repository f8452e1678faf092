"""The fixed, positional line layout ``course,name,score,gender,age``.

A line is split at every comma with no quoting or trimming, and trailing empty
fields are dropped, the way Java's ``String.split(",")`` behaves:

- ``""`` has one (empty) field,
- ``",,,,"`` has no field at all,
- ``"c,n,70,女,"`` has four fields,
- ``"c,n,70,女,20\\r"`` keeps the carriage return in the fifth field.

Fields past the fifth are ignored by the readers, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Names of the five positional fields, in line order.
FIELD_NAMES = ("course", "name", "score", "gender", "age")


def split_fields(line: Column) -> Column:
    """Array of the line's fields with trailing empty fields removed."""
    stripped = F.rtrim(line, F.lit(","))
    only_commas = (stripped == F.lit("")) & (line != F.lit(""))
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))


def field_count(fields: Column) -> Column:
    """Number of fields in an array built by :func:`split_fields`."""
    return F.size(fields)


def field(fields: Column, position: int) -> Column:
    """Field at 0-based ``position``; null when the line is too short."""
    return F.get(fields, position)


def positional_columns(fields: Column) -> list[Column]:
    """The five text fields, aliased course, name, score, gender, age."""
    return [field(fields, i).alias(name) for i, name in enumerate(FIELD_NAMES)]
