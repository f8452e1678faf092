"""Strict 32-bit integer scores and the truncated mean of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A valid score text: an optional sign and ASCII digits, nothing else.
#: ``\A`` and ``\z`` anchor to the whole text, so a trailing CR never matches.
VALID_SCORE_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_score(text: Column) -> Column:
    """Integer value of a score text, or null when it is not a valid 32-bit integer.

    ``"087"`` and ``"+87"`` parse; ``" 87"``, ``"87.5"``, ``""``, full-width
    digits and ``"2147483648"`` do not. Spark's own string-to-int cast trims
    spaces, so the pattern guards it.
    """
    return F.when(text.rlike(VALID_SCORE_PATTERN), text.try_cast("int"))


def is_valid_score(text: Column) -> Column:
    """True when :func:`parse_score` gives a value; false otherwise, a missing field included."""
    return parse_score(text).isNotNull()


def truncated_mean(total: str, count: str) -> Column:
    """``total div count`` as a double: integer division truncated toward zero.

    339/4 gives 84.0 and -7/2 gives -3.0, unlike ``avg``.
    """
    return F.expr(f"`{total}` div `{count}`").cast("double")
