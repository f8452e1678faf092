"""Column expressions shared by the reports and jobs."""

from gradewise.functions.fields import field, field_count, split_fields
from gradewise.functions.scores import VALID_SCORE_PATTERN, is_valid_score, parse_score, truncated_mean

__all__ = [
    "VALID_SCORE_PATTERN",
    "field",
    "field_count",
    "is_valid_score",
    "parse_score",
    "split_fields",
    "truncated_mean",
]
