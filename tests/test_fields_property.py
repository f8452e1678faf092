"""The field split and score parse against a plain-Python model, on drawn lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gradewise.sources.lines import typed_fields
from tests.test_reports_small import lines_df

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Made-up line material for the test: commas, signs, digits (ASCII and
# full-width), spaces, a carriage return and a CJK character.
PIECES = [
    ",", ",", ",", "", "0", "7", "9", "-", "+", " ", "\r", "９", "男", "a",
    "2147483648", "2147483647", "-2147483648",
]


def java_split(line: str) -> list[str]:
    """``String.split(",")``: trailing empty fields dropped, ``""`` has one field."""
    if "," not in line:
        return [line]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strict_score(text: str | None) -> int | None:
    """A sign and ASCII digits within 32 bits, else nothing."""
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if INT_MIN <= value <= INT_MAX else None


line_text = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_text, min_size=50, max_size=200))
def test_split_and_parse_match_the_model(spark, texts):
    got = typed_fields(lines_df(spark, texts)).orderBy("offset").collect()
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        parts = java_split(text)
        fields = [parts[i] if i < len(parts) else None for i in range(5)]
        assert row["n_fields"] == len(parts), text
        assert [row["course"], row["name"], row["score"], row["gender"], row["age"]] == fields, text
        assert row["score_value"] == strict_score(fields[2]), text
