"""Table readers and the current-lines view."""

from gradewise.sources.lines import (
    current_lines,
    latest_landings,
    split_score_lines,
    typed_fields,
    with_fields,
)
from gradewise.sources.tables import (
    read_exam_results,
    read_landed_files,
    read_score_lines,
    table_path,
)

__all__ = [
    "current_lines",
    "latest_landings",
    "read_exam_results",
    "read_landed_files",
    "read_score_lines",
    "split_score_lines",
    "table_path",
    "typed_fields",
    "with_fields",
]
