"""Column expressions shared by the jobs."""

from paddock.functions.columns import (
    all_of,
    combine_date_time,
    concat_strings,
    lap_time_ms,
    load_time,
    position_score,
    stamp_lineage,
    upper_case,
)

__all__ = [
    "all_of",
    "combine_date_time",
    "concat_strings",
    "lap_time_ms",
    "load_time",
    "position_score",
    "stamp_lineage",
    "upper_case",
]
