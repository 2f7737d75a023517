"""Column expressions shared by the jobs: text keys, time cutoffs, parsing."""

from gatelens.functions.text import (
    blank_fields,
    lines_of,
    norm_key,
    strip_ws,
)
from gatelens.functions.time import (
    as_date,
    day_cutoff,
    epoch_seconds,
    month_cutoff,
    peak_display,
    utc_day,
    utc_text,
)

__all__ = [
    "as_date",
    "blank_fields",
    "day_cutoff",
    "epoch_seconds",
    "lines_of",
    "month_cutoff",
    "norm_key",
    "peak_display",
    "strip_ws",
    "utc_day",
    "utc_text",
]
