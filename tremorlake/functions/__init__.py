"""Column expressions shared by the operators: time conversion, text
cleaning, URL parameters and great-circle geometry.  All of them are
built-in Spark expressions, so they stay inside whole-stage codegen."""
from tremorlake.functions.text import PY_WHITESPACE, py_strip, region_of
from tremorlake.functions.timefn import (
    date_to_ms,
    epoch_ms_to_ntz,
    month_start,
    ntz_to_epoch_us,
    url_date_param,
)

__all__ = [
    "PY_WHITESPACE",
    "date_to_ms",
    "epoch_ms_to_ntz",
    "month_start",
    "ntz_to_epoch_us",
    "py_strip",
    "region_of",
    "url_date_param",
]
