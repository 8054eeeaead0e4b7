"""Column expressions shared by the readers and operators."""

from reelmine.functions.text import (
    fields,
    java_double_text,
    strip_cr,
    utf16_key,
)
from reelmine.functions.time import epoch_to_ts, period_of_epoch, period_of_ts

__all__ = [
    "epoch_to_ts",
    "fields",
    "java_double_text",
    "period_of_epoch",
    "period_of_ts",
    "strip_cr",
    "utf16_key",
]
