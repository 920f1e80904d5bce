"""Column expressions shared by the jobs: text folding, clocks, ids."""

from logweir.functions.clock import (
    bucket_start, epoch_date, int_div, micros_floor, millis_between, on_days, seconds_between,
    truncated_mean,
)
from logweir.functions.ids import guid_from, md5_partition
from logweir.functions.text import cut_utf16, fold, fold_in, is_blank, utf16_units

__all__ = [
    "bucket_start", "epoch_date", "int_div", "micros_floor", "millis_between", "on_days",
    "seconds_between", "truncated_mean", "guid_from", "md5_partition",
    "cut_utf16", "fold", "fold_in", "is_blank", "utf16_units",
]
