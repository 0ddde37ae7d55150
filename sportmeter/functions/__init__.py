"""Column expressions shared by the operators: rounding, region keys, labels, keys and days."""

from sportmeter.functions.numeric import ceil_guarded, floor_guarded, round_half_even, round_half_up
from sportmeter.functions.text import address, keyword_match, label_weight, region_key
from sportmeter.functions.time import day_from_epoch, epoch_text, midnight_seconds

__all__ = [
    "address",
    "ceil_guarded",
    "day_from_epoch",
    "epoch_text",
    "floor_guarded",
    "keyword_match",
    "label_weight",
    "midnight_seconds",
    "region_key",
    "round_half_even",
    "round_half_up",
]
