"""Column expressions used across the jobs: exact rounding, labels, scoring and JSON codecs."""

from hitwave.functions.numeric import (
    mean_1dp,
    mean_of_tenths_1dp,
    minutes_2dp,
    whole_number_text,
)
from hitwave.functions.scoring import jitter, popularity_from_rank
from hitwave.functions.text import pair_label, rank_label, trim_spaces

__all__ = [
    "jitter",
    "mean_1dp",
    "mean_of_tenths_1dp",
    "minutes_2dp",
    "pair_label",
    "popularity_from_rank",
    "rank_label",
    "trim_spaces",
    "whole_number_text",
]
