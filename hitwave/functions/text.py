"""String helpers: trimming and chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the two names of a track or album label.
LABEL_SEPARATOR = " · "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(value: Column | str) -> Column:
    """Strip U+0020 spaces at both ends; tabs, case and Unicode form stay as stored."""
    return F.trim(_col(value))


def rank_label(rank: Column | str, name: Column | str, width: int) -> Column:
    """'<rank>. <first width characters of name>'; NULL when the name is NULL."""
    return F.concat(_col(rank).cast("string"), F.lit(". "), F.substring(_col(name), 1, width))


def pair_label(
    rank: Column | str,
    first: Column | str,
    first_width: int,
    second: Column | str,
    second_width: int,
) -> Column:
    """'<rank>. <first> · <second>' with both names cut; NULL when either name is NULL."""
    return F.concat(
        _col(rank).cast("string"),
        F.lit(". "),
        F.substring(_col(first), 1, first_width),
        F.lit(LABEL_SEPARATOR),
        F.substring(_col(second), 1, second_width),
    )
