"""Reusable relational operators: ranked top-n, box-plot summaries and distinct sketches."""

from hitwave.operators.boxplot import box_summary
from hitwave.operators.topn import top_n, top_n_per_group

__all__ = ["box_summary", "top_n", "top_n_per_group"]
