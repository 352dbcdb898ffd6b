"""Joins used across the library.

``join_dimension`` broadcasts a dimension table only after checking its size, and falls back
to a shuffle join when it is larger than the bound, so a register that grows with the business
never silently becomes a broadcast of millions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a dimension table, broadcasting the dimension when it is small.

    The dimension's row count is measured first (one cheap aggregate over a small table);
    only when it is within ``max_broadcast_rows`` is it broadcast. Otherwise the planner and
    adaptive execution choose a shuffle join.
    """
    rows = dim.count()
    side = F.broadcast(dim) if rows <= max_broadcast_rows else dim
    return fact.join(side, on, how)
