"""Join helpers that broadcast only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a metadata side may have to be broadcast (one row per
# dataset or per file group; each row is a header of a few hundred bytes).
BROADCAST_ROWS = 20_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               bound: DataFrame | int | None = None,
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a side expected to be small.

    ``bound`` is a known upper bound on the rows of ``small``, or a cheap
    DataFrame with at least as many rows (for instance the path-only
    dataset listing) whose count is taken. Above ``max_rows`` the plain
    shuffle join is used instead.
    """
    if isinstance(bound, int):
        n = bound
    else:
        n = (bound if bound is not None else small).count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
