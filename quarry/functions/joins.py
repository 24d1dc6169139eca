"""Join helpers that broadcast a side only under a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.config import DEFAULT_LIMITS, Limits


def maybe_broadcast(df: DataFrame, row_bound: int, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Hint ``df`` for broadcast when ``row_bound`` (an upper bound on its rows) is small enough.

    ``row_bound`` must come from counts, not from hope: e.g. topics x depth
    for a run, or the row count of a registry table.  Beyond the limit the
    frame is returned unchanged and the planner picks a shuffle join.
    """
    if row_bound <= limits.broadcast_rows:
        return F.broadcast(df)
    return df


def broadcast_if_small(df: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Hint ``df`` for broadcast when its rows and the bytes of its text, both measured here, are few enough.

    Every task of the measurement sends two numbers, never rows.  ``df`` is
    read once more for it, so pass a table or a stored result.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)).cast("long") for f in df.schema if f.dataType.typeName() == "string"]
    size = sum(texts, F.lit(0).cast("long"))
    rows, text_bytes = df.agg(F.count(F.lit(1)), F.sum(size)).first()
    if (text_bytes or 0) > limits.broadcast_text_bytes:
        return df
    return maybe_broadcast(df, rows, limits)


def row_count(df: DataFrame) -> int:
    """Rows of ``df``, for a size check: every task sends one number, never rows."""
    return df.count()
