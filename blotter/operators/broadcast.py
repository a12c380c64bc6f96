"""Broadcasting a join side only when its size is proven small.

The check counts the rows of a side (or of a cheaper
relation that bounds it, such as the parsed catalog lines for a lookup built
from them). Within the bound the side is broadcast, so the large side is
never shuffled; beyond it the join stays a shuffle join, which adaptive
execution may still convert, or split on skewed keys, at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Narrow sides (a code, a category, a count: well under 100 bytes a row) are
# broadcast up to a million rows; whole catalog lines, whose subcategory may
# run to a few hundred characters, up to a fifth of that.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
WIDE_MAX_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows."""
    return df.count() <= max_rows


def broadcast_bounded(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      bound_by: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when ``bound_by`` (default ``df``) has at
    most ``max_rows`` rows; ``df`` unchanged otherwise."""
    if max_rows > 0 and has_at_most(df if bound_by is None else bound_by, max_rows):
        return F.broadcast(df)
    return df
