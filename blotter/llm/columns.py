"""Help for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``use`` may read ``value`` inside further lambdas.

    An expression read there is otherwise computed again for every element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def word_windows(words: Column, length: int, make: Callable[[Column, Column], Column]) -> Column:
    """``make(position, window)`` for all ``length`` consecutive words, positions
    from 1; for fewer words, one window of what there is."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1))),
                       lambda i: make(i, F.slice(words, i, length)))
