"""Batch numbers from weights: reproducible by hash, or random.

The reproducible form reads the first 8 hex digits of
``md5('<seed>:' || line)`` as an unsigned 32-bit integer ``h`` and gives the
batch whose share of ``[0, 2^32)`` contains ``h``. With equal weights this is
``floor(h * n / 2^32)``. Rows with the same text always share a batch, and the
number depends on nothing but the text, so it survives retries,
repartitioning and reruns.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 1 << 32


def _cumulative(weights: Sequence[float]) -> list[Fraction]:
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    exact = [Fraction(str(w)) for w in weights]
    total = sum(exact)
    running, out = Fraction(0), []
    for w in exact[:-1]:
        running += w
        out.append(running / total)
    return out


def weight_thresholds(weights: Sequence[float]) -> list[int]:
    """Smallest hash value of every batch after the first.

    Batch ``i`` holds ``h`` with ``t[i-1] <= h < t[i]``; thresholds are exact
    fractions of 2^32 rounded up, so equal weights give ``floor(h*n/2^32)``.
    """
    return [math.ceil(c * HASH_SPACE) for c in _cumulative(weights)]


def _batch_from(value: Column, thresholds: Sequence[int | float]) -> Column:
    batch = F.lit(0).cast("bigint")
    for t in thresholds:
        batch = batch + F.when(value >= F.lit(t), 1).otherwise(0)
    return batch.cast("bigint")


def hashed_batch(line: Column | str, weights: Sequence[float] = (0.2,) * 5,
                 seed: int = 42) -> Column:
    """BIGINT batch number 0..len(weights)-1 from the md5 of the line text."""
    text = F.col(line) if isinstance(line, str) else line
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    n = len(weights)
    if len(set(weights)) == 1:
        return F.shiftright(h * F.lit(n).cast("bigint"), 32).cast("bigint")
    return _batch_from(h, weight_thresholds(weights))


def random_batch(weights: Sequence[float] = (0.2,) * 5,
                 seed: int | None = None) -> Column:
    """BIGINT batch number drawn with ``rand(seed)``.

    A seed is drawn when none is given and then fixed in the plan, so the same
    DataFrame gives the same batches each time it is evaluated over the same
    input partitions; another run gives other batches.
    """
    if seed is None:
        seed = random.randrange(1 << 62)
    return _batch_from(F.rand(seed), [float(c) for c in _cumulative(weights)])
