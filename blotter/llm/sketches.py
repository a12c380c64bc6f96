"""Bottom-k sketches of documents.

The sketch of a text holds the ``k`` smallest hashes of its word shingles.
Sketches of parts merge into the sketch of the whole, and two of them estimate
resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.columns import evaluated_once, word_windows

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_BITS = 48


def sketch(text: Column, k: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS) -> Column:
    """Sorted array of the ``k`` smallest shingle hashes.

    Words are runs without white space. Fewer words than a shingle make one
    shorter shingle; a null, empty or blank text has an empty sketch.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    empty = F.array().cast("array<bigint>")
    return evaluated_once(words, lambda w: F.when(F.size(w) == 0, empty).otherwise(F.slice(F.sort_array(
        F.array_distinct(word_windows(w, shingle, lambda _, s: F.shiftrightunsigned(F.xxhash64(s), 64 - HASH_BITS)))), 1, k)))


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of both texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_by(parts: DataFrame, keys: list[str], column: str = "sketch", k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for each key from the sketches of its parts.

    Each task passes on at most ``k`` hashes of a key, however many parts it
    has. Keys with only empty sketches get no row.
    """
    by_hash = Window.partitionBy(*keys).orderBy("hash")
    return (parts.select(*keys, F.explode(column).alias("hash"))
            .withColumn("nth", F.dense_rank().over(by_hash)).where(F.col("nth") <= k)
            .groupBy(*keys).agg(F.sort_array(F.collect_set("hash")).alias(column)))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1; 1 when both are empty."""
    both = merged(a, b, k)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(
        (k - 1) * 2.0**HASH_BITS / F.element_at(a, -1))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 when ``a`` is empty."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as fixed-width hex numbers in one string."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")
