"""Finding passages of a test set in training documents.

Both sides are cut into windows of consecutive words. The windows of the test
set are broadcast as a hash set while their number stays within a bound, and
beyond it both sides are shuffled; a match by hash counts only if the words
are equal too.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import evaluated_once, word_windows
from blotter.operators.broadcast import broadcast_bounded

WINDOW_WORDS = 13
#: A document is contaminated when hit words make up at least this share, as one in so many.
MIN_SHARE_ONE_IN = 20
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def normal_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters and digits and all non-ASCII characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, NOT_WORD + "+"), "")


def _windows(words: Column, length: int) -> Column:
    """Position (from 1), length and hash of every window of ``length`` words."""
    return evaluated_once(words, lambda w: F.when(F.size(w) >= length, word_windows(
        w, length, lambda i, window: F.struct(i.alias("pos"), F.xxhash64(window).alias("hash")))))


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``words``, ``hit_positions`` (words inside an occurrence, from 1)
    and ``items`` (ids of the test items that occur), both arrays without repeats.

    An item with fewer words than ``window`` is one window of its own length;
    an item or document without words matches nothing. Rows are judged one by
    one, also where ids repeat, and the other columns pass through.
    """
    item_words = benchmark.select(F.col("item_id"), normal_words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    items = (item_words.where(F.size("words") > 0).withColumn("len", length)
             .select("item_id", "len", F.explode(F.transform(
                 F.sequence(F.lit(1), F.size("words") - F.col("len") + 1),
                 lambda i: F.slice("words", i, F.col("len")))).alias("window"))
             .distinct().withColumn("hash", F.xxhash64("window")))
    lengths = sorted(r[0] for r in items.select("len").distinct().collect())  # at most `window` values
    keyed = docs.withColumn("_text_hash", F.xxhash64("text"))
    found = None
    for n in lengths:
        part = docs.select("doc_id", F.xxhash64("text").alias("_text_hash"), F.lit(n).alias("len"),
                           F.explode(_windows(normal_words(F.col("text")), n)).alias("w"))
        found = part if found is None else found.union(part)
    if found is None:
        empty = F.array().cast("array<int>")
        return docs.withColumns({"words": normal_words(F.col("text")), "hit_positions": empty,
                                 "items": F.array().cast("array<string>")})
    hits = (found.select("doc_id", "_text_hash", "len", "w.*")
            .join(broadcast_bounded(items), ["hash", "len"]).distinct()
            .groupBy("doc_id", "_text_hash")
            .agg(F.collect_list(F.struct("pos", "len", "window", "item_id")).alias("_hits")))
    # Words are cut again after the join, so that it moves each text once and not its words, too.
    same = F.when(F.col("_hits").isNotNull(), evaluated_once(normal_words(F.col("text")), lambda words: F.filter(
        "_hits", lambda h: F.slice(words, h["pos"], h["len"]) == h["window"])))
    covered = F.flatten(F.transform("_hits", lambda h: F.sequence(h["pos"], h["pos"] + h["len"] - 1)))
    joined = keyed.alias("d").join(
        hits.alias("h"), F.col("d.doc_id").eqNullSafe(F.col("h.doc_id"))
        & (F.col("d._text_hash") == F.col("h._text_hash")), "left").select("d.*", "h._hits")
    return (joined.withColumn("_hits", F.coalesce(same, F.array()))
            .withColumns({"words": normal_words(F.col("text")), "hit_positions": F.array_distinct(covered),
                          "items": F.array_distinct(F.transform("_hits", lambda h: h["item_id"].cast("string")))})
            .drop("_text_hash", "_hits"))


def is_contaminated(words: str = "words", hits: str = "hit_positions") -> Column:
    """True when hit words are at least one in ``MIN_SHARE_ONE_IN`` of a document."""
    return (F.size(hits) > 0) & (MIN_SHARE_ONE_IN * F.size(hits) >= F.size(words))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, whole and with their own columns."""
    return find_hits(docs, benchmark).where(~is_contaminated()).select(docs.columns)


def without_hit_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with hit words and what separates them from the next word cut out."""
    found = find_hits(docs, benchmark)
    pieces = F.regexp_extract_all("text", F.lit(f"({WORD}+{NOT_WORD}*)"), F.lit(1))
    kept = F.filter(F.transform(pieces, lambda p, i: F.struct(p.alias("p"), (i + 1).alias("i"))),
                    lambda x: ~F.array_contains("hit_positions", x["i"]))
    text = F.concat(F.regexp_extract("text", f"^{NOT_WORD}*", 0), F.array_join(F.transform(kept, lambda x: x["p"]), ""))
    return found.withColumn("text", F.when(F.size("hit_positions") > 0, text).otherwise(F.col("text"))).select(docs.columns)
