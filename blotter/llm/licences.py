"""Licence texts and notices inside documents.

Known licence wordings are compared with a document as a whole, with each of its
lines, and with every run of words as long as the wording, across line breaks,
by the Dice coefficient over word pairs, repeats counted. Only texts that hold
enough of the pairs of a wording for any of this are compared at all.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.columns import evaluated_once, word_windows
from blotter.operators.broadcast import broadcast_bounded
from blotter.session import new_folder

MIN_DICE = 0.8


def known_wordings(spark: SparkSession) -> DataFrame:
    """``licence`` and ``wording``: the texts in ``licences/``, one wording a line."""
    folder = resources.files("blotter.llm") / "licences"
    rows = [(f.name.removesuffix(".txt"), line) for f in sorted(folder.iterdir(), key=lambda f: f.name)
            for line in f.read_text("utf-8").splitlines()]
    return spark.createDataFrame(rows, "licence string, wording string")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: Column) -> Column:
    """Hashes of all pairs of neighbouring words; one word alone is a pair with nothing."""
    return evaluated_once(words, lambda w: word_windows(w, 2, lambda _, pair: F.xxhash64(pair)))


def find_licences(docs: DataFrame, wordings: DataFrame | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """One row for each document and licence found: ``doc_id``, ``licence``, the
    best ``dice`` and the ``line`` it was found on or begins on (from 1, the first
    of equals; 0 is the whole text).

    Null texts and texts without words match nothing. Repeated rows count once.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "licences")
    wordings = wordings if wordings is not None else known_wordings(spark)
    size = F.greatest(F.size("words") - 1, F.lit(1))
    known = (wordings.distinct().withColumn("words", _words(F.col("wording"))).where(F.size("words") > 0)
             .select("licence", F.xxhash64("wording").alias("wording"), size.alias("known_size"),
                     F.explode(_pairs(F.col("words"))).alias("pair"))
             .groupBy("licence", "wording", "known_size", "pair").agg(F.count("*").cast("int").alias("known_times")))
    known.write.parquet(f"{folder}/known")
    stored = spark.read.parquet(f"{folder}/known")
    known = broadcast_bounded(stored)
    # Dice >= d needs sizes within a factor (2 - d) / d of each other, and that share of the wording's pairs.
    spread = (2 - min_dice) / min_dice
    keyed = docs.select("doc_id", F.xxhash64("text").alias("key"), "text").where("text is not null")
    pairs = _pairs(_words(F.col("text")))
    if not stored.where("known_size = 1").isEmpty():
        # A line of one word is a pair with nothing, which the pairs of the whole text do not show.
        alone = F.filter(F.transform(_lines(), _words), lambda w: F.size(w) == 1)
        pairs = F.concat(pairs, F.transform(alone, lambda w: F.xxhash64(w)))
    (keyed.select("doc_id", "key", F.explode(F.array_distinct(pairs)).alias("pair")).join(known, "pair")
     .groupBy("doc_id", "key", "licence", "wording", "known_size").agg(F.sum("known_times").alias("held"))
     .where(F.col("held") * spread >= F.col("known_size") - 1e-6).select("doc_id", "key", "wording").distinct()
     .write.parquet(f"{folder}/able"))
    able = spark.read.parquet(f"{folder}/able")
    keyed.join(able.select("key").distinct(), "key", "left_semi").select("key", "text").dropDuplicates(["key"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    found = _passages(texts, known, spread).union(_runs(texts, known, able.select("key", "wording").distinct()))
    best = F.max_by(F.struct("dice", "line"), F.struct("dice", -F.col("line")))
    return (able.select("doc_id", "key").distinct().join(found.where(F.col("dice") >= min_dice), "key")
            .groupBy("doc_id", "licence").agg(best.alias("best")).select("doc_id", "licence", "best.*"))


def _lines() -> Column:
    return F.split("text", r"\r\n|[\n\r]")


def _passages(texts: DataFrame, known: DataFrame, spread: float) -> DataFrame:
    """``key``, ``licence``, ``dice`` and ``line`` of whole texts and single lines."""
    size = F.greatest(F.size("words") - 1, F.lit(1))
    passages = F.when(F.size(_lines()) > 1, F.concat(F.array("text"), _lines())).otherwise(F.array("text"))
    candidates = (texts.select("key", F.posexplode(passages).alias("line", "passage"))
                  .select("key", "line", _words(F.col("passage")).alias("words")).where(F.size("words") > 0)
                  .select("key", "line", size.alias("size"), F.explode(_pairs(F.col("words"))).alias("pair")))
    close = F.col("size").between(F.col("known_size") / spread, F.col("known_size") * spread)
    of = ["key", "line", "size", "licence", "wording", "known_size"]
    shared = (candidates.join(known, "pair").where(close)
              .groupBy(*of, "pair", "known_times").agg(F.count("*").alias("times"))
              .groupBy(*of).agg(F.sum(F.least("times", "known_times")).alias("shared")))
    dice = F.least(F.lit(1.0), 2 * F.col("shared") / (F.col("size") + F.col("known_size")))
    return shared.select("key", "licence", dice.alias("dice"), "line")


def _runs(texts: DataFrame, known: DataFrame, able: DataFrame) -> DataFrame:
    """The same for runs of as many words as a wording has, at every place of the text.

    A pair at ``x`` counts in all runs that hold it, unless they hold as many
    equal pairs before it as the wording has. These runs begin one after the
    other, so a running sum over their first and last gives what each run shares.
    """
    numbered = F.flatten(F.transform(_lines(), lambda line, i: F.array_repeat(i + 1, F.size(_words(line)))))
    pairs = (texts.select("key", _words(F.col("text")).alias("words"), numbered.alias("lines")).where(F.size("words") > 0)
             .select("key", F.greatest(F.size("words") - 1, F.lit(1)).alias("size"),
                     F.posexplode(F.arrays_zip(_pairs(F.col("words")).alias("pair"), F.col("lines").alias("line"))).alias("x", "at"))
             .select("key", "size", "x", "at.pair", "at.line"))
    of = ["key", "size", "licence", "wording", "known_size"]
    # All places of one pair in order, each with the place known_times before it.
    places = (pairs.join(known, "pair").join(able, ["key", "wording"]).groupBy(*of, "pair", "known_times")
              .agg(F.array_sort(F.collect_list(F.struct("x", "line"))).alias("all"))
              .select(*of, F.posexplode(F.arrays_zip(F.col("all").alias("here"), F.concat(
                  F.array_repeat(F.lit(None).cast("int"), F.col("known_times")), F.col("all.x")).alias("before"))).alias("nth", "place"))
              .where("place.here is not null").select(*of, "place.here.*", "place.before"))
    first = F.greatest(F.col("x") - F.col("known_size") + 1, F.col("before") + 1)
    steps = F.array(*[F.struct(at.alias("start"), F.lit(step).alias("step"), line.alias("line")) for at, step, line in (
        (first, 1, F.lit(None).cast("int")), (F.col("x"), 0, F.col("line")), (F.col("x") + 1, -1, F.lit(None).cast("int")))])
    running = Window.partitionBy("key", "licence", "wording").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    shared = places.select(*of, F.explode(steps).alias("at")).select(*of, "at.*").withColumn("shared", F.sum("step").over(running))
    dice = 2 * F.col("shared") / (F.least("size", "known_size") + F.col("known_size"))
    return shared.where("line is not null").select("key", "licence", dice.alias("dice"), "line")
