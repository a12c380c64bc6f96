"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. ``run`` writes the result of every
stage as a table under the shared folder and reads it again, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import contamination, packing, repeated_text, similar_documents, toxicity
from blotter.llm.queries import held_out, tokenizer_file
from blotter.session import new_folder
from blotter.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar_documents.without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere too; those that had nothing else go."""
    done = repeated_text.remove_repeats(docs)
    return (done.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not made of benchmark passages to a notable share."""
    return contamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in a training sequence."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 1))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder, docs = new_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
