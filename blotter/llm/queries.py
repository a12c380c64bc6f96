"""Jobs over the stored tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (contamination, lexical_search, licences, main_text, near_copies, packing, repeated_text, similar_documents,
                         token_files, toxicity, web_archive, whitening)
from blotter.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the quarter of documents whose labels are kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's token ids start in the token files, how many they are, and their checksum."""
    files = token_files.write_token_files(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), 0)
    return token_files.read_documents(files)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is passages of the benchmark, and of which items."""
    found = contamination.find_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("hit_positions").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens."""
    documents = read_table(spark, tables, "documents")
    return packing.pack(packing.token_pieces(documents, tokenizer_file("word_bpe_49k.json"), 1))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences whose wording a document contains, anywhere in it."""
    return licences.find_licences(read_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as its record in the written web archives tells it."""
    records = web_archive.read_archives(web_archive.write_archives(read_table(spark, tables, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every page and its length."""
    found = main_text.extract_main_text(read_table(spark, tables, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels outside the held-out quarter."""
    documents = read_table(spark, tables, "documents")
    model = toxicity.fit(documents, read_table(spark, tables, "labels").where(~held_out()))
    return toxicity.score_documents(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"), "worst_sentence", "worst_score")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document are repeated passages, and a digest of the words that stay."""
    done = repeated_text.remove_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    kept = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return done.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word shingles."""
    return similar_documents.similar_documents(read_table(spark, tables, "documents"), shingle=4, percent=85)


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, and the one of each group to keep."""
    return near_copies.near_copies(read_table(spark, tables, "documents"), shingle=2, percent=80)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding in its first 16 whitened components, one row for each."""
    embeddings = read_table(spark, tables, "embeddings")
    model = whitening.fit(embeddings)
    n, explained, error = (model.n, model.explained.tolist(), model.identity_error) if model else (0, [], 0.0)
    return (whitening.whiten(embeddings, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.lit(explained).cast("array<double>"), "at").alias("explained"),
                    F.lit(error).alias("identity_error")))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
