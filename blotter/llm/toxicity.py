"""Toxic documents and the sentences that make them so.

Labels say which documents are toxic, not which sentences. Each sentence gets
a probability from its words, and a document is toxic if any of its sentences
is (noisy-or), so training on document labels teaches the sentence scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import Words, slices, split_words, word_hashes
from blotter.session import new_folder

#: Labelled documents that training reads at most; they are chosen by a hash of their id.
MAX_TRAINING_DOCS = 8_000
TOXIC_SCORE = 0.3
MIN_DOCS_OF_WORD = 8
ROUNDS = 100
#: Insults take endings, so beginnings of words of these lengths count as words too.
PREFIX_BYTES = (4, 5, 6, 7, 8)
SPARSITY = 2e-4
#: Finding and hashing words takes over 50 bytes of memory for each byte of text.
TEXT_BYTES = 1 << 18
#: Words must be in more toxic documents than chance gives, by so many standard deviations.
MIN_DEVIATIONS = 3

_code = np.arange(256)
PUNCTUATION = (_code < 128) & ~(((_code >= 48) & (_code < 58)) | ((_code | 32) >= 97) & ((_code | 32) < 123))
SENTENCE_END = np.isin(_code, [ord(c) for c in ".!?\n"])


class Sentences(NamedTuple):
    """Words and word beginnings of several texts as hashes, the sentence of each
    and the text of each sentence."""

    words: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    start: np.ndarray  # byte offsets of sentences, in all texts end to end
    end: np.ndarray


def sentences(texts: pa.Array) -> Sentences:
    """Cut texts into sentences of lower-cased words; sentences without words are left out."""
    words = split_words(texts, PUNCTUATION)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    ends = np.cumsum(SENTENCE_END[words.data])
    new = np.ones(len(text), bool)
    if len(text):
        new[1:] = (text[1:] != text[:-1]) | (ends[words.start[1:]] != ends[words.start[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(text))[:len(first)] - 1
    sentence = np.cumsum(new) - 1
    hashes, of = [word_hashes(words, lower=True)], [sentence]
    for n in PREFIX_BYTES:
        longer = words.end - words.start > n
        start = words.start[longer]
        hashes.append(word_hashes(Words(words.data, start, start + n, words.first), lower=True) + np.uint64(n))
        of.append(sentence[longer])
    return Sentences(np.concatenate(hashes), np.concatenate(of), text[first], words.start[first], words.end[last])


def with_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Sentences]]:
    """The rows of all batches, a few texts at a time, with their sentences."""
    for batch in slices(batches, "text", TEXT_BYTES):
        yield batch, sentences(batch["text"])


class Model(NamedTuple):
    """Weights of words, by sorted hash, and what a sentence has without them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, found.words), max(len(self.words) - 1, 0))
        known = self.words[at] == found.words if len(self.words) else np.zeros(len(at), bool)
        sums = np.bincount(found.sentence[known], self.weights[at[known]], len(found.text))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def document_scores(scores: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Noisy-or: the probability that at least one sentence of a text is toxic."""
    return 1 - np.exp(np.bincount(text, np.log1p(-np.minimum(scores, 1 - 1e-12)), count))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents, and toxic ones, each word of a batch occurs."""
    for batch, found in with_sentences(batches):
        text = found.text[found.sentence]
        order = np.lexsort((text, found.words))
        word, text = found.words[order], text[order]
        once = np.ones(len(order), bool)
        once[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
        words, first, docs = np.unique(word[once], return_index=True, return_counts=True)
        toxic = np.add.reduceat(batch["toxic"].to_numpy()[text[once]], first) if len(first) else first
        yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "docs": docs, "in_toxic": toxic.astype(np.int64)})


def _telling_words(rows: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that are in more toxic documents than chance gives."""
    total, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not total or not 0 < toxic < total:
        return np.zeros(0, np.uint64)
    share = toxic / total
    counts = (rows.mapInArrow(_word_counts, "word long, docs long, in_toxic long")
              .groupBy("word").agg(F.sum("docs").alias("docs"), F.sum("in_toxic").alias("in_toxic")))
    chance = MIN_DEVIATIONS * F.sqrt(F.col("docs") * share * (1 - share))
    telling = counts.where((F.col("docs") >= MIN_DOCS_OF_WORD) & (F.col("in_toxic") - F.col("docs") * share > chance))
    return np.sort(telling.select("word").toArrow()["word"].to_numpy().view(np.uint64))


def _occurrences(rows: DataFrame, words: np.ndarray) -> DataFrame:
    """For each document its label, its number of sentences, and which of ``words`` are in which sentence."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in with_sentences(batches):
            at = np.minimum(np.searchsorted(words, found.words), len(words) - 1)
            known = words[at] == found.words
            word, sentence = at[known], found.sentence[known]
            order = np.argsort(sentence, kind="stable")
            word, sentence = word[order], sentence[order]
            first = np.searchsorted(found.text, np.arange(len(batch) + 1))
            edges = pa.array(np.searchsorted(sentence, first), pa.int32())
            sentence = sentence - first[found.text[sentence]]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array(np.diff(first)), pa.ListArray.from_arrays(edges, pa.array(word, pa.int32())),
                 pa.ListArray.from_arrays(edges, pa.array(sentence, pa.int32()))],
                ["toxic", "sentences", "word", "sentence"])

    return rows.mapInArrow(find, "toxic int, sentences long, word array<int>, sentence array<int>")


def train(words: np.ndarray, toxic: np.ndarray, text: np.ndarray, word: np.ndarray, sentence: np.ndarray) -> Model:
    """Fit sentence scores to document labels by gradient descent; weights of words that do not help stay 0.

    ``text`` has the document of every sentence; ``words[word[i]]`` is in ``sentence[i]``."""
    weights, bias = np.zeros(len(words)), -5.0
    mean, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, ROUNDS + 1):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(sentence, weights[word], len(text)) + bias, -30, 30)))
        whole = np.clip(document_scores(score, text, len(toxic)), 1e-6, 1 - 1e-6)
        # d loss / d sentence logit = score for clean documents, score * (1 - 1 / whole) for toxic ones.
        slope = score * (1 - toxic / whole)[text] / len(toxic)
        gradient = np.append(np.bincount(word, slope[sentence], len(words)), slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        rate = 0.3 / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        move = rate * mean / (1 - 0.9**step)
        weights, bias = weights - move[:-1], bias - move[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - SPARSITY * rate[:-1], 0)
    used = weights != 0
    return Model(words[used], weights[used], float(bias))


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> Model:
    """Train on at most ``max_docs`` labelled documents; rows with a null label are left out.

    Texts stay on the executors. The driver gets the words that tell toxic
    documents from others, and where they occur. Without any, nothing is toxic.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    folder = new_folder(docs.sparkSession, "toxicity")
    (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
     .select("text", F.col("toxic").cast("int").alias("toxic")).write.parquet(folder))
    rows = docs.sparkSession.read.parquet(folder)
    words = _telling_words(rows)
    if not len(words):
        return Model(words, np.zeros(0), -30.0)
    found = _occurrences(rows, words).toArrow().combine_chunks()
    counts, lists = found["sentences"].to_numpy(), found["word"].combine_chunks()
    first = np.repeat(np.cumsum(counts) - counts, lists.value_lengths().to_numpy())
    return train(words, found["toxic"].to_numpy().astype(float), np.repeat(np.arange(len(counts)), counts),
                 lists.flatten().to_numpy(), found["sentence"].combine_chunks().flatten().to_numpy() + first)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, the ``score`` of every document, its ``worst_sentence`` and that one's score.

    Null and empty texts score 0 and have no worst sentence."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in with_sentences(batches):
            scores = model.sentence_scores(found)
            raw = b"".join(t.encode() for t in batch["text"].to_pylist() if t)
            worst, top = [None] * len(batch), [None] * len(batch)
            order = np.lexsort((-scores, found.text))
            for i in order[np.unique(found.text[order], return_index=True)[1]].tolist():
                worst[found.text[i]] = raw[found.start[i]:found.end[i]].decode()
                top[found.text[i]] = float(scores[i])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(document_scores(scores, found.text, len(batch))),
                 pa.array(worst, pa.string()), pa.array(top, pa.float64())],
                ["doc_id", "score", "worst_sentence", "worst_score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, worst_sentence string, worst_score double")


def without_toxic(docs: DataFrame, model: Model, below: float = TOXIC_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``below``, with all columns; rows without an id, too, are judged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in with_sentences(batches):
            yield batch.filter(pa.array(document_scores(model.sentence_scores(found), found.text, len(batch)) < below))

    return docs.mapInArrow(keep, docs.schema)
