"""Ranked lexical search: the best documents for each item of a query set, exactly.

Both sides are hierarchies. A node of the item tree holds, for each term, the
largest weight of its items; a node of the document tree the largest share of
the term in its documents. The product of two nodes bounds the score of every
pair below them, and when the bound is under the weakest of the best scores that
the node's items have so far, all those pairs are left out at once.

Each task keeps the best documents of its rows for each item; the final ranking
only sees those.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from blotter.llm.toxicity import PUNCTUATION
from blotter.llm.words import slices, split_words, word_hashes
from blotter.session import new_folder

BEST = 10
#: Query items are searched in blocks of at most so many, and so many characters unless one item is longer.
BLOCK_ITEMS = 256
BLOCK_CHARS = 200_000
#: Children of a tree node, and numbers in the document table of a task.
FAN_OUT = 8
TABLE_CELLS = 4_000_000
#: Doubles hold whole numbers up to here exactly.
EXACT = 2**53
NO_ID = 2**63 - 1


class Items(NamedTuple):
    """Query items: ids, the sorted hashes of their terms, and how often each item has each term."""

    ids: list
    terms: np.ndarray
    repeats: np.ndarray


def _items(rows: list[Row]) -> Items:
    words = split_words(pa.array([r.text for r in rows], pa.string()), PUNCTUATION)
    terms, at = np.unique(word_hashes(words, lower=True), return_inverse=True)
    repeats = np.zeros((len(rows), len(terms)), np.int64)
    np.add.at(repeats, (np.repeat(np.arange(len(rows)), np.diff(words.first)), at), 1)
    return Items([r.item_id for r in rows], terms, repeats)


def _blocks(items: DataFrame) -> Iterator[Items]:
    """The query set in blocks that fit into a task."""
    rows, chars = [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        if rows and (len(rows) == BLOCK_ITEMS or chars + len(row.text) > BLOCK_CHARS):
            yield _items(rows)
            rows, chars = [], 0
        rows.append(row)
        chars += len(row.text)
    if rows:
        yield _items(rows)


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``best`` documents for each row of ``items``.

    Terms are runs of ASCII letters, digits and all other characters beyond
    ASCII, with A-Z as a-z. Only scores above 0 are listed, so items and
    documents without terms have no rows. Equal scores go by ascending
    ``doc_id``, missing ids last. A repeated item is ranked like any other.
    """
    found = None
    for number, block in enumerate(_blocks(items)):
        ranked = _search_block(docs, block, best, number)
        found = ranked if found is None else found.union(ranked)
    if found is None:
        kind = dict(items.dtypes)["item_id"]
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return found


def _search_block(docs: DataFrame, items: Items, best: int, number: int) -> DataFrame:
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, f"term-counts-{number}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many terms a document has, and which of the items' terms how often."""
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], PUNCTUATION)
            hashes, doc = word_hashes(words, lower=True), np.repeat(np.arange(len(batch)), np.diff(words.first))
            at = np.minimum(np.searchsorted(items.terms, hashes), max(len(items.terms) - 1, 0))
            known = items.terms[at] == hashes if len(items.terms) else np.zeros(len(at), bool)
            pairs, times = np.unique(doc[known] * len(items.terms) + at[known], return_counts=True)
            edges = pa.array(np.searchsorted(pairs, np.arange(len(batch) + 1) * len(items.terms)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(words.first)),
                 pa.ListArray.from_arrays(edges, pa.array(pairs % max(len(items.terms), 1), pa.int32())),
                 pa.ListArray.from_arrays(edges, pa.array(times, pa.int32()))], ["doc_id", "n", "term", "times"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(count, "doc_id long, n long, term array<int>, times array<int>").where("n > 0").write.parquet(folder))
    counts = spark.read.schema("doc_id long, n long, term array<int>, times array<int>").parquet(folder)
    documents, length = counts.agg(F.count("*"), F.sum("n")).first()
    holding = counts.select(F.explode("term").alias("term")).groupBy("term").agg(F.count("*").alias("docs")).toArrow()
    held = np.zeros(len(items.terms), np.int64)
    held[holding["term"].to_numpy()] = holding["docs"].to_numpy()
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64) * items.repeats

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = ItemTree(weights, best)
        for batch in batches:
            for at in range(0, len(batch), tree.rows):
                part = batch.slice(at, tree.rows)
                tree.add(part["doc_id"].fill_null(NO_ID).to_numpy(), _shares(part, documents, length, len(items.terms)))
        item, place = np.nonzero(tree.scores)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(tree.doc_ids[item, place]), pa.array(tree.scores[item, place])],
                                         ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ids = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(items.ids))), "item_id": pa.array(items.ids)}))
    return (counts.select("doc_id", "n", "term", "times").mapInArrow(rank, "item long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .join(F.broadcast(ids), "item")  # at most BLOCK_ITEMS rows
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def _shares(docs: pa.RecordBatch, documents: int, length: int, terms: int) -> np.ndarray:
    """A row for each document: what each term adds to a score, for each unit of weight.

    More occurrences add less and less, and long documents get less for each."""
    damping = 25 + 75 * docs["n"].to_numpy() * documents // length
    row = np.repeat(np.arange(len(docs)), pc.list_value_length(docs["term"]).to_numpy())
    times = pc.list_flatten(docs["times"]).to_numpy().astype(np.int64)
    table = np.zeros((len(docs), terms))
    table[row, pc.list_flatten(docs["term"]).to_numpy()] = 1_000_000_000 * times // (1000 * times + 8 * damping[row])
    return table


def _levels(rows: np.ndarray) -> list[np.ndarray]:
    """``rows`` and, above them, the maxima of every FAN_OUT neighbours, up to one node."""
    levels = [rows]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN_OUT)))
    return levels


class ItemTree:
    """The items' weights as a tree, and the best documents of each item so far."""

    def __init__(self, weights: np.ndarray, best: int):
        # Neighbours should share their heaviest terms, which makes bounds tight.
        self.order = np.argsort(weights.argmax(axis=1) if weights.shape[1] else np.zeros(len(weights)), kind="stable")
        # The largest score must be exact in the numbers that are multiplied.
        kind = float if int(weights.sum(axis=1).max(initial=0)) * 1_000_000 < EXACT else np.int64
        self.levels = _levels(weights[self.order].astype(kind))
        self.best = best
        self.rows = max(FAN_OUT, TABLE_CELLS // max(weights.shape[1], 1))
        self.scores = np.zeros((len(weights), best), np.int64)
        self.doc_ids = np.full((len(weights), best), NO_ID)

    def add(self, doc_ids: np.ndarray, shares: np.ndarray) -> None:
        """Rank documents, given as one row of term shares each, among the best."""
        if not shares.size:
            return
        heaviest = (shares * self.levels[-1][0]).argmax(axis=1)
        order = np.argsort(heaviest, kind="stable")
        doc_ids, docs = doc_ids[order], _levels(shares[order].astype(self.levels[0].dtype))
        weakest = [self.scores[self.order].min(axis=1)]
        for level in self.levels[1:]:
            weakest.append(np.minimum.reduceat(weakest[-1], np.arange(0, len(weakest[-1]), FAN_OUT)))
        self._descend(len(self.levels) - 1, np.zeros(1, np.int64), len(docs) - 1, 0, docs, weakest, doc_ids)

    def _descend(self, level: int, nodes: np.ndarray, doc_level: int, doc_node: int, docs: list[np.ndarray],
                 weakest: list[np.ndarray], doc_ids: np.ndarray) -> None:
        """Follow the item nodes that some document under ``doc_node`` might still serve."""
        bound = self.levels[level][nodes] @ docs[doc_level][doc_node]
        nodes = nodes[(bound > 0) & (bound >= weakest[level][nodes])]
        if not len(nodes):
            return
        if level:
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes, level = nodes[nodes < len(self.levels[level - 1])], level - 1
        if doc_level > 1:
            below = range(doc_node * FAN_OUT, min((doc_node + 1) * FAN_OUT, len(docs[doc_level - 1])))
            for child in below:
                self._descend(level, nodes, doc_level - 1, child, docs, weakest, doc_ids)
        elif level:
            self._descend(level, nodes, doc_level, doc_node, docs, weakest, doc_ids)
        else:
            rows = slice(doc_node * FAN_OUT, (doc_node + 1) * FAN_OUT) if doc_level else slice(0, 1)
            self._keep(nodes, doc_ids[rows], (self.levels[0][nodes] @ docs[0][rows].T).astype(np.int64), weakest)

    def _keep(self, nodes: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray, weakest: list[np.ndarray]) -> None:
        better = (scores.max(axis=1) >= weakest[0][nodes]) & (scores.max(axis=1) > 0)
        item = self.order[nodes[better]]
        scores = np.hstack([self.scores[item], scores[better]])
        ids = np.hstack([self.doc_ids[item], np.broadcast_to(doc_ids, (len(item), len(doc_ids)))])
        order = np.lexsort((ids, -scores))[:, :self.best]
        self.scores[item] = np.take_along_axis(scores, order, 1)
        self.doc_ids[item] = np.take_along_axis(ids, order, 1)
        weakest[0][nodes[better]] = self.scores[item, -1]
