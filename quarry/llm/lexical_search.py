"""Ranked search for many items over an inverted index, exact to the last digit.

Documents are indexed in blocks: for each term that some item asks for, the
places of the documents that hold it.  Within a block an item is answered in
two ways at once.  The lists of its rarer terms are short, so they are read
whole, term at a time, and their scores summed.  The sums then act as one more
list, with the largest sum as its bound, and are read together with the long
lists document at a time: a long list whose bound can't lift a document into
the best ones is only looked up for documents that the other lists name.

Scores are whole numbers: a term's rarity times its saturated frequency, which
counts less in documents longer than the mean.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import plain_words, read_table
from quarry.session import staged

BLOCK_CHARS = 32_000_000  # text of one index block, one document at least
ITEMS = 10_000  # items answered in one pass over the documents, about
LENGTH_PERCENT = 90  # how much of a document's relative length counts
SATURATION = 8  # tenths of a mean-length document's frequency that earn half a term's weight
SHORT = 16  # lists of up to one document in 16 are summed term at a time
STRETCH = 2_048  # documents read together
NO_ID = -1 << 63  # stands for a null id inside the index

INDEX = "ids binary, lengths binary, terms binary, ends binary, places binary, times binary, words long, held long"
_COLUMNS = ("ids", "lengths", "terms", "ends", "places", "times")
_TYPES = dict(zip(_COLUMNS, ("<i8", "<i8", "<i4", "<i8", "<i4", "<i4")))


def index_block(ids: list[int], texts: list[np.ndarray]) -> dict:
    """One row of the index, from documents given as term numbers (-1: not asked for)."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    term = np.concatenate(texts)
    place = np.repeat(np.arange(len(texts), dtype=np.int64), lengths)[term >= 0]
    pairs, times = np.unique(term[term >= 0].astype(np.int64) << 32 | place, return_counts=True)
    terms, starts = np.unique(pairs >> 32, return_index=True)
    arrays = (np.array(ids), lengths, terms, np.append(starts, len(pairs))[1:], pairs & 0xFFFFFFFF, times)
    return {name: a.astype(_TYPES[name]).tobytes() for name, a in zip(_COLUMNS, arrays)} | {
        "words": int(lengths.sum()), "held": int((lengths > 0).sum())}


def build_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Index the documents for the terms of ``vocabulary``."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                found = plain_words(text).split()
                ids.append(doc_id)
                texts.append(np.fromiter(map(vocabulary.get, found, repeat(-1)), dtype=np.int32, count=len(found)))
                size += len(text or "")
                if size >= BLOCK_CHARS:
                    yield pd.DataFrame([index_block(ids, texts)])
                    ids, texts, size = [], [], 0
        if ids:
            yield pd.DataFrame([index_block(ids, texts)])

    return staged(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
                  .mapInPandas(blocks, INDEX), "index")


def document_frequencies(index: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that hold each term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            for term, ends in zip(batch["terms"], batch["ends"]):
                total[np.frombuffer(term, "<i4")] += np.diff(np.frombuffer(ends, "<i8"), prepend=0)
        yield pd.DataFrame({"term": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(terms, dtype=np.int64)
    for row in index.select("terms", "ends").mapInPandas(count, "term long, n long").groupBy("term").agg(
            F.sum("n").alias("n")).collect():  # one row for each term of the items at most
        out[row["term"]] = row["n"]
    return out


class Block:
    """One block of the index with every posting's score."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, words: int) -> None:
        a = {name: np.frombuffer(row[name], _TYPES[name]) for name in _COLUMNS}
        self.ids, self.places = a["ids"], a["places"]
        sizes, which = np.unique(a["lengths"], return_inverse=True)
        relative = [100 - LENGTH_PERCENT + LENGTH_PERCENT * n * documents // words for n in sizes.tolist()]
        norm = np.array(relative, dtype=np.int64)[which]
        times, starts = a["times"].astype(np.int64), np.append(0, a["ends"])[:-1]
        term_of = np.repeat(a["terms"], a["ends"] - starts)
        self.scores = weights[term_of] * (1_000_000_000 * times // (1000 * times + SATURATION * norm[self.places]))
        bounds = np.maximum.reduceat(self.scores, starts) if len(starts) else starts
        self.lists = {t: (s, e, b) for t, s, e, b in zip(
            a["terms"].tolist(), starts.tolist(), a["ends"].tolist(), bounds.tolist())}

    def best(self, terms: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of at least the ``k`` best documents of the block, in no order."""
        size = len(self.ids)
        found = sorted((self.lists[t] for t in terms if t in self.lists), key=lambda x: x[1] - x[0])
        short = [x for x in found if (x[1] - x[0]) * SHORT <= size]
        lists = [(self.places[s:e], self.scores[s:e], b) for s, e, b in found[len(short):]]
        if short:
            sums = np.bincount(np.concatenate([self.places[s:e] for s, e, _ in short]),
                               np.concatenate([self.scores[s:e] for s, e, _ in short])).astype(np.int64)
            held = np.flatnonzero(sums)
            if len(held):
                lists.append((held, sums[held], int(sums.max())))
        lists.sort(key=lambda x: x[2])
        reach = np.cumsum([b for _, _, b in lists])  # the most that a list and those before it can add
        places, scores, least = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 1
        for begin in range(0, size, STRETCH):
            cuts = [np.searchsorted(p, (begin, begin + STRETCH)) for p, _, _ in lists]
            first = int(np.searchsorted(reach, least))  # lists before it can't make a document good enough alone
            total = np.zeros(STRETCH, dtype=np.int64)
            for (p, s, _), (i, j) in zip(lists[first:], cuts[first:]):
                total[p[i:j] - begin] += s[i:j]
            near = np.flatnonzero(total)
            for n in range(first - 1, -1, -1):
                near = near[total[near] + reach[n] >= least]
                if not len(near):
                    break
                (p, s, _), (i, j) = lists[n], cuts[n]
                if i < j:
                    at = np.minimum(i + np.searchsorted(p[i:j], near + begin), j - 1)
                    total[near] += np.where(p[at] == near + begin, s[at], 0)
            near = near[total[near] >= least]
            places, scores = np.append(places, near + begin), np.append(scores, total[near])
            if len(scores) > k:
                least = int(np.partition(scores, -k)[-k])
                places, scores = places[scores >= least], scores[scores >= least]
        return places, scores


def _answer(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    asked: dict[int | None, set[bytes]] = {}
    for row in items.collect():  # about ITEMS rows at most
        asked.setdefault(row["item_id"], set()).update(plain_words(row["text"]).split())
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*asked.values())))}
    index = build_index(docs, vocabulary)
    documents, words = (int(n or 0) for n in index.agg(F.sum("held"), F.sum("words")).first())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                        for n in document_frequencies(index, len(vocabulary)).tolist()], dtype=np.int64)
    queries = [(item, [vocabulary[t] for t in terms]) for item, terms in asked.items()]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                block = Block(row, weights, documents, max(words, 1))
                for item, terms in queries:
                    places, scores = block.best(terms, k)
                    ids = block.ids[places]
                    order = np.lexsort((ids, -scores))[:k]
                    yield pd.DataFrame({"item_id": pd.array([item] * len(order), dtype="Int64"),
                                        "doc_id": ids[order], "score": scores[order]})

    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (index.drop("words", "held").mapInPandas(search, "item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each item, fewer if fewer hold a term of it.

    Equal scores rank by ascending id, a null id first.  Null and empty texts
    have no terms.  Rows of documents that repeat an id are documents of their
    own; rows of items that share an id are one item with the terms of all.
    Items are answered in groups of about ``ITEMS``, each in one pass.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    groups = max(1, -(-items.count() // ITEMS))
    out = None
    for group in range(groups):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group) if groups > 1 else items
        found = _answer(docs, part, k)
        out = found if out is None else out.unionByName(found)
    return out


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
