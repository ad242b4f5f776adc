"""Ranked lexical search for many texts at once, with shared parts of their queries computed once.

Each searched-for item is a set of terms, and a document's score is the sum of what each term
adds. Items share many terms, so pairs of terms that several items have are joined into
nodes, pairs of such nodes again, and so on: a graph in which each node is a set of terms that
items share. For a batch of documents the sum of every node is computed once from its two
parts and serves all items above it.

Two passes read the documents: one counts them and the items' terms, one scores them. Only
the best documents of each task leave it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parbook.llm.shared_keys import slices
from parbook.llm.texts import keyed_texts
from parbook.session import ship_package, shared_dir

# Terms of the items that are searched for together; more items are taken in several rounds.
TERMS_AT_ONCE = 200_000
# Only pairs among so many of an item's most shared nodes are considered; it bounds planning, not results.
PAIRED_NODES = 12
# Numbers held for one batch of documents.
BATCH_NUMBERS = 4_000_000

# Terms are runs of letters and digits in ASCII and of everything beyond it; A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text, repeats included."""
    return text.translate(_TERM_BYTES).split()


class SharedSums:
    """A plan that adds up values per term for many sets of terms, each shared part once.

    ``sets`` holds term numbers below ``n_terms``. Nodes are numbered from there on, in levels:
    a node's two parts are terms or nodes of earlier levels.
    """

    def __init__(self, sets: list[set[int]], n_terms: int):
        self.levels: list[np.ndarray] = []
        self.size = n_terms
        shared = Counter(node for nodes in sets for node in nodes)
        sets = [set(nodes) for nodes in sets]
        while True:
            pairs: Counter = Counter()
            for nodes in sets:
                often = sorted((n for n in nodes if shared[n] > 1), key=lambda n: (-shared[n], n))[:PAIRED_NODES]
                pairs.update((a, b) if a < b else (b, a) for i, a in enumerate(often) for b in often[:i])
            # The pair that most items have comes first; in one level a node joins one pair of an item.
            wanted = [pair for pair, count in sorted(pairs.items(), key=lambda p: (-p[1], p[0])) if count > 1]
            level: list[tuple[int, int]] = []
            free = [set(nodes) for nodes in sets]
            holders: dict[int, set[int]] = {}
            for i, nodes in enumerate(sets):
                for node in nodes:
                    holders.setdefault(node, set()).add(i)
            for a, b in wanted:
                items = [i for i in holders[a] & holders[b] if a in free[i] and b in free[i]]
                if len(items) < 2:
                    continue
                node = self.size + len(level)
                level.append((a, b))
                shared[node] = len(items)
                for i in items:
                    free[i] -= {a, b}
                    sets[i] = sets[i] - {a, b} | {node}
            if not level:
                break
            self.levels.append(np.array(level))
            self.size += len(level)
        self.parts = np.concatenate([np.array(sorted(nodes), np.int64) for nodes in sets] or [np.zeros(0, np.int64)])
        self.starts = np.cumsum([0, *map(len, sets)])[:-1]
        self.filled = np.array([bool(nodes) for nodes in sets], bool)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """One row per set: the sum of its terms' rows. ``values`` has ``size`` rows, those of terms filled in."""
        low = self.size - sum(map(len, self.levels))
        for level in self.levels:
            values[low : low + len(level)] = values[level[:, 0]] + values[level[:, 1]]
            low += len(level)
        sums = np.zeros((len(self.starts), values.shape[1]), values.dtype)
        if self.filled.any():
            sums[self.filled] = np.add.reduceat(values[self.parts], self.starts[self.filled])
        return sums


def _frequencies(vocabulary):
    """Adds up over a task: documents with a term, all terms, and documents that have each item term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = vocabulary.value
        documents, length, holders = 0, 0, Counter()
        for batch in batches:
            for text in batch.column(1):
                found = terms(text.as_buffer().to_pybytes())
                documents, length = documents + bool(found), length + len(found)
                holders.update(numbers.keys() & set(found))
        known = {numbers[term]: count for term, count in holders.items()} | {-1: documents, -2: length}
        yield pa.RecordBatch.from_arrays([pa.array(known.keys(), pa.int64()), pa.array(known.values(), pa.int64())], names=["term", "n"])

    return run


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best documents of each item, equal scores by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    return item[rank < k], doc[rank < k], score[rank < k]


def _score(plan, k: int):
    """Scores documents for all items of the plan and yields the task's best ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, weights, sums, names, documents, length = plan.value
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        least = np.zeros(len(sums.starts), np.int64)
        together = max(1, BATCH_NUMBERS // max(sums.size, len(sums.parts), 1))
        for batch in batches:
            for part in (p.slice(i, together) for p in slices(batch) for i in range(0, p.num_rows, together)):
                row, term, lengths = [], [], []
                for i, text in enumerate(part.column(1)):
                    found = terms(text.as_buffer().to_pybytes())
                    lengths.append(len(found))
                    known = [n for n in map(numbers.get, found) if n is not None]
                    term += known
                    row += [i] * len(known)
                places, tf = np.unique(np.array(term, np.int64) * part.num_rows + np.array(row, np.int64), return_counts=True)
                term, row = np.divmod(places, part.num_rows)
                # A document longer than the average needs more occurrences for the same gain.
                m = 10 + 90 * np.array(lengths, np.int64) * documents // max(length, 1)
                values = np.zeros((sums.size, part.num_rows), np.int64)
                values[term, row] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
                scores = sums.totals(values)
                item, row = np.nonzero((scores > 0) & (scores >= least[:, None]))
                doc = part.column(0).to_numpy()[row]
                best = _best(*map(np.concatenate, zip(best, (item, doc, scores[item, row]))), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == k)
                least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        best = names[best[0]], *best[1:]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in best], names=["number", "doc_id", "score"])

    return run


def search_items(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id, rank, doc_id, score``.

    Scores are whole numbers. A term that few documents have weighs more, and what it adds
    levels off with its occurrences, sooner in short documents. Documents without any of an
    item's terms never appear, so an item may have fewer than ``k`` rows, or none: a null or
    empty text has no terms. Equal scores rank by ascending doc_id. Rows that repeat an
    item_id are items of their own; documents without a doc_id take no part.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared_dir(spark)
    texts = keyed_texts(documents).where("doc_id IS NOT NULL")

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(text.as_buffer().to_pybytes()))) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], names=["number", "terms"])

    numbered = (
        items.select(items["item_id"], F.coalesce(items["text"], F.lit("")).alias("text"))
        .withColumn("number", F.monotonically_increasing_id())
        .checkpoint()
    )
    sets = numbered.select("number", "text").mapInArrow(distinct_terms, "number bigint, terms array<binary>").checkpoint()
    rounds = (sets.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE + 1

    found = None
    for number in range(rounds):
        searched = sets.where(F.pmod(F.xxhash64("number"), F.lit(rounds)) == number).toArrow()
        ranked = _search_together(texts, searched, k)
        found = ranked if found is None else found.union(ranked)
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .join(numbered.select("number", "item_id"), "number")
        .select("item_id", "rank", "doc_id", "score")
    )


def _search_together(texts: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """Each task's best documents for a bounded number of items: ``number, doc_id, score``."""
    context = texts.sparkSession.sparkContext
    sets = items.column("terms").to_pylist()
    numbers = {term: i for i, term in enumerate(sorted({term for found in sets for term in found}))}
    counts = texts.mapInArrow(_frequencies(context.broadcast(numbers)), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {row.term: row.n for row in counts.collect()}
    documents, length = counts.pop(-1, 0), counts.pop(-2, 0)
    weights = np.zeros(len(numbers), np.int64)
    for term, holders in counts.items():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    sums = SharedSums([{numbers[term] for term in found} for found in sets], len(numbers))
    names = items.column("number").to_numpy()
    plan = context.broadcast((numbers, weights, sums, names, documents, length))
    return texts.mapInArrow(_score(plan, k), "number bigint, doc_id bigint, score bigint")
