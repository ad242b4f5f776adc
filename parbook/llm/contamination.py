"""Benchmark passages in training texts, found with an FM-index of each training shard.

A shard is a block of documents held by one task. Its words are indexed as a sorted
suffix array, of which only the Burrows-Wheeler transform (as a wavelet matrix) and
sampled suffix positions are kept. All test phrases of a block of benchmark items are
then searched backwards at once by ranks in the wavelet matrix; occurrences are
located from the samples and merged into spans to remove.

Words that no test phrase has cannot be part of an occurrence. They end a run of
indexed words, and runs shorter than the shortest phrase are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parbook.llm.suffix_arrays import suffix_array
from parbook.llm.texts import keyed_texts
from parbook.session import shared_dir, ship_package

WINDOW_WORDS = 13
# A document is contaminated when at least one in so many of its words is in a test phrase.
CONTAMINATED_SHARE = 20
# Benchmark words searched in one pass over the documents; a larger benchmark takes more passes.
BLOCK_WORDS = 2_000_000
SHARD_DOCUMENTS = 1024
SAMPLE_EVERY = 16

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def fold_words(text: bytes) -> list[bytes]:
    """Lower-cased words of digits, letters and all characters beyond ASCII."""
    return text.translate(_FOLD).split()


class FmIndex:
    """Backward search over runs of symbols from 1 up, each run ended by a 0."""

    def __init__(self, symbols: np.ndarray, top: int):
        ends = symbols == 0
        # Each end sorts apart from the others, so no comparison runs on into the next run.
        order = suffix_array(np.where(ends, np.cumsum(ends), symbols + np.count_nonzero(ends)))
        transform = symbols[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for bit in range(int(top).bit_length() - 1, -1, -1):
            ones = (transform >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            zeros = len(transform) - int(before[-1])
            self.levels.append((bit, ones, before, zeros))
            transform = np.concatenate([transform[~ones], transform[ones]])
        self.start = np.zeros(top + 1, np.int64)
        self.start = self._descend(np.arange(top + 1), np.zeros(top + 1, np.int64))
        # A walk backwards stops at a sample at the latest where its run starts.
        sampled = (order % SAMPLE_EVERY == 0) | ends[order - 1]
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, _, before, zeros in self.levels:
            ones = before[rows]
            rows = np.where(symbols >> bit & 1, zeros + ones, rows - ones)
        return rows - self.start[symbols]

    def extend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Row borders after putting a symbol before what the rows start with."""
        return self.first[symbols] + self._descend(symbols, rows)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of right-aligned phrases as (phrase, position) pairs."""
        alive = np.arange(len(phrases))
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled), np.int64)
        found = []
        for back in range(1, phrases.shape[1] + 1):
            symbol = phrases[alive, -back]
            low, high = self.extend(symbol, low), self.extend(symbol, high)
            some = low < high
            alive, low, high = alive[some], low[some], high[some]
            done = lengths[alive] == back
            found.append((alive[done], low[done], high[done]))
            alive, low, high = alive[~done], low[~done], high[~done]
        phrase, low, high = (np.concatenate(part) for part in zip(*found))
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(phrase, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        positions, steps = np.zeros(len(rows), np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            here = self.sampled[rows]
            positions[waiting[here]] = self.samples[self.sample_rank[rows[here]]] + steps
            waiting, rows = waiting[~here], rows[~here]
            symbols, at = np.zeros(len(rows), np.int64), rows
            for bit, ones, before, zeros in self.levels:
                one = ones[at]
                symbols |= one.astype(np.int64) << bit
                at = np.where(one, zeros + before[at], at - before[at])
            rows = self.first[symbols] + at - self.start[symbols]
            steps += 1
        return positions


@dataclass
class Phrases:
    """Distinct test phrases of a block of benchmark items, with the items that have them."""

    words: dict[bytes, int] = field(default_factory=dict)
    phrases: dict[tuple[int, ...], set[str | None]] = field(default_factory=dict)
    size: int = 0

    def add(self, item: str | None, text: bytes) -> None:
        ids = [self.words.setdefault(word, len(self.words) + 1) for word in fold_words(text)]
        self.size += len(ids)
        for i in range(max(1, len(ids) - WINDOW_WORDS + 1) if ids else 0):
            self.phrases.setdefault(tuple(ids[i : i + WINDOW_WORDS]), set()).add(item)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, list[set[str | None]]]:
        lengths = np.array([len(p) for p in self.phrases], np.int64)
        table = np.zeros((len(lengths), WINDOW_WORDS), np.int64)
        for row, phrase in enumerate(self.phrases):
            table[row, -len(phrase) :] = phrase
        return table, lengths, list(self.phrases.values())


def phrase_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of bounded size; rows reach the driver one partition at a time."""
    block = Phrases()
    rows = benchmark.select(benchmark["item_id"].cast("string").alias("item"), benchmark["text"].alias("text"))
    for row in rows.where("text IS NOT NULL").toLocalIterator():
        block.add(row.item, row.text.encode())
        if block.size >= block_words:
            yield block
            block = Phrases()
    if block.phrases:
        yield block


def search_shard(texts: list[bytes], words: dict[bytes, int], phrases, lengths) -> tuple[np.ndarray, ...]:
    """(document borders in words, phrase of each occurrence, its first word in the shard)."""
    known = words.get
    documents = [np.fromiter(map(known, fold_words(text), repeat(0)), np.int64) for text in texts]
    borders = np.concatenate([[0], np.cumsum([len(d) for d in documents])])
    # A 0 after each document, so that no run of known words crosses documents.
    symbols = np.concatenate([part for d in documents for part in (d, [0])]).astype(np.int64)
    place = np.arange(len(symbols)) - np.repeat(np.arange(len(documents)), np.diff(borders) + 1)
    run = np.cumsum(symbols == 0) - (symbols == 0)
    long_enough = (np.bincount(run, weights=symbols > 0) >= (lengths.min() if len(lengths) else np.inf))[run]
    symbols, place = symbols[long_enough], place[long_enough]
    if not len(symbols):
        return borders, np.zeros(0, np.int64), np.zeros(0, np.int64)
    phrase, position = FmIndex(symbols, len(words)).search(phrases, lengths)
    return borders, phrase, place[position]


_FOUND = "struct<n_words:bigint,n_hit:bigint,spans:array<int>,items:array<string>>"


def _search_pass(rows: DataFrame, block: Phrases, last: bool) -> DataFrame:
    """Search one block of phrases; hits of earlier passes are in ``found`` and are merged."""
    shared = rows.sparkSession.sparkContext.broadcast((block.words, *block.arrays()))
    key = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, phrases, lengths, owners = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_DOCUMENTS):
                part = batch.slice(start, SHARD_DOCUMENTS)
                texts = part.column(1).cast(pa.binary()).to_pylist()
                borders, phrase, first = search_shard(texts, words, phrases, lengths)
                found = part.column(2).to_pylist()
                hits = np.zeros(int(borders[-1]) + 1, np.int64)
                np.add.at(hits, first, 1)
                np.add.at(hits, first + lengths[phrase], -1)
                document = np.searchsorted(borders, first, side="right") - 1
                items = [set(old["items"]) if old else set() for old in found]
                for d, p in set(zip(document.tolist(), phrase.tolist())):
                    items[d] |= owners[p]
                for d, old in enumerate(found):
                    for a, b in zip(*[iter(old["spans"] if old else ())] * 2):
                        hits[borders[d] + a] += 1
                        hits[borders[d] + b] -= 1
                covered = np.cumsum(hits)[:-1] > 0
                results = []
                for d, (a, b) in enumerate(zip(borders, borders[1:])):
                    edges = np.diff(covered[a:b].astype(np.int8), prepend=0, append=0)
                    results.append(
                        {
                            "n_words": int(b - a),
                            "n_hit": int(np.count_nonzero(covered[a:b])),
                            "spans": np.flatnonzero(edges).tolist(),
                            "items": sorted(items[d] - {None}),
                        }
                    )
                columns = [part.column(0), pa.array(results, _ARROW)]
                names = ["doc_id", "found"]
                if not last:
                    columns, names = [columns[0], part.column(1), columns[1]], ["doc_id", "text", "found"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    text = "" if last else "text string, "
    return rows.mapInArrow(run, f"doc_id {key}, {text}found {_FOUND}")


_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("spans", pa.list_(pa.int32())),
        ("items", pa.list_(pa.string())),
    ]
)


def find_contamination(documents: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Words of every document that lie in a benchmark phrase, and the items they come from.

    A phrase is any 13 consecutive words of an item, or a shorter item as a whole. Returns
    ``doc_id, n_words, n_hit, spans, items``: ``spans`` lists the merged spans to remove as
    first word and word after the last, in turn. A null text has no words; an item without
    an id is searched but not listed; repeated rows are searched each.
    """
    ship_package(documents.sparkSession)
    shared_dir(documents.sparkSession)
    rows = keyed_texts(documents).withColumn("found", F.lit(None).cast(_FOUND))
    blocks = phrase_blocks(benchmark, block_words)
    block = next(blocks, Phrases())
    while block is not None:
        following = next(blocks, None)
        rows = _search_pass(rows, block, last=following is None)
        if following is not None:
            rows = rows.checkpoint()  # so that each pass has its own Python worker's memory
        block = following
    return rows.select("doc_id", "found.*")


def judge_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Whether each document is contaminated: one in 20 of its words or more is benchmark text.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``; the digest is over
    the item ids, sorted as strings and joined by commas.
    """
    found = find_contamination(documents, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
