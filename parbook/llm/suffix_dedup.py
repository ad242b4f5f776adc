"""Repeats of 100 bytes or more, within and across documents, by suffix arrays.

The text of a whole corpus does not fit one suffix array, and most of it occurs once. So
each run of 100 bytes first names an anchor, the 32 bytes in it with the smallest hash;
equal runs name equal anchors. Only anchors that occur again are kept, each with the text of
the runs that name it, and shards are formed by anchor, so equal runs always meet.

A shard sorts the suffixes of its distinct contexts; neighbours that share 100 bytes are
the same run. Where one anchor has more contexts than a shard may hold, its shards are
merged by binary search for each other's runs. Every run but the earliest is removed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parbook.llm.shared_keys import (
    PACKET_SCHEMA,
    KeyLayout,
    answer_keys,
    buckets_for,
    joined,
    packets,
    part_of,
    slices,
    with_answers,
)
from parbook.llm.suffix_arrays import common_prefixes, suffix_array
from parbook.llm.texts import keyed_texts

RUN_BYTES = 100
ANCHOR_BYTES = 32  # a multiple of 8; shorter ones would meet by chance in common phrases
SHARD_BYTES = 1 << 19


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of the anchors of a text, with the stretch of the runs that name each.

    A text shorter than a run has none.
    """
    if len(text) < RUN_BYTES:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    count = len(text) - ANCHOR_BYTES + 1
    eights = np.empty(len(text) - 7, np.uint64)
    for shift in range(8):
        eights[shift::8] = np.frombuffer(text, "<u8", (len(text) - shift) // 8, shift)
    hashes = np.zeros(count, np.uint64)
    for shift in range(0, ANCHOR_BYTES, 8):
        hashes = (hashes + eights[shift : shift + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    least = _least(hashes, RUN_BYTES - ANCHOR_BYTES + 1)
    # The next run names another anchor when a smaller hash comes in, or when this run starts with its own.
    last = np.flatnonzero(np.append((least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1]), True))
    return least[last], np.append(0, last[:-1] + 1), last + RUN_BYTES


def _pack_anchors(layout: KeyLayout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [anchors(text)[0] for text in part.column(1).cast(pa.binary()).to_pylist()]
                again = []
                for hashes in found:
                    _, where, counts = np.unique(hashes, return_inverse=True, return_counts=True)
                    again.append(counts[where] > 1)
                owner = np.repeat(np.arange(len(found)), list(map(len, found)))
                ids = part.column(0).to_numpy(zero_copy_only=False)
                yield layout.pack(ids, owner, np.concatenate(found), np.concatenate(again))

    return run


def occurs_again(starts: np.ndarray, docs: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Keys of several documents, and keys that one document flags for having them twice."""
    several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
    return several | np.logical_or.reduceat(flags, starts)


_CONTEXTS = "bucket int, anchor bigint, context binary, docs binary, starts binary"


def _contexts(layout: KeyLayout):
    """Distinct contexts of repeated anchors, each with the documents and places that have it."""

    def run(part: pa.RecordBatch, codes: list[np.ndarray]) -> pa.RecordBatch:
        found: dict[tuple[int, bytes], tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
        for doc, repeated, text in zip(part.column(0).to_pylist(), codes, part.column(1).cast(pa.binary()).to_pylist()):
            if not len(repeated):
                continue
            hashes, begin, end = anchors(text)
            again = np.isin(layout.code(hashes), repeated)
            for anchor, start, stop in zip(hashes[again].view(np.int64).tolist(), begin[again].tolist(), end[again].tolist()):
                docs, starts = found[anchor, text[start:stop]]
                docs.append(doc)
                starts.append(start)
        keys = np.array([anchor for anchor, _ in found], np.int64)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(layout.bucket(keys.view(np.uint64)), pa.int32()),
                pa.array(keys, pa.int64()),
                pa.array([context for _, context in found], pa.binary()),
                pa.array([np.array(docs, np.int64).tobytes() for docs, _ in found.values()], pa.binary()),
                pa.array([np.array(starts, np.int64).tobytes() for _, starts in found.values()], pa.binary()),
            ],
            names=["bucket", "anchor", "context", "docs", "starts"],
        )

    return run


class Shard:
    """Sorted runs of a set of distinct contexts; ``when`` orders the first places of the contexts."""

    def __init__(self, contexts: list[bytes], when: np.ndarray):
        self.contexts = contexts
        self.lengths = np.array(list(map(len, contexts)), np.int64)
        self.begins = np.cumsum(self.lengths + 1) - self.lengths - 1
        symbols = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8).astype(np.int64) + len(contexts)
        symbols[self.begins + self.lengths] = np.arange(len(contexts))  # each end is a symbol of its own
        order = suffix_array(symbols)
        shared = common_prefixes(symbols, order, self.begins, self.lengths)
        owner = np.repeat(np.arange(len(contexts)), self.lengths + 1)[order]
        offset = order - self.begins[owner]
        whole = offset + RUN_BYTES <= self.lengths[owner]
        self.group = np.cumsum(shared < RUN_BYTES)[whole]
        _, self.first_row, self.group = np.unique(self.group, return_index=True, return_inverse=True)
        self.owner, self.offset = owner[whole], offset[whole]
        self.when = when[self.owner] + self.offset
        self.earliest = np.full(len(self.first_row), np.iinfo(np.int64).max)
        np.minimum.at(self.earliest, self.group, self.when)

    def runs(self) -> np.ndarray:
        """The distinct runs in sorted order."""
        rows = zip(self.owner[self.first_row].tolist(), self.offset[self.first_row].tolist())
        return np.array([self.contexts[c][o : o + RUN_BYTES] for c, o in rows], f"S{RUN_BYTES}")

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """First and last place of each series of runs that occur earlier and touch one another."""
        later = np.sort(self.when[self.when > self.earliest[self.group]])
        ends = np.flatnonzero(np.diff(later) > RUN_BYTES)
        return later[np.append(0, ends + 1)[: len(later)]], later[np.append(ends, len(later) - 1)[: len(later)]]


def merge_shards(shards: list[Shard]) -> None:
    """Give every run of the shards the earliest place that any of them has for it."""
    runs = [shard.runs() for shard in shards]
    own = [shard.earliest.copy() for shard in shards]
    for i, shard in enumerate(shards):
        for j in range(len(shards)):
            if i != j and len(runs[j]):
                at = np.minimum(np.searchsorted(runs[j], runs[i]), len(runs[j]) - 1)
                same = runs[j][at] == runs[i]
                shard.earliest[same] = np.minimum(shard.earliest[same], own[j][at[same]])


def _shards(anchor: np.ndarray, sizes: np.ndarray, limit: int) -> Iterator[list[tuple[int, int]]]:
    """Ranges of contexts, sorted by anchor: one shard of whole anchors, or several of one large anchor."""
    borders = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]))
    total = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    for a, b in zip(borders, borders[1:]):
        if total[b] - total[start] <= limit:
            continue
        if start < a:
            yield [(start, a)]
        start = a
        if total[b] - total[a] > limit:
            cuts = np.searchsorted(total, np.arange(total[a], total[b], limit))
            cuts = [*np.unique(np.clip(cuts, a, b - 1)), b]
            yield list(zip(cuts, cuts[1:]))
            start = b
    if start < len(anchor):
        yield [(start, len(anchor))]


def find_repeats(
    anchor: np.ndarray, contexts: list[bytes], docs: list[np.ndarray], starts: list[np.ndarray], limit: int = SHARD_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, end) of stretches whose every run of 100 bytes occurs earlier.

    ``contexts`` are distinct for each anchor, with the documents and starts that have them.
    """
    # One number orders places by document, then by start.
    counts = np.array(list(map(len, docs)))
    known, document = np.unique(np.concatenate(docs), return_inverse=True)
    places = document * (1 << 40) + np.concatenate(starts)
    firsts = np.minimum.reduceat(places, np.cumsum(counts) - counts)
    lengths = np.array(list(map(len, contexts)))
    later = places > np.repeat(firsts, counts)  # copies of a whole context
    found = [(places[later], places[later] + np.repeat(lengths, counts)[later])]
    alone = np.concatenate([[True], anchor[1:] != anchor[:-1]]) & np.concatenate([anchor[1:] != anchor[:-1], [True]])
    several = np.flatnonzero(~alone)
    for ranges in _shards(anchor[several], lengths[several], limit) if len(several) else ():
        members = [several[a:b] for a, b in ranges]
        shards = [Shard([contexts[i] for i in part], firsts[part]) for part in members]
        if len(shards) > 1:
            merge_shards(shards)
        for shard in shards:
            first, last = shard.repeats()
            found.append((first, last + RUN_BYTES))
    begin, end = (np.concatenate(column) for column in zip(*found))
    return known[begin >> 40], begin & ((1 << 40) - 1), end & ((1 << 40) - 1)


def _repeats_of_bucket(table: pa.Table, parts: int) -> pa.Table:
    merged: dict[tuple[int, bytes], tuple[list[bytes], list[bytes]]] = defaultdict(lambda: ([], []))
    for anchor, context, docs, starts in zip(*(table.column(n).to_pylist() for n in ("anchor", "context", "docs", "starts"))):
        pieces = merged[anchor, context]
        pieces[0].append(docs)
        pieces[1].append(starts)
    keys = sorted(merged)
    docs, begin, end = find_repeats(
        np.array([anchor for anchor, _ in keys], np.int64),
        [context for _, context in keys],
        [joined(merged[key][0], np.int64) for key in keys],
        [joined(merged[key][1], np.int64) for key in keys],
    )
    # A span is sent as a key: 32 bits each for its start and its length.
    spans = begin.astype(np.uint64) | (end - begin).astype(np.uint64) << np.uint64(32)
    part = part_of(docs, parts)
    order = np.lexsort((docs, part))
    rows = packets("part", part[order], docs[order], spans[order], 8)
    return pa.Table.from_batches([rows]).append_column("bucket", pa.array([0] * rows.num_rows, pa.int32()))


def repeated_spans(texts: DataFrame, parts: int) -> DataFrame:
    """Answers with the stretches to remove of each document: start in 32 bits, length above them."""
    layout = KeyLayout(parts, 5)
    again = answer_keys(texts.mapInArrow(_pack_anchors(layout), PACKET_SCHEMA), layout, occurs_again)
    contexts = with_answers(texts, again, layout, _contexts(layout), _CONTEXTS)
    return contexts.groupBy("bucket").applyInArrow(
        lambda table: _repeats_of_bucket(table, parts), "part int, docs binary, counts binary, keys binary, bucket int"
    )


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Remove every byte in a run of 100 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before it in the same document, where
    the two may overlap. Returns ``doc_id, n_bytes, n_removed, n_spans, kept binary``: removal may
    split a character, so what is left is bytes. A null or empty text has 0 bytes, and a text
    shorter than 100 bytes stays whole. Rows that repeat a doc_id count as one place, and rows
    without a doc_id are left out.
    """
    return _removed(documents, "kept binary", lambda kept: kept)


def removed_byte_digests(documents: DataFrame) -> DataFrame:
    """As ``remove_repeated_bytes``, with ``kept_sha256`` in place of the bytes."""
    return _removed(documents, "kept_sha256 string", lambda kept: hashlib.sha256(kept).hexdigest())


def _removed(documents: DataFrame, column: str, finish) -> DataFrame:
    texts = keyed_texts(documents).where("doc_id IS NOT NULL")
    name, kind = column.split()

    def remove(part: pa.RecordBatch, codes: list[np.ndarray]) -> pa.RecordBatch:
        rows = []
        for text, spans in zip(part.column(1).cast(pa.binary()).to_pylist(), codes):
            size, removed, runs = len(text), 0, 0
            if len(spans):
                begin = (spans & np.uint64((1 << 32) - 1)).astype(np.int64)
                end = begin + (spans >> np.uint64(32)).astype(np.int64)
                gone = np.cumsum(np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:-1] > 0
                removed = int(gone.sum())
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((size, removed, runs, finish(text)))
        sizes, removed, runs, kept = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [part.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, getattr(pa, kind)())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", name],
        )

    parts = buckets_for(texts)
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, {column}"
    return with_answers(texts, repeated_spans(texts, parts), KeyLayout(parts, 8), remove, schema)
