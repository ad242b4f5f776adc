"""Passages of 13 words or more that an earlier document has too, found by fixed-block anchors.

Every document is indexed by its non-overlapping blocks of seven words, and probed with
every rolling window of seven words. Any 13 words hold a whole block wherever they start,
so no repeat escapes. Around the blocks and windows that met, hits are extended to every
13-word window, and windows that an earlier document also has are merged into maximal
repeats and removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from parbook.llm.shared_keys import (
    PACKET_SCHEMA,
    KeyLayout,
    answer_keys,
    buckets_for,
    in_several_documents,
    slices,
    with_answers,
)
from parbook.llm.texts import keyed_texts

WINDOW_WORDS = 13
BLOCK_WORDS = (WINDOW_WORDS + 1) // 2

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive words."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = (total ^ words[i : i + count]) * _SPREAD
        total ^= total >> np.uint64(29)
    return total


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``length`` that starts where ``starts`` is set."""
    edges = np.zeros(size + 1, np.int64)
    where = np.flatnonzero(starts)
    edges[where] += 1
    np.add.at(edges, where + length, -1)
    return np.cumsum(edges)[:-1] > 0


def _anchors(layout: KeyLayout):
    """Every rolling window as a probe; those at block borders are flagged as indexed blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column(1).cast(pa.binary()).to_pylist()
                probes = [rolling_hashes(word_hashes(text.split()), BLOCK_WORDS) for text in texts]
                blocks = np.concatenate([np.arange(len(p)) % BLOCK_WORDS == 0 for p in probes])
                owner = np.repeat(np.arange(len(texts)), list(map(len, probes)))
                yield layout.pack(part.column(0).to_numpy(), owner, np.concatenate(probes), blocks)

    return run


def repeated_windows(texts: DataFrame, windows: KeyLayout) -> DataFrame:
    """Answers with the 13-word windows of each document that a smaller doc_id has too."""
    probes = KeyLayout(windows.buckets, 4)
    met = answer_keys(texts.mapInArrow(_anchors(probes), PACKET_SCHEMA), probes, in_several_documents)

    def extend(part: pa.RecordBatch, codes: list[np.ndarray]) -> pa.RecordBatch:
        """Windows worth comparing: one of the seven short windows in them met a block."""
        found = []
        for text, met_codes in zip(part.column(1).cast(pa.binary()).to_pylist(), codes):
            if not len(met_codes):
                found.append(np.zeros(0, np.uint64))
                continue
            words = word_hashes(text.split())
            hit = np.isin(probes.code(rolling_hashes(words, BLOCK_WORDS)), met_codes)
            around = rolling_hashes(words, WINDOW_WORDS)
            reach = np.cumsum(np.concatenate([[0], hit]))
            found.append(around[reach[BLOCK_WORDS : BLOCK_WORDS + len(around)] > reach[: len(around)]])
        owner = np.repeat(np.arange(len(found)), list(map(len, found)))
        return windows.pack(part.column(0).to_numpy(), owner, np.concatenate(found), np.zeros(len(owner), bool))

    return answer_keys(with_answers(texts, met, probes, extend, PACKET_SCHEMA), windows, None)


def remove_repeats(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every passage of at least 13 words that a document with a smaller doc_id has too.

    Words are divided by ASCII white space and compared as they are. Returns ``doc_id``, the
    columns named in ``carry``, ``n_words, n_removed, kept``: the text as it was if nothing goes,
    else the kept words joined by one space.
    Windows are judged on the input, so the first document that has a passage keeps it whole.
    A null or empty text has no words, a text of fewer than 13 words stays; rows that repeat a
    doc_id count as one document, and rows without one are left out.
    """
    return _removed(documents, carry, "kept", lambda text, words, changed: b" ".join(words) if changed else text)


def removal_digests(documents: DataFrame) -> DataFrame:
    """As ``remove_repeats``, with ``kept_sha256``, over the kept words joined by one space, in place of the text."""
    return _removed(
        documents, (), "kept_sha256", lambda text, words, changed: hashlib.sha256(b" ".join(words)).hexdigest().encode()
    )


def _removed(documents: DataFrame, carry: tuple[str, ...], name: str, finish) -> DataFrame:
    own = [documents[column].alias(f"carried_{i}") for i, column in enumerate(carry)]
    texts = keyed_texts(documents, more=own).where("doc_id IS NOT NULL")
    windows = KeyLayout(buckets_for(texts), 8)

    def remove(part: pa.RecordBatch, codes: list[np.ndarray]) -> pa.RecordBatch:
        totals, removed, kept = [], [], []
        for text, repeated in zip(part.column(1).cast(pa.binary()).to_pylist(), codes):
            words = text.split()
            totals.append(len(words))
            if len(repeated):
                around = windows.code(rolling_hashes(word_hashes(words), WINDOW_WORDS))
                gone = covered(np.isin(around, repeated), WINDOW_WORDS, len(words))
                words = [word for word, out in zip(words, gone.tolist()) if not out]
            removed.append(totals[-1] - len(words))
            kept.append(finish(text, words, removed[-1] > 0))
        columns = [part.column(0), *part.columns[2:], pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary()).cast(pa.string())], names=names)

    carried = {field.name: field.dataType.simpleString() for field in texts.schema.fields[2:]}
    columns = {"doc_id": "bigint", **carried, "n_words": "bigint", "n_removed": "bigint", name: "string"}
    names = list(columns)
    schema = ", ".join(" ".join(column) for column in columns.items())
    result = with_answers(texts, repeated_windows(texts, windows), windows, remove, schema)
    return result.withColumnsRenamed(dict(zip(carried, carry)))
