"""Find which hashed keys of a document also occur in other documents.

Each task packs the distinct keys of its documents by bucket, so that billions of keys
cross the network as a few bytes each. A bucket sees all documents that have a key and
answers each of them with the keys that a rule selects. Documents then look the answers
up among their own keys again; positions are never sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parbook.session import ship_package

PACKET_SCHEMA = "bucket int, docs binary, counts binary, keys binary"
# Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, text_column: int = 1, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded amount of text."""
    sizes = np.diff(np.frombuffer(batch.column(text_column).buffers()[1], np.int32)[batch.column(text_column).offset :][: batch.num_rows + 1])
    part = np.cumsum(sizes, dtype=np.int64) // most
    for start, end in _borders(part):
        yield batch.slice(start, end - start)


def _borders(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else []
    return list(zip(starts, [*starts[1:], len(values)]))


class KeyLayout:
    """Splits 64-bit hashes over buckets; ``width`` bytes of a hash are sent, the lowest bit being a flag.

    Three to six bytes suit a first selection, where a few keys may be taken for others;
    with 8 bytes a key is practically unique.
    """

    def __init__(self, buckets: int, width: int):
        self.buckets, self.width = buckets, width
        self.mask = np.uint64((1 << 8 * width) - 2)

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(33)) % np.uint64(self.buckets)).astype(np.int32)

    def code(self, hashes: np.ndarray) -> np.ndarray:
        """What an answer calls a key."""
        return self.answered(hashes & self.mask, self.bucket(hashes).astype(np.uint64))

    def answered(self, keys: np.ndarray, bucket) -> np.ndarray:
        """The bucket on top of what was sent of a key, which makes it unique again."""
        return keys if self.width == 8 else keys | np.asarray(bucket, np.uint64) << np.uint64(48)

    def pack(self, doc_ids: np.ndarray, owner: np.ndarray, hashes: np.ndarray, flags: np.ndarray) -> pa.RecordBatch:
        """One row per bucket with the distinct keys of each document; a key is flagged if one of its places is."""
        bucket = self.bucket(hashes)
        tail = (hashes & self.mask) | flags.astype(np.uint64)
        order = np.lexsort((tail, owner, bucket))
        bucket, owner, tail = bucket[order], owner[order], tail[order]
        same = (bucket[1:] == bucket[:-1]) & (owner[1:] == owner[:-1]) & (tail[1:] | np.uint64(1) == tail[:-1] | np.uint64(1))
        keep = np.concatenate([~same, [True]]) if len(tail) else np.zeros(0, bool)  # the last of equal keys has the flag
        return packets("bucket", bucket[keep], doc_ids[owner[keep]], tail[keep], self.width)


def packets(name: str, group: np.ndarray, docs: np.ndarray, keys: np.ndarray, width: int) -> pa.RecordBatch:
    """One row per group with the keys of its documents; the arrays are sorted by group and document."""
    rows = []
    for start, end in _borders(group):
        runs = np.array(_borders(docs[start:end]))
        rows.append(
            (
                int(group[start]),
                docs[start:end][runs[:, 0]].astype("<i8").tobytes(),
                (runs[:, 1] - runs[:, 0]).astype("<i4").tobytes(),
                keys[start:end].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
            )
        )
    columns = list(zip(*rows)) or [[], [], [], []]
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], names=[name, "docs", "counts", "keys"]
    )


def unpack(docs: bytes, counts: bytes, keys: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(document of each key, key)."""
    raw = np.frombuffer(keys, np.uint8).reshape(-1, width)
    full = np.zeros((len(raw), 8), np.uint8)
    full[:, :width] = raw
    return np.repeat(np.frombuffer(docs, "<i8"), np.frombuffer(counts, "<i4")), full.view("<u8")[:, 0]


Rule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def in_several_documents(starts: np.ndarray, docs: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Keys of two documents or more of which at least one has the key flagged."""
    several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
    return several & np.logical_or.reduceat(flags, starts)


# Where an answer also gives the number of documents that have a key: so many more bytes hold it.
COUNT_BYTES = 3


def answer_keys(found: DataFrame, layout: KeyLayout, rule: Rule | None, counted: bool = False) -> DataFrame:
    """The selected keys of each document, packed by part of the documents for ``with_answers``.

    ``rule`` gets the first entry of each key, and all entries' documents and flags, and
    selects keys. Without a rule, a document gets the keys that a smaller doc_id has too.
    ``counted`` puts the number of documents that have the key on top of it.
    """
    width = layout.width + COUNT_BYTES * counted

    def answer(table: pa.Table) -> pa.Table:
        parts = [
            unpack(*row, layout.width) for row in zip(*(table.column(n).to_pylist() for n in ("docs", "counts", "keys")))
        ]
        docs, keys = (np.concatenate(column) for column in zip(*parts))
        del parts
        flags, keys = (keys & np.uint64(1)).astype(bool), keys & ~np.uint64(1)
        order = np.argsort(keys, kind="stable")
        docs, keys, flags = docs[order], keys[order], flags[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(starts, append=len(keys))
        if rule is None:
            chosen = docs > np.repeat(np.minimum.reduceat(docs, starts), sizes)
        else:
            chosen = np.repeat(rule(starts, docs, flags), sizes)
        if counted:
            most = (1 << 8 * COUNT_BYTES) - 1
            keys = keys | np.repeat(np.minimum(sizes, most), sizes).astype(np.uint64) << np.uint64(8 * layout.width)
        docs, keys = docs[chosen], keys[chosen]
        part = part_of(docs, layout.buckets)
        order = np.lexsort((docs, part))
        rows = packets("part", part[order], docs[order], keys[order], width)
        bucket = pa.array([table.column("bucket")[0].as_py()] * rows.num_rows, pa.int32())
        return pa.Table.from_batches([rows]).append_column("bucket", bucket)

    return found.groupBy("bucket").applyInArrow(
        answer, "part int, docs binary, counts binary, keys binary, bucket int"
    )


def part_of(doc_id: np.ndarray, parts: int) -> np.ndarray:
    """The same as ``part_column``, on numpy arrays."""
    return (doc_id ^ (doc_id >> 7) ^ (doc_id >> 17)) % parts


def part_column(parts: int) -> Column:
    """Deals documents evenly into parts, also when their ids go up in equal steps."""
    return F.expr(f"cast(pmod(doc_id ^ shiftright(doc_id, 7) ^ shiftright(doc_id, 17), {parts}) as int)")


def with_answers(
    texts: DataFrame,
    answers: DataFrame,
    layout: KeyLayout,
    function: Callable[[pa.RecordBatch, list[np.ndarray]], pa.RecordBatch],
    schema: str,
    counted: bool = False,
) -> DataFrame:
    """Apply ``function`` to slices of documents with each one's answered codes.

    ``texts`` and answers meet by part of the documents, a hash of the id; there are as many
    parts as shuffle partitions. Plans that use the same ``texts`` again share its shuffle.
    """

    def run(documents: pa.Table, packed: pa.Table) -> pa.Table:
        docs, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for bucket, *row in zip(*(packed.column(n).to_pylist() for n in ("bucket", "docs", "counts", "keys"))):
            owner, keys = unpack(*row, layout.width + COUNT_BYTES * counted)
            docs.append(owner)
            codes.append(layout.answered(keys, bucket))
        docs, codes = np.concatenate(docs), np.concatenate(codes)
        order = np.argsort(docs, kind="stable")
        docs, codes = docs[order], codes[order]
        results = []
        for batch in documents.drop_columns("part").combine_chunks().to_batches():
            for part in slices(batch):
                ids = part.column(0).to_numpy()
                borders = zip(np.searchsorted(docs, ids), np.searchsorted(docs, ids, side="right"))
                results.append(function(part, [codes[a:b] for a, b in borders]))
        return pa.Table.from_batches(results) if results else None

    names = schema_of(schema)

    def run_or_empty(documents: pa.Table, packed: pa.Table) -> pa.Table:
        found = run(documents, packed) if documents.num_rows else None
        return pa.table({name: pa.array([], kind) for name, kind in names}) if found is None else found

    dealt = texts.withColumn("part", part_column(layout.buckets))
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(run_or_empty, schema)


def schema_of(schema: str) -> list[tuple[str, pa.DataType]]:
    """Names and Arrow types of a DDL schema."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return [(field.name, field.type) for field in to_arrow_schema(StructType.fromDDL(schema))]


def joined(pieces: list[bytes] | None, dtype) -> np.ndarray:
    """Binary pieces of one array, put together."""
    return np.frombuffer(b"".join(pieces or ()), dtype)


def buckets_for(table: DataFrame) -> int:
    """As many buckets as shuffle partitions, which a cluster sets so that each fits one task."""
    ship_package(table.sparkSession)
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
