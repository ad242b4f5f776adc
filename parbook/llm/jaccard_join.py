"""Documents linked by the Jaccard similarity of their five-word shingles.

Shingles are hashed into groups, and a document is the point of its counts per group. Two
documents cannot share more shingles than the sum of the smaller count in each group. An
R-tree over the points gives the same bound for whole subtrees, so a search visits only
subtrees that may hold a link. Documents that may be linked form families, and only within
a family are shingles compared: pairs are never listed, only links that connect something new.

Trees are built for documents that can be linked at all: of a document's shingles at
least three quarters must occur elsewhere, and linked documents share one of their rarest
shingles. Documents with equal shingles form one class and are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parbook.llm.block_dedup import rolling_hashes, word_hashes
from parbook.llm.components import connected_components
from parbook.llm.shared_keys import (
    COUNT_BYTES,
    PACKET_SCHEMA,
    KeyLayout,
    answer_keys,
    buckets_for,
    slices,
    with_answers,
)
from parbook.llm.texts import keyed_texts

SHINGLE_WORDS = 5
# Links need 100 * shared >= 75 * all shingles of both documents.
SHARED, OF_ALL = 75, 100
# Copies of one text that differ in some words each are just not linked. So many groups keep
# their other shingles apart, and the bound close to what they really share.
GROUPS = 256
FANOUT = 16
# Documents that may have a link, per bucket of their rarest shingles. A document goes to every
# bucket that holds one of its own, so there are no more buckets than memory needs.
SEARCHED_DOCUMENTS = 8000
# Bytes kept of each shingle's hash to verify a pair.
VERIFIED_BYTES = 6


def shingles(text: bytes) -> np.ndarray:
    """Distinct hashed shingles in ascending order; a text of fewer words is one shingle, an empty one has none."""
    words = word_hashes(text.lower().split())
    return np.unique(rolling_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def least_overlap(sizes) -> np.ndarray:
    """Shingles that two linked documents share at least, by the sum of their sizes."""
    return -(-SHARED * np.asarray(sizes) // (SHARED + OF_ALL))


def pack_counts(hashes: np.ndarray) -> bytes:
    """Number of shingles in each group, in the fewest bytes that hold the largest."""
    counts = np.bincount((hashes % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def unpack_counts(packed: list[bytes]) -> np.ndarray:
    """One row of group counts per document."""
    rows = [np.frombuffer(row, f"u{len(row) // GROUPS}") for row in packed]
    return np.stack(rows)


def possible_overlap(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Shingles that two documents share at most, by their group counts."""
    return np.minimum(one, other).sum(axis=1, dtype=np.uint32)


class CountTree:
    """An R-tree over group counts; a node keeps the largest counts and the smallest size below it."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((counts.argmax(axis=1), sizes))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > 1:
            counts, sizes = self.levels[-1]
            starts = np.arange(0, len(sizes), FANOUT)
            self.levels.append((np.maximum.reduceat(counts, starts), np.minimum.reduceat(sizes, starts)))

    def search(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Points that may share enough with a document of these counts."""
        nodes = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            most, sizes = self.levels[depth]
            nodes = nodes[possible_overlap(most[nodes], counts) >= least_overlap(sizes[nodes] + size)]
            if depth:
                children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = children[children < len(self.levels[depth - 1][1])]
        return self.order[nodes]


def _share_packets(layout: KeyLayout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [shingles(text) for text in part.column(1).cast(pa.binary()).to_pylist()]
                owner = np.repeat(np.arange(len(found)), list(map(len, found)))
                hashes = np.concatenate(found)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                yield layout.pack(ids, owner, hashes, np.zeros(len(hashes), bool))

    return run


def _several(starts: np.ndarray, docs: np.ndarray, flags: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)


_PROFILE = "doc_id bigint, n_shingles bigint, content binary, rarest binary, counts binary, shingles binary"


def _profiles(layout: KeyLayout):
    """Size of every document, and what a search needs of those that may have a link."""
    # The number of documents that have a key stands between the key and its bucket.
    counts = np.uint64((1 << 8 * COUNT_BYTES) - 1) << np.uint64(8 * layout.width)
    low = ~counts

    def profile(text: bytes, answers: np.ndarray) -> tuple:
        own = shingles(text)
        if not len(answers):
            return len(own), None, None, None, None
        answers = answers[np.argsort(answers & low)]
        own_codes = layout.code(own)
        at = np.minimum(np.searchsorted(answers & low, own_codes), len(answers) - 1)
        shared = (answers[at] & low) == own_codes
        needed = -(-SHARED * len(own) // OF_ALL)
        spare = int(shared.sum()) - needed + 1
        if spare < 1:
            return len(own), None, None, None, None
        rank = np.lexsort((own[shared], answers[at][shared] & counts))  # rarest first
        return (
            len(own),
            xxhash.xxh3_128_digest(own.tobytes()),
            own[shared][rank[:spare]].tobytes(),
            pack_counts(own),
            own.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :VERIFIED_BYTES].tobytes(),
        )

    def run(part: pa.RecordBatch, codes: list[np.ndarray]) -> pa.RecordBatch:
        sizes, *columns = zip(*map(profile, part.column(1).cast(pa.binary()).to_pylist(), codes))
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(sizes, pa.int64()), *(pa.array(c, pa.binary()) for c in columns)],
            names=["doc_id", "n_shingles", "content", "rarest", "counts", "shingles"],
        )

    return run


def _deal(buckets: int):
    """One row per document and bucket with those of its rarest shingles that belong there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, label, size, rarest, counts in zip(*(column.to_pylist() for column in batch.columns)):
                keys = np.frombuffer(rarest, np.uint64)
                bucket = (keys >> np.uint64(33)) % np.uint64(buckets)
                for b in np.unique(bucket).tolist():
                    rows.append((b, doc, label, size, keys[bucket == b].tobytes(), counts))
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["bucket", "doc", "label", "size", "keys", "counts"]
            )

    return run


_DEALT = "bucket int, doc bigint, label bigint, size bigint, keys binary, counts binary"


def _holders(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Documents of a bucket, and for each shingle of two or more of them their rows."""
    doc, label, size = (table.column(name).to_numpy() for name in ("doc", "label", "size"))
    keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
    row = np.repeat(np.arange(len(doc)), list(map(len, keys)))
    keys = np.concatenate(keys)
    order = np.lexsort((doc[row], keys))
    row, keys = row[order], keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = unpack_counts(table.column("counts").to_pylist())
    return doc, label, size, counts, row, starts


def _first_holder(table: pa.Table) -> pa.Table:
    """For each document the smallest other one that has one of its shingles and may be linked."""
    doc, _, size, counts, row, starts = _holders(table)
    first = row[np.repeat(starts, np.diff(starts, append=len(row)))]
    pairs = np.unique(np.stack([row, first], axis=1)[row != first], axis=0)
    a, b = pairs[:, 0], pairs[:, 1]
    likely = possible_overlap(counts[a], counts[b]) >= least_overlap(size[a] + size[b])
    return pa.table({"a": doc[a[likely]], "b": doc[b[likely]]})


def _tree_search(table: pa.Table) -> pa.Table:
    """Documents that may be linked with one of another label, each with the family of its label.

    A family is a set of labels that possible links connect, named by one of them. There is at
    most one row per document, however many possible links it has.
    """
    doc, label, size, counts, row, starts = _holders(table)
    labels, label = np.unique(label, return_inverse=True)
    family, partner, done = np.arange(len(labels)), np.zeros(len(doc), bool), set()
    for start, end in zip(starts, [*starts[1:], len(row)]):
        members = row[start:end]
        _, which, sizes = np.unique(label[members], return_inverse=True, return_counts=True)
        same_members = members.tobytes()
        if len(sizes) < 2 or same_members in done:
            continue
        done.add(same_members)
        tree = CountTree(counts[members], size[members])
        # Those of the largest connected group are found by all others.
        for member in members[which != sizes.argmax()]:
            families = family[label[members]]
            if partner[members].all() and (families == families[0]).all():
                break  # nothing is left to connect here
            near = members[tree.search(counts[member], size[member])]
            near = near[label[near] != label[member]]
            if len(near):
                partner[near] = partner[member] = True
                met = np.unique(family[label[[member, *near]]])
                if len(met) > 1:
                    family[np.isin(family, met)] = met[0]
    found = label[partner]
    return pa.table({"doc": doc[partner], "label": labels[found], "family": labels[family[found]]})


# Shingles that one task compares with each other, about; larger families are compared in parts.
PART_SHINGLES = 4_000_000


def _unpack_hashes(packed: bytes) -> np.ndarray:
    full = np.zeros((len(packed) // VERIFIED_BYTES, 8), np.uint8)
    full[:, :VERIFIED_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, VERIFIED_BYTES)
    return full.view("<u8")[:, 0]


def _connect(table: pa.Table) -> pa.Table:
    """Links within a part of a family that connect what was not connected yet: fewer than documents."""
    doc = table.column("doc").to_numpy()
    group = np.unique(table.column("label").to_numpy(), return_inverse=True)[1]
    sets = [_unpack_hashes(packed) for packed in table.column("shingles").to_pylist()]
    sizes = np.array(list(map(len, sets)))
    ends = np.cumsum(sizes)
    _, keys, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(keys, kind="stable")]
    first = np.cumsum(holders) - holders
    links = []
    for i in range(len(sets)):
        if (group == group[0]).all():
            break
        mine = keys[ends[i] - sizes[i] : ends[i]]
        # All documents that have one of these shingles, once for each.
        steps = np.repeat(first[mine] - np.cumsum(holders[mine]) + holders[mine], holders[mine])
        shared = np.bincount(owner[steps + np.arange(len(steps))], minlength=len(sets))
        linked = np.flatnonzero((OF_ALL * shared >= SHARED * (sizes + sizes[i] - shared)) & (group != group[i]))
        for other, at in zip(*np.unique(group[linked], return_index=True)):
            links.append((doc[i], doc[linked[at]]))
            group[group == other] = group[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _link_families(found: DataFrame, likely: DataFrame) -> DataFrame:
    """Links between documents that ``_tree_search`` found in all buckets, verified on their shingles."""
    found = found.checkpoint()
    families = connected_components(found.select(F.col("label").alias("a"), F.col("family").alias("b")))
    members = (
        found.select("doc", "label").distinct()
        .join(families.withColumnsRenamed({"node": "label", "component": "family"}), "label")
        .join(likely.select(F.col("doc_id").alias("doc"), "n_shingles", "shingles"), "doc")
    )
    parts = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / F.lit(PART_SHINGLES)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    return (
        members.join(parts, "family")
        .withColumn("part", part)
        # Every part meets every other one, and itself.
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("family", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"), "doc", "label", "shingles")
        .groupBy("family", "one", "other")
        .applyInArrow(_connect, "a bigint, b bigint")
    )


def _verify(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs that are linked by their whole sets of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = _unpack_hashes(left.as_py()), _unpack_hashes(right.as_py())
                shared = len(np.intersect1d(left, right))
                linked.append(OF_ALL * shared >= SHARED * (len(left) + len(right) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    sets = profiles.select("doc_id", "shingles")
    both = (
        pairs.join(sets.withColumnsRenamed({"doc_id": "a", "shingles": "left"}), "a")
        .join(sets.withColumnsRenamed({"doc_id": "b", "shingles": "right"}), "b")
        .select("a", "b", "left", "right")
    )
    return both.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents connected by links of similar shingles.

    Returns ``doc_id, n_shingles, component_id``: the component is the smallest doc_id that
    links reach. Words are lower-cased in A-Z and divided by ASCII white space. A document of
    one to four words has one shingle, its whole sequence; a null or empty text has none and
    is linked with nothing. Rows that repeat a doc_id share a component, and rows without a
    doc_id are left out.
    """
    texts = keyed_texts(documents).where("doc_id IS NOT NULL")
    buckets = buckets_for(texts)
    layout = KeyLayout(buckets, 3)
    shared = answer_keys(texts.mapInArrow(_share_packets(layout), PACKET_SCHEMA), layout, _several, counted=True)
    profiles = with_answers(texts, shared, layout, _profiles(layout), _PROFILE, counted=True).checkpoint()

    likely = profiles.where("content IS NOT NULL")
    classes = likely.groupBy("content").agg(F.min("doc_id").alias("class_id"))
    members = likely.select("doc_id", "content").join(classes, "content").select("doc_id", "class_id").distinct().checkpoint()
    searched = members.where("doc_id = class_id").count() // SEARCHED_DOCUMENTS + 1
    single = likely.join(members.where("doc_id = class_id").select("doc_id"), "doc_id")

    def search(labelled: DataFrame, method, schema: str) -> DataFrame:
        dealt = labelled.select("doc_id", "label", "n_shingles", "rarest", "counts").mapInArrow(_deal(searched), _DEALT)
        return dealt.groupBy("bucket").applyInArrow(method, schema)

    # First each document is tried with one other, which connects most of what belongs together;
    # then everything that is not connected yet is searched.
    first = search(single.withColumn("label", F.col("doc_id")), _first_holder, "a bigint, b bigint").groupBy("a").agg(F.min("b").alias("b"))
    links = _verify(first, likely).checkpoint()
    labels = connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "label"})
    labelled = single.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    links = links.union(_link_families(search(labelled, _tree_search, "doc bigint, label bigint, family bigint"), likely))
    components = connected_components(links).withColumnRenamed("node", "class_id")
    found = (
        members.join(components, "class_id", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("component", "class_id")).alias("component_id"))
    )
    return (
        profiles.select("doc_id", "n_shingles")
        .join(found, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
