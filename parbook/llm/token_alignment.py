"""Where the tokens of two tokenizers end together, and which token pairs go together most.

Tokens of both tokenizers that end at one byte are linked. How often a pair is linked in the
whole corpus is counted outside memory. Tasks collect (pair, document) records, sort them,
divide them by their second token and write them as compressed runs. The heads of the runs,
each pair with its total, go to merging tasks, which count pairs with a heap over their
runs. Records are in order of the second token, so its highest count is known as soon as
its last pair is. Then every run is streamed once more, and each record adds its pair's
count to its document.

Of two tokens that end together the shorter is an ending of the longer. So there are at most
as many pairs as the bytes of all tokens of both vocabularies, some hundred thousand, however
large the corpus is: the table of counts can be sent to every task.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parbook.llm.shared_keys import slices
from parbook.llm.texts import keyed_texts, read_local_file
from parbook.llm.token_prefixes import _byte_letters
from parbook.session import ship_package, shared_dir

# Links that a task collects before it writes them as runs.
SPILL_LINKS = 2_000_000
# The runs of one spill: records are dealt by the last bits of their second token.
RADIX = 16
# Runs that one task merges.
FAN_IN = 1000
# Words whose alignment a task remembers, and bytes of text aligned at once; both only save time.
REMEMBERED, TOGETHER = 500_000, 1 << 20

# No token of either kind runs from a visible character into a following space.
_CUT = re.compile(r"(?<=\S)(?= )")


class Aligner:
    """Aligns the tokens of a byte-level BPE file (A) with those of a piece model (B)."""

    def __init__(self, tokenizer_json: bytes, piece_model: bytes):
        import sentencepiece
        import tokenizers

        self.first = tokenizers.Tokenizer.from_str(tokenizer_json.decode())
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.space = self.second.piece_to_id("▁")
        letters, vocabulary = _byte_letters(), self.first.get_vocab()
        added = {token["content"] for token in json.loads(tokenizer_json).get("added_tokens", [])}
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.first_bytes[number] = token.encode() if token in added else bytes(letters[c] for c in token)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.first_sizes, self.second_sizes = (np.array(list(map(len, t))) for t in (self.first_bytes, self.second_bytes))
        # A piece that held a space after other characters would cross the cuts.
        self.cut = _CUT.split if not any(re.search(" .", p.replace("▁", " ").lstrip(" ")) for p in pieces) else lambda text: [text]
        self.words: dict[str, tuple | None] = {}
        # How each token is written: inside a group and at its end, where a word of the text may end too.
        kinds = (len(self.first_bytes), ",|"), (len(pieces), ",;\n")
        self.written = [f"{number}{mark}" for size, marks in kinds for number in range(size) for mark in marks]

    def align(self, texts: list[str]) -> list[tuple[int, int, str, bytes]]:
        """For each text its tokens of A and of B, the groups as text, and the linked pairs as packed numbers.

        A text that either tokenizer does not give back byte by byte has no tokens.
        """
        words = [self.cut(" " + text) if text else [] for text in texts]
        needed = {word for found in words for word in found}
        missing = list(needed - self.words.keys())
        if len(self.words) + len(missing) > REMEMBERED:
            self.words = {word: self.words[word] for word in needed & self.words.keys()}
        # White space at the end of a text would run into the next word's space.
        ended = [word for word in missing if not word[-1].isspace()]
        self.words.update(zip(ended, self._align(ended)))
        self.words.update((word, self._align([word])[0]) for word in missing if word[-1].isspace())
        found = []
        for parts in (list(map(self.words.__getitem__, w)) for w in words):
            if not parts or None in parts:
                found.append((0, 0, "", b""))
            else:
                n_first, n_second, groups, pairs = zip(*parts)
                found.append((sum(n_first), sum(n_second), ";".join(groups), b"".join(pairs)))
        return found

    def _align(self, words: list[str]) -> list[tuple[int, int, str, bytes] | None]:
        """The same for words that each begin with a space, read as one text; None where bytes differ."""
        if not words:
            return []
        text = "".join(words)
        first = np.array(self.first.encode(text, add_special_tokens=False).ids)
        second = np.array(self.second.encode(text[1:]) or [self.space])  # it adds the first space itself
        data = text.encode()
        if any(b"".join(map(t.__getitem__, ids.tolist())) != data for t, ids in ((self.first_bytes, first), (self.second_bytes, second))):
            half = len(words) // 2
            return self._align(words[:half]) + self._align(words[half:]) if half else [None]
        ends_a, ends_b = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        at_a = np.searchsorted(ends_a, ends_b)
        at_b = np.flatnonzero(ends_a[at_a] == ends_b)
        at_a = at_a[at_b]
        pairs = (second[at_b] * len(self.first_bytes) + first[at_a]).astype("<i8").tobytes()
        word_ends = np.cumsum([len(word.encode()) for word in words])
        groups, n_first, n_second = (np.searchsorted(e, word_ends, side="right") for e in (ends_b[at_b], ends_a, ends_b))

        # Tokens in the order in which groups are written: those of A, then those of B.
        marks_a, marks_b = np.zeros(len(first), int), np.zeros(len(second), int)
        marks_a[at_a], marks_b[at_b] = 1, 1
        marks_b[n_second - 1] = 2
        tokens = np.zeros(len(first) + len(second), int)
        closed = np.cumsum(marks_a) - marks_a  # groups before each token of A
        tokens[np.arange(len(first)) + np.concatenate([[0], at_b + 1])[closed]] = 2 * first + marks_a
        closed = np.cumsum(marks_b > 0) - (marks_b > 0)
        tokens[np.arange(len(second)) + at_a[closed] + 1] = 2 * len(self.first_bytes) + 3 * second + marks_b
        written = "".join(map(self.written.__getitem__, tokens.tolist())).split("\n")
        starts = np.concatenate([[0], groups[:-1]]) * 8
        return list(
            zip(
                np.diff(n_first, prepend=0).tolist(),
                np.diff(n_second, prepend=0).tolist(),
                written,
                [pairs[a:b] for a, b in zip(starts.tolist(), (groups * 8).tolist())],
            )
        )


def _packed(values: np.ndarray) -> bytes:
    """Numbers in few bytes: steps between them, compressed."""
    return zstandard.compress(np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<i8").ravel())


def make_runs(pairs: np.ndarray, document: np.ndarray, width: int) -> list[dict[str, bytes]]:
    """``RADIX`` runs of the records of one spill, each in order of pair and document.

    ``heads`` has each pair and its links in the spill; ``records`` has the document and the
    links of each record, and the number of records of each pair.
    """
    records = np.sort(pairs << 32 | document)
    starts = np.flatnonzero(np.diff(records, prepend=-1))
    links = np.diff(starts, append=len(records))
    pairs, document = records[starts] >> 32, records[starts] & 0xFFFFFFFF
    radix = (pairs // width) % RADIX
    runs = []
    for r in range(RADIX):
        mine = radix == r
        at = np.flatnonzero(np.diff(pairs[mine], prepend=-1))
        codes, records = pairs[mine][at], np.diff(at, append=mine.sum())
        totals = np.add.reduceat(links[mine], at) if len(at) else at
        runs.append({
            "heads": _packed(np.concatenate([codes, totals])),
            "records": _packed(np.concatenate([records, document[mine], links[mine]])),
        })
    return runs


def merge_runs(heads: list[bytes]) -> Iterator[tuple[int, int]]:
    """Each pair of several runs and its links in all of them, in order of pairs."""
    def entries(data: bytes) -> Iterator[tuple[int, int]]:
        codes, totals = np.split(_unpacked(data), 2)
        return zip(codes.tolist(), totals.tolist())

    last, total = None, 0
    for code, links in heapq.merge(*map(entries, heads)):
        if code != last:
            if last is not None:
                yield last, total
            last, total = code, 0
        total += links
    if last is not None:
        yield last, total


_FIGURES = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups_sha256": "string"}


def _spill(id_type: str, make):
    """Aligns documents and yields one row per spill: its documents' figures and its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = make()
        width = len(aligner.first_bytes)
        rows, packed, held = [], [], 0

        def spilled() -> pa.RecordBatch:
            document = np.repeat(np.arange(len(rows)), [len(p) // 8 for p in packed])
            runs = make_runs(np.frombuffer(b"".join(packed), "<i8"), document, width)
            columns = dict(zip(["doc_id", *_FIGURES], zip(*rows)))
            types = [ids.type, *[pa.int64()] * 4, pa.string()]
            return pa.RecordBatch.from_pydict(
                {
                    **{name: pa.array([list(c)], pa.list_(t)) for (name, c), t in zip(columns.items(), types)},
                    "heads": pa.array([[r["heads"] for r in runs]], pa.list_(pa.binary())),
                    "records": pa.array([[r["records"] for r in runs]], pa.list_(pa.binary())),
                }
            )

        for batch in batches:
            for part in slices(batch, most=TOGETHER):
                ids = part.column(0)
                for doc_id, (n_a, n_b, groups, pairs) in zip(ids.to_pylist(), aligner.align(part.column(1).to_pylist())):
                    links = len(pairs) // 8
                    # Each place where tokens end together closes one group and links one pair.
                    rows.append((doc_id, n_a, n_b, links, links, hashlib.sha256(groups.encode()).hexdigest() if n_a else ""))
                    packed.append(pairs)
                    held += links
                    if held >= SPILL_LINKS:
                        yield spilled()
                        rows, packed, held = [], [], 0
        if rows:
            yield spilled()

    lists = ", ".join(f"{name} array<{kind}>" for name, kind in _FIGURES.items())
    return run, f"doc_id array<{id_type}>, {lists}, heads array<binary>, records array<binary>"


def count_pairs(spills: DataFrame) -> DataFrame:
    """``pair, links`` over all spills, each radix merged by tasks of at most about ``FAN_IN`` runs."""

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        found = list(merge_runs(table.column("head").to_pylist()))
        return pa.table({"pair": pa.array([p for p, _ in found], pa.int64()), "links": pa.array([n for _, n in found], pa.int64())})

    slices = spills.count() // FAN_IN + 1
    heads = spills.select((F.monotonically_increasing_id() % slices).alias("slice"), F.posexplode("heads").alias("radix", "head"))
    return heads.groupBy("radix", "slice").applyInArrow(merged, "pair bigint, links bigint").groupBy("pair").agg(F.sum("links").alias("links"))


def align_tokens(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    first_file: str = "byte_bpe_50k.json",
    second_file: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in the corpus.

    Both tokenizers read the text with a space before it. Returns ``doc_id``; ``n_a`` and
    ``n_b``, the tokens; ``n_groups``, what places where tokens of both end cut them into;
    ``n_links``; ``n_best``, the links whose pair is the most common one of its second
    token, ties included; ``count_sum``, the corpus-wide counts added up over the links; and
    a digest of the groups. A null or empty text, and one that a tokenizer does not give
    back byte by byte, has zeros and an empty digest. Repeated rows count each time.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared_dir(spark)
    files = spark.sparkContext.broadcast([read_local_file(tokenizer_dir, name) for name in (first_file, second_file)])
    texts = keyed_texts(documents)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    spills = texts.mapInArrow(*_spill(id_type, lambda: Aligner(*files.value))).checkpoint()

    counted = count_pairs(spills).toArrow().sort_by("pair")
    pairs, links = counted.column("pair").to_numpy(), counted.column("links").to_numpy()
    width = len(Aligner(*files.value).first_bytes)
    second = pairs // width
    starts = np.flatnonzero(np.concatenate([[True], second[1:] != second[:-1]])[: len(second)])
    highest = np.repeat(np.maximum.reduceat(links, starts), np.diff(starts, append=len(second))) if len(starts) else links
    table = spark.sparkContext.broadcast((pairs, links, links == highest))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in batches:
            for row in range(batch.num_rows):
                figures = {name: batch.column(name)[row].values for name in ["doc_id", *_FIGURES]}
                n_best, count_sum = (np.zeros(len(figures["doc_id"]), np.int64) for _ in range(2))
                for head, records in zip(batch.column("heads")[row].as_py(), batch.column("records")[row].as_py()):
                    codes = np.split(_unpacked(head), 2)[0]
                    numbers = _unpacked(records)
                    document, n = np.split(numbers[len(codes) :], 2)
                    at = np.repeat(np.searchsorted(pairs, codes), numbers[: len(codes)])
                    np.add.at(n_best, document, n * best[at])
                    np.add.at(count_sum, document, n * counts[at])
                yield pa.RecordBatch.from_pydict(figures | {"n_best": n_best, "count_sum": count_sum})

    schema = ", ".join(f"{name} {kind}" for name, kind in _FIGURES.items())
    return spills.mapInArrow(add_up, f"doc_id {id_type}, {schema}, n_best bigint, count_sum bigint").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
