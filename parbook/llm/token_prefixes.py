"""Exact token counts at every prefix of a text.

The encoding of a prefix by byte-pair merging ends in exactly one token, and what
stands before that token is the encoding of a shorter prefix. So one pass over the
bytes stores the count at every prefix: the count before the last token, plus one.
Questions about length, truncation and budgets are then lookups; nothing is
encoded again.

A text is first cut before spaces and line breaks that follow a visible character;
no token crosses such a place, so the table of a text is that of its segments, each
shifted by the tokens before it. Frequent segments are remembered between texts.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import numpy as np
import regex
from pyspark.sql import DataFrame

from parbook.llm.byte_bpe import SPLIT_PATTERN
from parbook.llm.texts import Remembered, keyed_texts, map_texts, read_local_file

# Entries that a task remembers of segments, pieces, stems and token pairs; it only saves time.
REMEMBERED = 400_000
STEM_BYTES = 8

_SEGMENT = re.compile(r"(?<=\S)(?=[ \n])")
_PIECE = regex.compile(SPLIT_PATTERN)
# Unicode's White_Space, which is what \s means in the split pattern.
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]{2,}")
_CONTRACTIONS = {"'re", "'ve", "'ll"}


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts tokens at every prefix by the vocabulary and merges of a byte-level BPE file."""

    def __init__(self, tokenizer_json: bytes):
        letters = _byte_letters()
        spec = json.loads(tokenizer_json)
        as_bytes = lambda token: bytes(letters[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        # Tokens are numbered in the order in which merging prefers them, single bytes first.
        self.tokens = {bytes([b]): b for b in range(256)}
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: list[tuple[int, int] | None] = [None] * 256
        for left, right in ((as_bytes(a), as_bytes(b)) for a, b in merges):
            halves = self.tokens[left], self.tokens[right]
            self.merged[halves] = self.tokens[left + right] = len(self.halves)
            self.halves.append(halves)
        # Every ending of a token: its own number if it is a token too, else -1.
        self.endings = {token[i:]: -1 for token in self.tokens for i in range(len(token))} | self.tokens
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        # Of those that start at one place the longest counts.
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))))
        self.totals = Remembered(lambda segment: self._segment(segment)[-1], REMEMBERED)
        self.pieces = Remembered(self._piece, REMEMBERED // 2)
        self.stems = Remembered(lambda stem: self._extend([0], [-1], stem), REMEMBERED // 4)
        self.pairs = Remembered(lambda pair: self._stay_apart(*pair), REMEMBERED)

    def count(self, text: str) -> int:
        """Tokens of the whole text: the entry of its longest prefix."""
        return self.count_and_cut(text)[0]

    def count_and_cut(self, text: str, budget: int | None = None) -> tuple[int, int]:
        """Tokens of the whole text, and characters of its longest prefix within ``budget`` tokens."""
        if not text:
            return 0, 0
        segments = _SEGMENT.split(text)
        totals = list(map(self.totals.__getitem__, segments))
        total = sum(totals)
        if budget is None or total <= budget:
            return total, len(text)
        ends = list(accumulate(totals))
        whole = bisect_right(ends, budget)
        before = ends[whole - 1] if whole else 0
        within = [i for i, n in enumerate(self._segment(segments[whole]), 1) if before + n <= budget]
        return total, sum(map(len, segments[:whole])) + (within[-1] if within else 0)

    def prefixes(self, text: str) -> np.ndarray:
        """Token counts of text[:0], text[:1], ..., text."""
        tables, before = [np.zeros(1, np.int64)], 0
        for segment in _SEGMENT.split(text) if text else ():
            tables.append(np.asarray(self._segment(segment), np.int64) + before)
            before = int(tables[-1][-1])
        return np.concatenate(tables)

    def _segment(self, segment: str) -> array:
        """Counts at segment[:1], segment[:2], ... of a text cut at safe places."""
        if not any(map(segment.__contains__, self.special)):
            return self._plain(segment)
        # A special string is one token once it is complete, and plain text until then.
        counts, start, before = array("q"), 0, 0
        for special in self.specials.finditer(segment):
            unfinished = self._segment(segment[start : special.end() - 1])
            counts.extend(n + before for n in unfinished)
            before += 1 + (unfinished[special.start() - start - 1] if special.start() > start else 0)
            counts.append(before)
            start = special.end()
        counts.extend(n + before for n in self._plain(segment[start:]))
        return counts

    def _plain(self, segment: str) -> array:
        """The same for a text without special strings."""
        counts, before = array("q"), 0
        for piece in _PIECE.findall(segment):
            table = self.pieces[piece] if len(piece) <= 64 else self._piece(piece)
            counts.extend(n + before for n in table) if before else counts.extend(table)
            before += table[-1]
        # A prefix that ends inside a run of white space has that part of the run as
        # one piece, while the whole segment leaves the run's last space to the next word.
        for run in _SPACES.finditer(segment):
            start = run.start()
            base = counts[start - 1] if start else 0
            counts[start : run.end()] = array("q", [n + base for n in self._piece(run.group())])
        return counts

    def _piece(self, piece: str) -> array:
        """Counts at piece[:1], piece[:2], ... for one match of the split pattern."""
        data = piece.encode()
        if len(data) > STEM_BYTES:
            counts, last = self.stems[data[:STEM_BYTES]]
            counts, _ = self._extend(counts[:], last[:], data)
        else:
            counts, _ = self._extend([0], [-1], data)
        if len(data) > len(piece):
            counts = [0] + [counts[end] for end in accumulate(len(c.encode()) for c in piece)]
        if piece in _CONTRACTIONS:
            counts[2] = 2  # an apostrophe and a letter are two pieces until the contraction is whole
        return array("q", counts[1:])

    def _extend(self, counts: list[int], last: list[int], data: bytes) -> tuple[list[int], list[int]]:
        """Continue the counts, and the last tokens, of prefixes of ``data`` to its end."""
        find, pairs = self.endings.get, self.pairs
        for end in range(len(counts), len(data) + 1):
            start = end - 1
            while True:
                token = find(data[start:end])
                if token >= 0 and (not start or pairs[last[start], token]):
                    break
                start -= 1
            counts.append(counts[start] + 1)
            last.append(token)
        return counts, last

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives exactly these two tokens.

        Undoes merges on both sides of the border, the latest first. The tokens come
        apart if at some point the two that touch would have merged with each other
        before the merge that was just undone.
        """
        undone, undone_right = len(self.halves), True
        while True:
            joined = self.merged.get((left, right))
            # Of equal merges the leftmost goes first, so the border beats one on its right.
            if joined is not None and (joined < undone or joined == undone and undone_right):
                return False
            if left < 256 and right < 256:
                return True
            undone_right = right >= left
            if undone_right:
                undone, right = right, self.halves[right][0]
            else:
                undone, left = left, self.halves[left][1]


@lru_cache(maxsize=1)
def _kept_counter(tokenizer_json: bytes) -> PrefixCounter:
    """The counter of a worker process, kept between its tasks with all that it remembers."""
    return PrefixCounter(tokenizer_json)


def count_tokens(
    documents: DataFrame,
    limit: int = 512,
    tokenizer_dir: str | None = None,
    tokenizer_file: str = "byte_bpe_50k.json",
) -> DataFrame:
    """Exact token counts of every whole text, and where to cut it to stay within ``limit``.

    Returns ``doc_id, n_bytes, n_tokens, over_limit, chars_within_limit``. A null or
    empty text has 0 of each. Strings of special tokens inside a text count as the
    tokenizer library counts them by default: one token. No begin or end tokens.
    """
    spec = documents.sparkSession.sparkContext.broadcast(read_local_file(tokenizer_dir, tokenizer_file))

    def make():
        counter = _kept_counter(spec.value)

        def count(texts: list[bytes]) -> dict[str, object]:
            strings = [text.decode() for text in texts]
            counts, cuts = zip(*(counter.count_and_cut(text, limit) for text in strings))
            return {
                "n_bytes": [len(text) for text in texts],
                "n_tokens": counts,
                "over_limit": [n > limit for n in counts],
                "chars_within_limit": cuts,
            }

        return count

    return map_texts(
        keyed_texts(documents), make, "n_bytes bigint, n_tokens bigint, over_limit boolean, chars_within_limit bigint"
    )


def prefix_counts(
    documents: DataFrame, tokenizer_dir: str | None = None, tokenizer_file: str = "byte_bpe_50k.json"
) -> DataFrame:
    """The stored table itself: ``doc_id, counts array<int>``, where ``counts[i]`` is the exact
    number of tokens of the first ``i`` characters. An empty or null text has the one entry 0.
    """
    import pyarrow as pa

    spec = documents.sparkSession.sparkContext.broadcast(read_local_file(tokenizer_dir, tokenizer_file))

    def make():
        counter = _kept_counter(spec.value)
        return lambda texts: {
            "counts": pa.array([counter.prefixes(t.decode()).astype(np.int32) for t in texts], pa.list_(pa.int32()))
        }

    return map_texts(keyed_texts(documents), make, "counts array<int>")
