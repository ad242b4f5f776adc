"""Alignment of two tokenizers against brute force over whole texts. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from parbook.llm import token_alignment
from parbook.llm.texts import read_local_file
from tests.llm.test_operators import TEXTS, by_id

ODD = ["a ", " ", "  two  spaces ", "line\nbreak\r\n\ttab", "<s>special<|endoftext|></s> end", "▁ is a letter here", "nul\0 \x01", "ﬁ ① é é", "日本語 text", "🙂 🙂"]


def _brute_force(texts):
    """Whole texts through both libraries, all token pairs compared by their ends."""
    import sentencepiece
    import tokenizers

    first = tokenizers.Tokenizer.from_str(read_local_file(None, "byte_bpe_50k.json").decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=read_local_file(None, "piece_bpe_32k.model"))
    tables = token_alignment.Aligner(read_local_file(None, "byte_bpe_50k.json"), read_local_file(None, "piece_bpe_32k.model"))
    rows, links = [], []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [tables.first_bytes[i] for i in a], [tables.second_bytes[i] for i in b]
        if any(b"".join(p) != (" " + text).encode() for p in parts):
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        ends = [[sum(map(len, p[: i + 1])) for i in range(len(p))] for p in parts]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [
            "|".join(",".join(str(t) for t, end in zip(ids, e) if low < end <= high) for ids, e in zip((a, b), ends))
            for low, high in zip([0, *common], common)
        ]
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        where = dict(zip(ends[0], a))
        links.append([(where[end], t) for t, end in zip(b, ends[1]) if end in where])
    counts, best = Counter(pair for found in links for pair in found), Counter()
    for (_, t), n in counts.items():
        best[t] = max(best[t], n)
    return [
        (n_a, n_b, n, len(found), sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), digest)
        for (n_a, n_b, n, digest), found in zip(rows, links)
    ]


@pytest.mark.parametrize("spill_links", [2_000_000, 300])
def test_alignment_matches_brute_force(spark, monkeypatch, spill_links):
    monkeypatch.setattr(token_alignment, "SPILL_LINKS", spill_links)
    texts = [None if t is None else t[:3000] for t in TEXTS] + ODD
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, n_a string")
    got = by_id(token_alignment.align_tokens(documents))
    assert [tuple(got[i])[1:] for i in range(len(texts))] == _brute_force([t or "" for t in texts])
    assert (got[0].n_a, got[0].groups_sha256) == (0, "")


def test_alignment_of_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.align_tokens(empty).collect() == []


def test_merged_runs_count_every_pair():
    import numpy as np

    random.seed(2)
    spills = [[(random.randrange(40), random.randrange(5)) for _ in range(n)] for n in (0, 1, 300, 500)]
    heads = [[] for _ in range(token_alignment.RADIX)]
    for records in spills:
        pairs, document = np.array(records, np.int64).reshape(-1, 2).T
        for radix, run in enumerate(token_alignment.make_runs(pairs, document, 1)):
            heads[radix].append(run["heads"])
    merged = [list(token_alignment.merge_runs(h)) for h in heads]
    assert all(m == sorted(m) for m in merged)
    assert dict(sum(merged, [])) == Counter(pair for records in spills for pair, _ in records)
