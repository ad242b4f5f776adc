"""Ranked search for many items at once against a plain scorer. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from parbook.llm import shared_search
from tests.llm.test_operators import LONG, SHARED, TEXTS, prose

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return _TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def _brute_force(documents, items, k=10):
    """Every item with every document, one term after the other."""
    words = {doc: _terms(text) for doc, text in documents}
    n_docs, length, rows = sum(map(bool, words.values())), sum(map(len, words.values())), []
    for item, text in items:
        scores = []
        for doc, found in words.items():
            score = 0
            for term in set(_terms(text)) & set(found):
                holders = sum(term in other for other in map(set, words.values()))
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
                tf, m = found.count(term), 100 - 90 + 90 * len(found) * n_docs // length
                score += weight * (1000000000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


ITEMS = [(1, SHARED), (2, SHARED.upper() + "!"), (3, None), (4, "..."), (5, "Ha-ha é日本"), (None, "one two"), (7, LONG[:900]), (7, "four, x9"), (8, "nowhere")]


@pytest.mark.parametrize("terms_at_once", [200_000, 90])
def test_every_item_finds_its_best_documents(spark, monkeypatch, terms_at_once):
    monkeypatch.setattr(shared_search, "TERMS_AT_ONCE", terms_at_once)
    random.seed(8)
    texts = [*TEXTS, *(prose(random.randint(1, 60)) for _ in range(40)), "one_two ONE\x7fx9 é日本"]
    documents = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, score int")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    got = sorted(map(tuple, shared_search.search_items(documents, items).collect()), key=str)
    assert got == _brute_force([(i * 3, t) for i, t in enumerate(texts)], ITEMS)
    assert shared_search.search_items(documents.limit(0), items).collect() == []
    assert shared_search.search_items(documents, items.limit(0)).collect() == []


def test_shared_sums_equal_plain_sums_with_fewer_additions():
    random.seed(3)
    common = random.sample(range(300), 30)
    sets = [set(random.sample(common, 22)) | set(random.sample(range(300), 8)) for _ in range(50)] + [set(), {1}, {1}]
    sums = shared_search.SharedSums(sets, 300)
    values = np.zeros((sums.size, 7), np.int64)
    values[:300] = np.random.default_rng(1).integers(0, 10**9, (300, 7))
    want = [values[sorted(s)].sum(axis=0).tolist() for s in sets]
    assert sums.totals(values).tolist() == want
    additions = sum(map(len, sums.levels)) + len(sums.parts)
    assert additions < 0.7 * sum(map(len, sets))
