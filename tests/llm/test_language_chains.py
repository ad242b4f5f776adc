"""Language probabilities of whole chains, against plain forward-backward over one text at a time."""

from __future__ import annotations

import numpy as np

from parbook.llm.language_crf import SLOTS, LanguageCrf, forward_backward, predict_languages


def test_blocks_give_the_result_of_the_whole_chain():
    random = np.random.default_rng(3)
    weights = random.normal(size=(SLOTS, 3)) * 0.05
    # Labels that hardly ever change carry messages over many blocks.
    model = LanguageCrf(["a", "b", "c"], {}, weights, np.eye(3) * 6)
    words = ["".join(chr(97 + c) for c in random.integers(0, 26, 4)) for _ in range(500)]
    texts = [list(random.choice(words, n)) for n in (1, 64, 65, 700, 0, 128, 3)]
    found = model.probabilities(texts)
    wanted = [
        forward_backward(model.word_scores(text)[:, None, :].astype(float), np.ones((len(text), 1), bool), model.transitions)[0][:, 0]
        for text in texts
        if text
    ]
    np.testing.assert_allclose(found, np.concatenate(wanted), atol=1e-9)


def test_every_language_is_learned_however_many_there_are(spark):
    # Made-up languages, each with a word of its own.
    names = [f"l{i}" for i in range(230)]
    rows = [(n * 1000 + i, f"{chr(97 + n % 26)}{chr(97 + n // 26)}qx " * 40, name) for n, name in enumerate(names) for i in range(4)]
    found = predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len({row.lang_pred for row in found}) > 200
