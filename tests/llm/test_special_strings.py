"""Token counts of texts with special strings, at every prefix, against the tokenizer library."""

from __future__ import annotations

import os
import time

import pytest
import tokenizers

from parbook.llm.texts import read_local_file
from parbook.llm.token_prefixes import PrefixCounter

SPECIAL = "<|endoftext|>"


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(read_local_file(None, "byte_bpe_50k.json"))


@pytest.mark.parametrize(
    "text",
    [SPECIAL, SPECIAL * 3, f"end.{SPECIAL}Start", f"a  {SPECIAL}  b", f"x{SPECIAL}'s {SPECIAL}\n\n{SPECIAL}", f"<|endof{SPECIAL}text|>", f"\n {SPECIAL[:-1]}"],
)
def test_every_prefix_equals_the_library(counter, text):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = [len(library.encode(text[:i], add_special_tokens=False)) for i in range(len(text) + 1)]
    assert counter.prefixes(text).tolist() == wanted


def test_long_words_around_a_special_string_take_linear_time(counter):
    text = "abcdefghij" * 20_000 + SPECIAL + "klm" * 20_000
    start = time.perf_counter()
    assert counter.count(text) > 0
    assert time.perf_counter() - start < 20
