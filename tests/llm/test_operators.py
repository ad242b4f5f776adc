"""Operators on small odd tables, against brute force, exact round trips or planted cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parbook.llm import (
    block_dedup,
    byte_bpe,
    contamination,
    jaccard_join,
    language_crf,
    ordinal_quality,
    order_minhash,
    page_text,
    suffix_arrays,
    suffix_dedup,
    token_prefixes,
)
from parbook.llm.order_minhash import fingerprint, likeness
from parbook.llm.texts import read_local_file

random.seed(5)
WORDS = ["".join(random.choices("abcdefgh", k=random.randint(1, 6))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


SHARED = prose(60)
LONG = prose(6000)
TEXTS = [
    None, "", "   \n\t ", "one", "one two three four", LONG, LONG, LONG.upper(), LONG + " tail",
    prose(80) + " " + SHARED, SHARED + " " + prose(40), "ha " * 400, "ha " * 400, "x" * 5000, "é日本 " * 90,
    "One Two three FOUR", prose(30) + "\n" + SHARED + "\n" + SHARED,
]


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with nulls, repeats, a very long one, and columns whose names the operators use themselves."""
    rows = [(i * 3, text, "en" if i % 2 else None, i, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, codes int, part string")


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_repeated_passages_match_brute_force(documents, empty):
    got, seen = by_id(block_dedup.remove_repeats(documents)), {}
    for doc_id, text in ((i * 3, (text or "").encode().split()) for i, text in enumerate(TEXTS)):
        gone = set()
        for i in range(len(text) - 12):
            if seen.setdefault(tuple(text[i : i + 13]), doc_id) != doc_id:
                gone.update(range(i, i + 13))
        assert (got[doc_id]["n_words"], got[doc_id]["n_removed"]) == (len(text), len(gone))
        if gone:
            assert got[doc_id]["kept"].encode().split() == [w for i, w in enumerate(text) if i not in gone]
    assert block_dedup.remove_repeats(empty).count() == 0


def test_repeated_bytes_match_brute_force(documents, empty):
    got, seen = by_id(suffix_dedup.remove_repeated_bytes(documents)), set()
    for i, text in enumerate(TEXTS):
        data, gone = (text or "").encode(), set()
        for start in range(len(data) - 99):
            run = data[start : start + 100]
            if run in seen:
                gone.update(range(start, start + 100))
            seen.add(run)
        assert bytes(got[i * 3]["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert got[i * 3]["n_removed"] == len(gone)
    assert suffix_dedup.remove_repeated_bytes(empty).count() == 0


def test_shards_of_one_anchor_are_merged():
    base = prose(40).encode()
    contexts = sorted({base[:60] + prose(30).encode()[:20] + base[60:150] + bytes([65 + i]) for i in range(12)})
    args = np.zeros(len(contexts), np.int64), contexts, [np.array([i]) for i in range(len(contexts))], [np.array([7])] * 12
    whole, parts = suffix_dedup.find_repeats(*args), suffix_dedup.find_repeats(*args, limit=400)
    assert sorted(zip(*map(np.ndarray.tolist, whole))) == sorted(zip(*map(np.ndarray.tolist, parts)))


def test_suffix_array_and_common_prefixes():
    text = [b % 3 + 2 for b in random.randbytes(200)]
    symbols = np.array([*text[:120], 0, *text[120:], 1])
    order = suffix_arrays.suffix_array(symbols)
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())
    shared = suffix_arrays.common_prefixes(symbols, order, np.array([0, 121]), np.array([120, 80]))
    for row in range(3, len(order)):
        a, b = symbols[order[row - 1] :], symbols[order[row] :]
        size = min(len(a), len(b))
        assert shared[row] == (np.append(a[:size] != b[:size], True)).argmax()


def test_near_duplicates_match_brute_force(documents, empty):
    got, sets = by_id(jaccard_join.near_duplicates(documents)), {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        sets[i * 3] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:  # labels settle within as many rounds as there are documents
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in got.items()} == {k: (len(s), group[k]) for k, s in sets.items()}
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_count_tree_misses_no_possible_link():
    random_counts = np.random.default_rng(3).poisson(4, (300, jaccard_join.GROUPS))
    sizes = random_counts.sum(axis=1)
    tree = jaccard_join.CountTree(random_counts, sizes)
    for counts, size in zip(random_counts[:40], sizes):
        bound = np.minimum(random_counts, counts).sum(axis=1)
        want = np.flatnonzero(bound >= jaccard_join.least_overlap(sizes + size))
        assert sorted(tree.search(counts, size)) == want.tolist()


@pytest.mark.parametrize("block_words", [1_000_000, 20])
def test_contamination_spans(spark, documents, empty, block_words):
    items = [("a", SHARED), ("b", "One two, THREE"), (None, prose(20)), ("c", None), ("d", "...")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = by_id(contamination.find_contamination(documents, benchmark, block_words))
    assert got[27]["spans"] == [80, 140] and got[27]["items"] == ["a"]
    assert got[48]["spans"] == [30, 150]
    assert got[12]["items"] == ["b"] and got[12]["n_hit"] == 3
    assert got[0]["n_words"] == 0 and got[15]["n_hit"] == 0
    assert contamination.find_contamination(empty, benchmark).count() == 0
    assert by_id(contamination.judge_contamination(documents, benchmark.limit(0)))[27]["contaminated"] is False


def test_prefix_counts_equal_the_library():
    import tokenizers

    spec = read_local_file(None, "byte_bpe_50k.json")
    counter, library = token_prefixes.PrefixCounter(spec), tokenizers.Tokenizer.from_str(spec.decode())
    for text in ["", "a  b\n\n c's we're 're", "!<|endoftext|>x", "日本  é\x1c!", *("".join(random.choices("ab 'rel\n.1é", k=20)) for _ in range(100))]:
        want = [len(library.encode(text[:i], add_special_tokens=False)) for i in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == want
        assert counter.count_and_cut(text, 3) == (want[-1], max(i for i, n in enumerate(want) if n <= 3))


def test_token_counts_of_odd_rows(documents, empty):
    got = by_id(token_prefixes.count_tokens(documents))
    assert (got[0]["n_bytes"], got[0]["n_tokens"], got[0]["over_limit"]) == (0, 0, False)
    assert got[15]["over_limit"] and got[15]["n_tokens"] == got[18]["n_tokens"]
    assert token_prefixes.count_tokens(empty).count() == 0


def test_encoding_round_trip_and_safe_cuts(documents, monkeypatch):
    encoded = byte_bpe.encode_documents(documents)
    decoded = by_id(byte_bpe.decode_documents(encoded))
    assert {k: bytes(r["decoded"]).decode() for k, r in decoded.items()} == {i * 3: t or "" for i, t in enumerate(TEXTS)}
    bpe = byte_bpe.ByteBpe(byte_bpe.parse_ranks(read_local_file(None, "byte_bpe_multi_50k.tiktoken")))
    text = "it's  a\n\n test 12 ... " * 50
    assert [t for piece in byte_bpe.cut_safely(text, 7) for t in bpe.encode(piece)] == bpe.encode(text)


def test_fingerprints_follow_edits(documents):
    prints = by_id(documents.select("doc_id", fingerprint(F.col("text")).alias("p")))
    assert prints[0]["p"] == prints[3]["p"] == prints[6]["p"] == ""
    assert prints[15]["p"] == prints[18]["p"] != prints[21]["p"]
    near = documents.sparkSession.createDataFrame([(prints[15]["p"], prints[24]["p"], prints[27]["p"])], "a string, b string, c string")
    close, far = near.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    assert close > 0.8 > 0.2 > far


def test_fingerprints_select_from_all_runs(spark, monkeypatch):
    line = " ".join(f"w{i}" for i in range(1000))
    texts = spark.createDataFrame([(line + " ha" * 20, line + " ha" * 9000)], "a string, b string")
    prints = texts.select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b")).cache()
    assert prints.select(likeness(F.col("a"), F.col("b"))).first()[0] < 0.3
    monkeypatch.setattr(order_minhash, "EXPECTED", 10**9)  # sorts all runs for every part
    assert texts.select(fingerprint(F.col("a")), fingerprint(F.col("b"))).first() == prints.first()


def test_main_text_of_a_page_with_everything(spark):
    html = """<head><title>t</title><script>if (a<b) "</p>"</script></head><body><header>Site name</header>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on this page</div>
      <article><h1>Fish &amp; chips</h1><p>First   paragraph<br>goes <a href=x>on</a>.<p>Second&nbsp;one.</p>
      <div class="comments"><p>A reader wrote a long comment about this here.</p></div></article>
      <form>Sign up <input></form><footer>&copy; nobody</footer>"""
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "<p")], "page_id bigint, url string, html string")
    got = {r["page_id"]: r for r in page_text.extract_main_text(pages).collect()}
    assert got[1]["text"] == "Fish & chips\nFirst paragraph goes on.\nSecond one."
    assert (got[2]["url"], got[2]["text"], got[2]["n_chars"]) == (None, "", 0)


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content with-sidebar"><article>{}</article><div class="sidebar"><p>{}</p></div></div>',
        '<div class="content with-sidebar">{}</div><div class="sidebar">{}</div>',
        '<div class="page sidebar-left"><main>{}</main></div><aside><article>{}</article></aside>',
        '<article class="post no-comments tag-social">{}</article><div id="comments"><article>{}</article></div>',
        '<div class="comments-open"><article>{}<article class="comment"><p>{}</p></article></article></div>',
    ],
)
def test_main_text_under_names_of_page_furniture(page):
    text, other = prose(60), prose(30)
    assert page_text.main_text(page.format(text, other), page_text.block_classifier()) == text


def test_grades_and_languages_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    predicted = language_crf.predict_languages(texts).where("held_out").join(texts.select("doc_id", "lang"), "doc_id")
    assert predicted.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    # Learn from ids that are not multiples of five, and judge the others.
    graded = ordinal_quality.grade_documents(texts, labels.where("doc_id % 5 <> 0")).join(labels.where("doc_id % 5 = 0"), "doc_id")
    kept = graded.where("quality = 1 AND toxic = 0").select(F.avg(F.col("keep").cast("int"))).first()[0]
    assert kept > 0.95


def test_models_without_anything_to_learn_from(documents, empty):
    labels = documents.selectExpr("doc_id", "CAST(NULL AS int) quality", "1 AS toxic").limit(0)
    assert all(row["keep"] for row in ordinal_quality.grade_documents(documents, labels).collect())
    unknown = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {row["lang_pred"] for row in language_crf.predict_languages(unknown).collect()} == {"und"}
    labelled = by_id(language_crf.predict_languages(documents))
    assert labelled[0]["lang_pred"] == labelled[6]["lang_pred"] == "und"


@pytest.mark.parametrize("part_shingles", [4_000_000, 2_000])
def test_variants_of_one_text_match_brute_force(spark, monkeypatch, part_shingles):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part_shingles)
    base, texts = prose(120).split(), []
    for n in range(90):  # some pairs are just linked, others just not
        words = list(base)
        for place in random.sample(range(120), 1 + n % 5):
            words[place] = f"new{n}"
        texts.append(" ".join(words))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [{tuple(t.split()[k : k + 5]) for k in range(116)} for t in texts]
    group = list(range(len(sets)))
    for _ in range(6):
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if 100 * len(one & other) >= 75 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    assert len(set(group)) > 3
    assert [r["component_id"] for _, r in sorted(by_id(jaccard_join.near_duplicates(documents)).items())] == group


LINKED = '<p><a href="/r">Read the report</a></p>'


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><p>{0}</p><![foo]><![ ]><p>{1}</p></article>", "{0}\n{1}"),
        ("<article><!--[if IE]><p>old</p><![endif]--><p>{0}</p><![endif]--></article>", "{0}"),
        ("<article><p>{0}</p></article><!-- never closed <p>{1}</p>", "{0}"),
        ("<article><p>{0}</p><select><option>a<option>b<p>{1}</p></article>", "{0}\n{1}"),
        ("<article><p>{0}</p></article>" + "<a " * 8000, "{0}"),
        ("<article><p>{0}</p>" + LINKED + "<p>It is short.</p></article>", "{0}\nRead the report\nIt is short."),
        ("<div><p>{0}</p><p>{1}</p><p>The end.</p></div>", "{0}\n{1}\nThe end."),
    ],
)
def test_main_text_of_broken_markup_and_short_paragraphs(page, text):
    texts = prose(40), prose(35)
    assert page_text.main_text(page.format(*texts), page_text.block_classifier()) == text.format(*texts)


@pytest.mark.parametrize("run, tail", [(" ", ""), (" ", "x"), ("\n", "x"), ("\n ", "é"), (" ", "1")])
def test_long_runs_of_white_space_are_encoded(run, tail):
    bpe = byte_bpe.ByteBpe(byte_bpe.parse_ranks(read_local_file(None, "byte_bpe_multi_50k.tiktoken")))
    text = "ab" + run * 12_000 + tail
    assert bpe.encode(text) == bpe.encoding.encode_ordinary(text)
    text = "ab" + run * 2_000_000 + tail
    assert bpe.decode(bpe.encode(text)).decode() == text
