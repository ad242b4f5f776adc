"""Language of words and texts by a linear-chain conditional random field.

Each word scores every language by its affixes, its letter n-grams and whether it is in
the lexicon of frequent words of a language. Learned transition scores tie neighbouring
words together, so in text that switches between languages a short ambiguous word takes
the language of its stretch. Forward-backward gives each word its probabilities; a
text's language is the one with the largest mean.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parbook.llm.texts import Remembered, keyed_texts, map_texts

UNDETERMINED = "und"
# The model is fitted on a sample: about so many texts of each language, and of each text
# one stretch of words from a place that depends on the text.
# With very many languages each has fewer texts, so that all together stay about SAMPLED_TEXTS.
TRAINING_TEXTS = 600
SAMPLED_TEXTS = 120_000
TRAINING_WORDS = 48
LEXICON_WORDS = 300
SLOTS = 1 << 16
# A text is worked through in blocks of so many words at once, which pass messages to each other.
BLOCK_WORDS = 64
# Words of texts that are held at once, unless one text has more.
HELD_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")


def letter_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _slot(feature: str) -> int:
    return crc32(feature.encode()) % SLOTS


@dataclass
class LanguageCrf:
    """Word features to language scores, and scores of one language following another."""

    languages: list[str]
    lexicon: dict[str, list[int]]  # frequent word -> slots of the languages that have it
    weights: np.ndarray  # slots x languages
    transitions: np.ndarray  # from x to

    def __post_init__(self):
        self.scores = Remembered(self._score, 200_000)

    def slots(self, word: str) -> list[int]:
        """Affixes of one to three letters, n-grams of three within word borders, and lexicon entries."""
        bounded = f"^{word}$"
        features = {"<" + word[:n] for n in (1, 2, 3)} | {word[-n:] + ">" for n in (1, 2, 3)}
        features.update(bounded[i : i + 3] for i in range(len(bounded) - 2))
        return [*map(_slot, features), *self.lexicon.get(word, ())]

    def _score(self, word: str) -> bytes:
        return self.weights[self.slots(word)].sum(axis=0).astype(np.float32).tobytes()

    def word_scores(self, words: list[str]) -> np.ndarray:
        joined = b"".join(map(self.scores.__getitem__, words))
        return np.frombuffer(joined, np.float32).reshape(len(words), len(self.languages))

    def probabilities(self, texts: list[list[str]]) -> np.ndarray:
        """Language probabilities of all words of the texts, one text after the other.

        Each text is one chain. All blocks of all chains are computed side by side; a block is
        computed again while the message from its neighbour still changes, so that the result
        is that of the whole chain.
        """
        lengths = np.array([len(words) for words in texts], np.int64)
        starts = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
        blocks = -(-lengths // BLOCK_WORDS)
        ends = np.cumsum(blocks)
        block = np.repeat(ends - blocks, lengths) + place // BLOCK_WORDS
        step = place % BLOCK_WORDS
        scores = np.zeros((BLOCK_WORDS, int(blocks.sum()), len(self.languages)))
        scores[step, block] = self.word_scores([word for words in texts for word in words])
        used = np.zeros(scores.shape[:2], bool)
        used[step, block] = True
        own, follow = _own(scores), np.exp(self.transitions)
        last, first = np.zeros(len(used[0]), bool), np.zeros(len(used[0]), bool)
        last[ends[blocks > 0] - 1] = first[(ends - blocks)[blocks > 0]] = True

        def settle(run, closed: np.ndarray, way: int) -> np.ndarray:
            """Messages of all blocks; those marked ``closed`` have no neighbour in the direction ``way``."""
            given = np.ones(own.shape[1:])
            found, todo = np.empty_like(own), np.arange(own.shape[1])
            while len(todo):
                found[:, todo], passed = run(own[:, todo], used[:, todo], given[todo])
                open_ = ~closed[todo]
                todo, passed = todo[open_] + way, passed[open_]
                changed = np.abs(given[todo] - passed).max(axis=1, initial=0) > SETTLED
                todo = todo[changed]
                given[todo] = passed[changed]
            return found

        ahead = settle(lambda o, u, g: _forward(o, follow, g), last, 1)
        behind = settle(lambda o, u, g: _backward(o, follow, u, g), first, -1)
        both = (ahead * behind)[step, block]
        return both / both.sum(axis=1, keepdims=True)


# Messages are probabilities; a change below this no longer counts.
SETTLED = 1e-12


def _own(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=2, keepdims=True))


def _shares(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)


def _forward(own: np.ndarray, follow: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Messages from the words before, own word included, and what the next block is given."""
    ahead = np.empty_like(own)
    for t in range(len(own)):
        ahead[t] = _shares(given * own[t])
        given = ahead[t] @ follow
    return ahead, _shares(given)


def _backward(own: np.ndarray, follow: np.ndarray, used: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Messages from the words after, and what the block before is given."""
    behind = np.empty_like(own)
    for t in range(len(own) - 1, -1, -1):
        behind[t] = given
        given = np.where(used[t][:, None], _shares((given * own[t]) @ follow.T), 1.0)
    return behind, given


def forward_backward(
    scores: np.ndarray, used: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of labels (steps x chains x labels), and expected counts of label pairs."""
    own, follow = _own(scores), np.exp(transitions)
    nothing = np.ones(own.shape[1:])
    ahead, behind = _forward(own, follow, nothing)[0], _backward(own, follow, used, nothing)[0]
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    pairs = np.zeros_like(follow)
    for t in range(1, len(own)):
        joint = ahead[t - 1][:, :, None] * follow * (own[t] * behind[t])[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True))[used[t]].sum(axis=0)
    return both, pairs


def fit(samples: list[tuple[str, list[str]]], passes: int = 4, rate: float = 0.2, seed: int = 1) -> LanguageCrf:
    """Learn from stretches of words with the language of their text.

    Training chains splice stretches of two texts, so that the transitions see changes of
    language as well as its staying the same.
    """
    languages = sorted({language for language, _ in samples})
    frequent = defaultdict(Counter)
    for language, words in samples:
        frequent[language].update(words)
    lexicon: dict[str, list[int]] = defaultdict(list)
    for language in languages:
        for word, _ in frequent[language].most_common(LEXICON_WORDS):
            lexicon[word].append(_slot(f"\0{language}"))
    shape = (SLOTS, len(languages))
    model = LanguageCrf(languages, dict(lexicon), np.zeros(shape), np.zeros((len(languages),) * 2))
    squares, pair_squares = np.full(shape, 1e-1), np.full(model.transitions.shape, 1e-1)
    label = {language: i for i, language in enumerate(languages)}
    slots = Remembered(model.slots, 200_000)
    random = np.random.default_rng(seed)
    for _ in range(passes):
        order = random.permutation(len(samples))
        for start in range(0, len(order), 64):
            batch = order[start : start + 64]
            chains = []
            for i, j in zip(batch, np.roll(batch, 1)):
                cut = int(random.integers(1, TRAINING_WORDS))
                chains.append(
                    [(w, label[samples[k][0]]) for k, part in ((i, samples[i][1][:cut]), (j, samples[j][1][cut:])) for w in part]
                )
            places = [(t, c, *pair) for c, chain in enumerate(chains) for t, pair in enumerate(chain)]
            if not places:
                continue
            step, chain = (np.array(x) for x in list(zip(*places))[:2])
            truth = np.array([p[3] for p in places])
            found = [slots[p[2]] for p in places]
            row, slot = np.repeat(np.arange(len(found)), list(map(len, found))), np.concatenate(found)
            size = (step.max() + 1, len(chains))
            scores, used = np.zeros((*size, len(languages))), np.zeros(size, bool)
            np.add.at(scores, (step[row], chain[row]), model.weights[slot])
            used[step, chain] = True
            both, pairs = forward_backward(scores, used, model.transitions)
            pull = -both[step, chain]
            pull[np.arange(len(truth)), truth] += 1
            touched, where = np.unique(slot, return_inverse=True)
            change = np.stack([np.bincount(where, pull[row, k], len(touched)) for k in range(len(languages))], 1)
            change = change / len(batch) - 1e-4 * model.weights[touched]
            squares[touched] += change**2
            model.weights[touched] += rate * change / np.sqrt(squares[touched])
            same_chain = chain[1:] == chain[:-1]
            np.add.at(pairs := -pairs, (truth[:-1][same_chain], truth[1:][same_chain]), 1)
            pairs = pairs / len(batch) - 1e-3 * model.transitions
            pair_squares += pairs**2
            model.transitions += rate * pairs / np.sqrt(pair_squares)
    return model


def held_out(doc_id: Column) -> Column:
    """Documents that the model never learns from: one in five by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageCrf | None:
    """Fit the model on a bounded sample of texts with a known language; None if there is none."""
    known = documents.select(
        documents["doc_id"].alias("doc_id"), documents["text"].alias("text"), documents["lang"].alias("lang")
    ).where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.groupBy("lang").count()
    languages = counts.count()
    if not languages:
        return None
    texts = min(texts_per_language, max(1, SAMPLED_TEXTS // languages))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    # One row per language, of which the model itself holds far more.
    shares = F.broadcast(counts.select("lang", (F.lit(texts) / F.col("count")).alias("share")))
    sample = known.join(shares, "lang").where(draw < F.col("share")).select(F.struct("lang", "doc_id").alias("doc_id"), "text")

    def make():
        def stretch(texts: list[bytes]) -> dict[str, object]:
            found = []
            for text in texts:
                words = letter_words(text.decode())
                start = crc32(text) % max(1, len(words) - TRAINING_WORDS + 1)
                found.append(" ".join(words[start : start + TRAINING_WORDS]))
            return {"words": found}

        return stretch

    rows = map_texts(sample, make, "words string").where("words <> ''").collect()
    rows.sort(key=lambda row: (row.doc_id.doc_id, row.doc_id.lang, row.words))
    return fit([(row.doc_id.lang, row.words.split(" ")) for row in rows]) if rows else None


def _shared_model(documents: DataFrame):
    model = train(documents)
    parts = model and (model.languages, model.lexicon, model.weights.astype(np.float32), model.transitions)
    return documents.sparkSession.sparkContext.broadcast(parts)


def predict_languages(documents: DataFrame) -> DataFrame:
    """The main language of every whole text.

    Returns ``doc_id, held_out, lang_pred, score``. The score is the mean probability of that
    language over all words. A text that is null or has no letter is ``und`` with score 0, as
    is every text when no row has a known language. Only the text enters a prediction.
    """
    shared = _shared_model(documents)

    def make():
        model = LanguageCrf(*shared.value) if shared.value else None

        def predict(texts: list[bytes]) -> dict[str, object]:
            words = [letter_words(text.decode()) if model else [] for text in texts]
            languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            filled = np.array([i for i, found in enumerate(words) if found], np.int64)
            sizes = np.array([len(words[i]) for i in filled], np.int64)
            borders = np.flatnonzero(np.diff(np.cumsum(sizes) // HELD_WORDS)) + 1
            for group, lengths in zip(np.split(filled, borders), np.split(sizes, borders)):
                if len(group):
                    chances = model.probabilities([words[i] for i in group])
                    means = np.add.reduceat(chances, np.cumsum(lengths) - lengths) / lengths[:, None]
                    scores[group] = np.clip(means.max(axis=1), 0, 1)
                    for i, best in zip(group, means.argmax(axis=1)):
                        languages[i] = model.languages[best]
            return {"lang_pred": languages, "score": scores}

        return predict

    found = map_texts(keyed_texts(documents), make, "lang_pred string, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def label_words(documents: DataFrame) -> DataFrame:
    """The language of each word, for texts that switch: ``doc_id, words, langs`` (two arrays of one length)."""
    shared = _shared_model(documents)

    def make():
        model = LanguageCrf(*shared.value) if shared.value else None

        def label(texts: list[bytes]) -> dict[str, object]:
            words = [letter_words(text.decode()) for text in texts]
            if model is None or not any(words):
                return {"words": words, "langs": [[UNDETERMINED] * len(found) for found in words]}
            best = iter(model.probabilities(words).argmax(axis=1))
            return {"words": words, "langs": [[model.languages[next(best)] for _ in found] for found in words]}

        return label

    return map_texts(keyed_texts(documents), make, "words array<string>, langs array<string>")
