"""Document fingerprints that are sensitive to edits and to word order.

A text becomes overlapping runs of five words. Runs that occur again are told apart by
their occurrence number. For each of several hash functions the two smallest runs are
selected, put back into their order in the text, and hashed together: one part of the
fingerprint. Two texts agree in a part when they share both runs in the same order, so
the share of equal parts falls with their edit distance, not only with their word sets.

Everything is a DataFrame expression. Every part selects from all runs of the text. Only
the few with a hash below a bound are sorted; where fewer than two are, all of them are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 5
PARTS = 16
# So many runs are expected below the bound under which a part looks for its two smallest.
EXPECTED = 10
# Words are cut after so many characters, for scripts that do not separate words.
WORD = r"\S{1,16}"

_HIGH_BITS = -(1 << 32)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.transform(F.array(value), use)[0]


def _runs(words: Column) -> Column:
    """A hash of every run of five words; a shorter text is one run, an empty one has none."""
    return F.when(
        F.size(words) >= RUN_WORDS,
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - (RUN_WORDS - 1), F.lit(0))),
            lambda word, i: F.xxhash64(word, *[F.get(words, i + n) for n in range(1, RUN_WORDS)]),
        ),
    ).otherwise(F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>")))


def _occurrence(ordered: Column, i: Column) -> Column:
    """How many entries before ``i`` hold the same run, by binary search in the sorted entries."""
    run = F.get(ordered, i)["run"]
    first = F.aggregate(
        F.array(*[F.lit(1 << power) for power in range(30, -1, -1)]),
        i,
        lambda at, jump: F.when((at >= jump) & (F.get(ordered, at - jump)["run"] == run), at - jump).otherwise(at),
    )
    return i - first


def _numbered(runs: Column) -> Column:
    """Every run with its place in the text; one that occurred before is hashed with its occurrence number."""
    entries = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("place")))
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), entries).otherwise(
        _let(
            F.sort_array(entries),
            lambda ordered: F.transform(
                ordered,
                lambda entry, i: F.struct(
                    F.when(
                        (i > 0) & (F.get(ordered, i - 1)["run"] == entry["run"]),
                        F.xxhash64(entry["run"], _occurrence(ordered, i)),
                    )
                    .otherwise(entry["run"])
                    .alias("run"),
                    entry["place"].alias("place"),
                ),
            ),
        )
    )


def _bound(size: Column) -> Column:
    """The number below which about EXPECTED of so many hashes are."""
    share = F.least(F.lit(EXPECTED) / size, F.lit(0.999))
    return ((share - 0.5) * F.lit(2.0**64)).cast("bigint")


def _part(runs: Column, numbered: Column, bound: Column, seed: int) -> Column:
    """The two smallest of all numbered runs under one hash function, hashed in text order."""

    def hashed(entry: Column) -> Column:
        return F.xxhash64(entry["run"], F.lit(seed))

    def first_two(entries: Column) -> Column:
        # The high half of each number is the hash, the low half the place in the text.
        keys = F.transform(
            entries, lambda entry: hashed(entry).bitwiseAND(F.lit(_HIGH_BITS)).bitwiseOR(entry["place"].cast("bigint"))
        )
        return F.slice(F.sort_array(keys), 1, 2)

    keys = _let(
        F.filter(numbered, lambda entry: hashed(entry) < bound),
        lambda low: first_two(F.when(F.size(low) >= 2, low).otherwise(numbered)),
    )
    places = F.sort_array(F.transform(keys, lambda key: key.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")))
    return F.lpad(F.hex(F.xxhash64(F.transform(places, lambda place: F.get(runs, place))).bitwiseAND(0xFFFFFFFF)), 8, "0")


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: 16 parts of 8 hex digits. A null text, or one without words, has ''.

    Equal texts have equal fingerprints; white space does not count.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return _let(
        _let(words, _runs),
        lambda runs: F.when(F.size(runs) == 0, F.lit("")).otherwise(
            _let(
                _bound(F.size(runs)),
                lambda bound: _let(
                    _numbered(runs), lambda numbered: F.concat(*[_part(runs, numbered, bound, s) for s in range(PARTS)])
                ),
            )
        ),
    )


def likeness(left: Column, right: Column) -> Column:
    """Share of equal parts of two fingerprints, 0 to 1; two empty fingerprints are alike."""
    same = sum(
        (F.substring(left, 8 * part + 1, 8) == F.substring(right, 8 * part + 1, 8)).cast("int") for part in range(PARTS)
    )
    return F.when((left == "") | (right == ""), (left == right).cast("double")).otherwise(same / F.lit(float(PARTS)))
