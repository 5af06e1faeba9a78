"""Spelling variants: words that differ by one letter, grouped under their most common form.

Comparing all words with each other is out of the question, so likely pairs
are found by partition-and-enumerate signatures.  A word's letters, each with
the number of its repetition, are the set bits of a binary vector.  One
replaced letter changes two bits, one inserted or deleted letter a single bit.
The bits are divided into groups; leaving out every choice of two groups (one,
for words of neighbouring lengths) leaves at least one remainder that both
words share exactly.  Equal remainders are found by an equi-join, and each pair
found is verified letter by letter.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm import arrays
from candleworks.llm.scratch import stored
from candleworks.llm.texts import pieces

SHORTEST = 5
FEWEST = 3
GROUPS = 6

# A task hands its counts on when it holds so many different words.
WORDS_HELD = 500_000

_WORD = regex.compile(rf"[a-zÀ-ÿ]{{{SHORTEST},}}")
_BETWEEN = regex.compile(r"[^a-zÀ-ÿ]")
_LOWER = arrays.LOWER.tobytes()
_U = np.uint64


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(totals.keys(), pa.string()), "n": pa.array(totals.values(), pa.int64())})

    for batch in batches:
        for text in batch.column("text").cast(pa.large_binary()):
            if text.is_valid:
                for piece in pieces(text.as_py().translate(_LOWER).decode("utf-8", "replace"), _BETWEEN):
                    totals.update(_WORD.findall(piece))
            if len(totals) > WORDS_HELD:
                yield counted()
                totals.clear()
    yield counted()


def count_words(docs: DataFrame) -> DataFrame:
    """Words of at least five letters that occur three times or more in all texts: ``word, n``.

    Takes ``text``.  Words are runs of the letters A to Z and of the characters
    U+00C0 to U+00FF; only A to Z are lower-cased.  Null and empty texts have
    no words.
    """
    counts = docs.select("text").mapInArrow(_count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def signatures(words: list[str], left_out: int, groups: int = GROUPS) -> np.ndarray:
    """One row per word: hashes of its letters without each choice of ``left_out`` letter groups."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(words)), [len(word) for word in words])
    letters = letters[np.lexsort((letters, row))]
    fresh = np.ones(len(letters), bool)
    fresh[1:] = (letters[1:] != letters[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(fresh)
    repetition = np.arange(len(letters)) - np.repeat(begin, np.diff(np.append(begin, len(letters))))
    bits = arrays.mix((letters.astype(_U) << _U(32)) + repetition.astype(_U) + _U(1))
    sums = np.zeros((len(words), groups), _U)
    np.add.at(sums, (row, (bits % _U(groups)).astype(np.int64)), bits)
    parts = arrays.mix(sums + (np.arange(groups, dtype=_U) + _U(1)) * _U(0x9E3779B97F4A7C15))
    whole = parts.sum(axis=1)
    keys = [whole - parts[:, list(out)].sum(axis=1) + _U(place) for place, out in enumerate(combinations(range(groups), left_out))]
    return np.stack([arrays.mix(key) for key in keys], axis=1)


def _signed(name: str, left_out: int, longer: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                column = batch.column("word").slice(first, 4096)
                words = column.to_pylist()
                # Words are only compared at the right difference of lengths, so the length is part of the key.
                sizes = np.array([len(word) - longer for word in words], _U)
                keys = signatures(words, left_out) ^ arrays.mix(sizes)[:, None]
                owner = np.repeat(np.arange(len(words)), keys.shape[1])
                yield pa.record_batch({"key": keys.view(np.int64).ravel(), name: column.take(owner)})

    return run


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of different words, ``a`` and ``b``, with one letter inserted, deleted or replaced; each pair once."""

    def signed(name: str, left_out: int, longer: int = 0) -> DataFrame:
        return words.select("word").mapInArrow(_signed(name, left_out, longer), f"key long, {name} string")

    one_apart = F.levenshtein("a", "b", 1) == 1
    replaced = signed("a", 2).join(signed("b", 2), "key").where((F.col("a") < F.col("b")) & one_apart)
    inserted = signed("a", 1).join(signed("b", 1, longer=1), "key").where(one_apart)
    return replaced.union(inserted).select("a", "b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word -> root`` to the last word, twice as far in every step."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(forms.join(further, "root", "left"), "roots")
        forms = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return forms


def group_variants(words: DataFrame) -> DataFrame:
    """The usual spelling of every word.

    Takes ``word`` and its count ``n``, one row per word.  Two words are near
    if they differ by one inserted, deleted or replaced letter.  Returns
    ``word, form, root, n, n_near, form_n``: ``form`` is the most frequent near
    word (of equally frequent ones the first in code-point order) if it is at
    least twice as frequent, else null; ``root`` is where following the forms
    ends, the word itself if it has none; ``n_near`` counts the near words.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = stored(near_pairs(words), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "other")
    counted = both.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    near = counted.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    )
    usual = F.col("best.rank") <= -2 * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.other")).alias("form"),
            F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
