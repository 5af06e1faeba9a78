"""Removal of repeated passages and strings against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from candleworks.llm import substrings, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, shared passages, one much repeated passage, periodic and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["é", "ß", "字", "x,y"]
    some = lambda n: " ".join(rng.choices(words, k=n))
    common, rare = some(14), some(25)
    out = {i: f"{some(rng.randint(0, 15))} {common} {some(rng.randint(0, 15))}" for i in range(60)}
    out |= {100: rare, 101: f"{some(5)}\n{rare}", 102: rare, 103: None, 104: "", 105: " \t\n", 106: "a " * 80, 107: "a" * 90}
    out |= {108: some(30), 109: "字" * 40, 110: rare.upper()}
    return out


def frame(spark, texts):
    # The extra columns carry names that the operators use inside.
    rows = [(doc, text, "x", 1) for doc, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, anchor int")


def marked(length, hits, width):
    inside = [False] * length
    for start in hits:
        inside[start : start + width] = [True] * width
    return inside


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_passages_of_earlier_documents_are_removed(spark, texts, crowd):
    width, first, want = 8, {}, {}
    split = {doc: WORD.findall(text or "") for doc, text in texts.items()}
    for doc in sorted(split):
        for i in range(len(split[doc]) - width + 1):
            first.setdefault(tuple(split[doc][i : i + width]), doc)
    for doc, words in split.items():
        hits = [i for i in range(len(words) - width + 1) if first[tuple(words[i : i + width])] < doc]
        kept = [w for w, gone in zip(words, marked(len(words), hits, width)) if not gone]
        want[doc] = (len(words), len(words) - len(kept), " ".join(kept))
    got = substrings.remove_repeated_passages(frame(spark, texts), width, crowd).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_strings_that_occur_elsewhere_are_removed(spark, texts, crowd):
    width, want = 30, {}
    raw = {doc: (text or "").encode() for doc, text in texts.items()}
    seen = Counter(b[i : i + width] for b in raw.values() for i in range(len(b) - width + 1))
    for doc, data in raw.items():
        inside = marked(len(data), [i for i in range(len(data) - width + 1) if seen[data[i : i + width]] > 1], width)
        runs = sum(now and not before for before, now in zip([False, *inside], inside))
        want[doc] = (len(data), sum(inside), runs, bytes(b for b, gone in zip(data, inside) if not gone))
    got = suffixes.remove_repeated_strings(frame(spark, texts), width, crowd).collect()
    assert {r["doc_id"]: (*tuple(r)[1:4], bytes(r["kept_bytes"])) for r in got} == want


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, {})
    assert substrings.remove_repeated_passages(empty).count() == 0
    assert suffixes.remove_repeated_strings(empty).count() == 0


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = rng.integers(97, 97 + rng.integers(1, 5), rng.integers(1, 50)).astype(np.uint8)
        data = text.tobytes()
        order = suffixes.suffix_array(text)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        shared = suffixes.common_prefixes(text, order, len(text) - np.arange(len(text)))
        for before, own in zip(order, order[1:]):
            pairs = zip(data[before:], data[own:])
            assert shared[own] == next((n for n, (a, b) in enumerate(pairs) if a != b), min(len(data) - before, len(data) - own))
