import random

from candleworks.llm import spelling


def near(a, b):
    """Whether one letter is inserted, deleted or replaced between two words."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(counts):
    rows = {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        rows[word] = (best if best and counts[best] >= 2 * n else None, n, len(others))
    return rows


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abéñ", k=rng.randint(5, 7))) for _ in range(400)} | {"a" * 300, "a" * 301}
    counts = {word: rng.randint(3, 60) for word in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = {r["word"]: r for r in spelling.group_variants(table).collect()}
    expected = grouped(counts)
    assert {word: (r["form"], r["n"], r["n_near"]) for word, r in found.items()} == expected
    for word, row in found.items():
        root = word
        while expected[root][0]:
            root = expected[root][0]
        assert row["root"] == root
        assert row["form_n"] == (counts[row["form"]] if row["form"] else None)


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    # Made up: capitals, accents, digits inside words, nulls and a text of several pieces.
    rows = [(1, "Apples apples, APPLES Éclair éclair éclair"), (2, None), (3, ""), (4, "apples3apples éclair pear pear pear"), (5, "longer " * 400_000)]
    docs = spark.createDataFrame([(i, text, 0) for i, text in rows], "doc_id long, text string, word int")
    assert {r["word"]: r["n"] for r in spelling.count_words(docs).collect()} == {"apples": 5, "éclair": 3, "longer": 400_000}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b c")], "doc_id long, text string")
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0
