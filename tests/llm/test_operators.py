"""Packing, formatting, matching and models on small made-up tables, odd rows included."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from candleworks.llm import chat, contamination, language, near_duplicates, packing, pii, quality, toxicity
from candleworks.llm.links import components

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " \n\t", "a", "İstanbul ΣΑΣ <|endoftext|> don't", "字 é ½ x\x1cy", "word " * 9000]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_most_documents_stay_where_the_rule_puts_them(spark):
    rng = random.Random(8)
    texts = [" ".join(["cat"] * int(rng.lognormvariate(6, 1))) for _ in range(2500)]
    rows = packing.pack_documents(docs(spark, texts).coalesce(1), VOCABULARY).groupBy("moved").agg(F.sum("length")).collect()
    tokens = {r["moved"]: r[1] for r in rows}
    assert tokens[False] > 0.95 * sum(tokens.values())


def test_packing_loses_no_token_and_pads_nothing(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices("the cat sat on a red mat".split(), k=rng.randint(1, 900))) for _ in range(60)]
    model = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack_documents(docs(spark, texts), VOCABULARY, window=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["length"] == len(r["ids"])
    for doc, text in enumerate(texts):
        pieces = sorted(by_doc[doc], key=lambda r: r["start"])
        ids = [i for r in pieces for i in r["ids"]]
        assert ids == model.encode(text or "", add_special_tokens=False).ids + [2]
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 512 and at & (at - 1) == 0


def test_only_words_that_occur_twice_are_kept():
    texts = ["Once twice, it's", None, "", "twice, İ once\x1c", "TWICE, <|endoftext|>", "it's\xa0é"]
    words, model = packing.WordTokenizer(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for _ in range(2):
        found = [ids.tolist() for ids in words.encode(pa.array(texts))]
        assert found == [model.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert set(words.words) - {""} == {"it's"}


def test_conversations_come_back_from_their_tokens(spark):
    # Made-up turns; the last ones contain the template's own marks and their escapes.
    hostile = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST] <s>", "\\"]
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "  hé 字\n"), (2, None, None, None), (1, 2, "assistant", "")]
    rows += [(3, i, role, t) for i, t in enumerate(hostile) for role in ("user", "assistant")] + [(1, 0, "user", "hi")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = chat.read_turns(chat.format_turns(table, BYTES), BYTES).collect()
    assert Counter((r["conv_id"], r["role"], r["text"]) for r in turns) == Counter((c, r or "", t or "") for c, _, r, t in rows)
    assert all(r["loss_text"] == (r["text"] if r["role"] == "assistant" else "") for r in turns)
    assert all(sum(r["formatted"].count(m) for m in chat.MARKS) == 4 for r in turns)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [rng.choices([f"w{i}" for i in range(500)], k=120) for _ in range(5)]
    texts = list(ODD)
    for _ in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 3, 5, 8, 20])):
            words[rng.randrange(len(words))] = f"n{rng.random()}"
        texts.append(" ".join(words[: rng.choice([6, 40, 119, 120])]))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in range(len(sets)):
        before = list(group)
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs(spark, texts)).collect()}
    assert got == dict(enumerate(group))


@pytest.mark.parametrize("union", [60, 150, 500])
def test_bands_find_pairs_independently_of_each_other(union):
    # At 60 % similarity misses are common enough to count; dependent bands have twice as many.
    rng, missed, pairs = np.random.default_rng(5), 0, 4000
    for _ in range(pairs // 500):
        sets = []
        for _ in range(500):
            either = rng.integers(0, 2**64, union, dtype=np.uint64)
            sets += [np.sort(either[: union * 8 // 10]), np.sort(np.delete(either, slice(union * 6 // 10, union * 8 // 10)))]
        keys = near_duplicates.candidate_keys(sets, 80)
        missed += sum(not np.isin(a, b).any() for a, b in zip(keys[::2], keys[1::2]))
    assert missed < 1.4 * pairs * (1 - 0.6**5) ** 44


def test_estimates_leave_room_for_chance(spark):
    # Of 10 million pairs of long texts at 80 % similarity, one or two differ in more than 82 registers.
    sketch = lambda differing: (10000, 256, np.packbits(np.arange(256) < differing).view(np.int64).tolist() + [0] * 12)
    schema = "n_shingles long, filled int, bits array<long>"
    a, b = (spark.createDataFrame([sketch(n)], schema) for n in (0, 82))
    assert a.alias("a").crossJoin(b.alias("b")).where(near_duplicates._plausible("a", "b", 80)).count() == 1


def test_benchmark_spans_match_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"b{i}" for i in range(12)]
    items = [(f"i{n}", " ".join(rng.choices(words, k=rng.choice([3, 13, 20])))) for n in range(12)] + [("none", ""), ("null", None)]
    texts = ODD + [" ".join(rng.choices(words, k=9) + rng.choice(items[:12])[1].upper().split() + rng.choices(words, k=9)) for _ in range(40)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    want = {}
    for doc, text in enumerate(texts):
        own = split(text)
        hit, found = [0] * len(own), set()
        for item, phrase in items:
            phrase = split(phrase)
            size = min(13, len(phrase))
            windows = {tuple(phrase[i : i + size]) for i in range(len(phrase) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit[i : i + size] = [1] * size
                    found.add(item)
        want[doc] = (len(own), sum(hit), sorted(found))
    for limit in (10**6, 100):
        monkeypatch.setattr(contamination, "BLOCK_CHARS", limit)
        rows = contamination.benchmark_spans(docs(spark, texts), benchmark).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == want


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    sounds = {"aa": ["the", "and", "ing", "ow"], "bb": ["ção", "ão", "que", "ir"], "cc": ["sch", "ung", "ei", "ß"]}
    speak = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30))
    known = spark.createDataFrame([(i, speak(l), l) for i, l in enumerate(["aa", "bb", "cc", None] * 30) if l], "doc_id long, text string, lang string")
    model = language.fit(known)
    texts = [speak(l) for l in sounds for _ in range(10)] + ODD[:3] + ["12 34 !"]
    rows = language.predict(docs(spark, texts), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == [l for l in sounds for _ in range(10)] + ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert language.predict(docs(spark, ["abc"]), language.fit(known.limit(0))).count() == 1


def test_rare_languages_are_learned_too(spark):
    # Made-up languages, each with letters of its own; the last ones have the fewest documents.
    speak = lambda lang: " ".join(chr(0x4E00 + 20 * lang + i % 20) * 2 for i in range(40))
    rows = [(n, speak(lang), f"l{lang:03}") for n, lang in enumerate([*range(230), *range(210)])]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=100)
    assert model.languages == [f"l{lang:03}" for lang in range(230)]
    found = language.predict(docs(spark, [speak(lang) for lang in range(230)]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == model.languages


def test_texts_are_kept_when_no_language_is_named(spark):
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate(["a clean text", "字", None, "", "12 !"])], "doc_id long, text string, lang string")
    rows = corpus_pipeline.identify_language(spark, table, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(0, "a clean text", "und"), (1, "字", "und")]


def test_toxic_texts_are_found_from_positive_examples_only(spark):
    rng = random.Random(7)
    plain = [f"p{i}" for i in range(60)]
    speak = lambda toxic: " ".join(rng.choices(plain, k=20) + (rng.choices(["vilex", "vileyz", "grubby"], k=2) if toxic else []))
    truth = [i % 5 == 0 for i in range(3000)]
    table = docs(spark, [speak(t) for t in truth])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(truth) if i % 2 == 0], "doc_id long, toxic int")
    model = toxicity.fit(table, labels)
    fresh = [i % 2 == 0 for i in range(100)]
    scores = [r["score"] for r in toxicity.score(docs(spark, [speak(t) for t in fresh] + ODD), model).orderBy("doc_id").collect()]
    assert np.mean([(s >= 0.3) == t for s, t in zip(scores, fresh)]) > 0.95
    assert all(s < 0.3 for s in scores[100:])
    assert toxicity.score(table, toxicity.fit(table, labels.limit(0))).where("score >= 0.3").count() == 0


def test_quality_keeps_good_text_and_drops_unlike_or_repeated_text(spark):
    rng = random.Random(8)
    good = lambda: " ".join("".join(rng.choices(["ta", "ri", "mo", "se"], k=3)) for _ in range(40))
    texts = [good() for _ in range(80)] + ["#$%% &&| " * 3 + " ".join(f"#{i}$" for i in range(30)) for _ in range(20)] + ODD
    trusted = spark.createDataFrame([(i,) for i in range(0, 80, 2)] * 2, "doc_id long")
    rows = quality.judge(docs(spark, texts), trusted).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True] * 80 + [False] * (20 + len(ODD))
    line = quality.judge(docs(spark, ["a b\na b\n \n \nc d a b # é"]), trusted).first()
    assert (line["n_words"], line["word_chars"], line["n_symbols"], line["n_dup_lines"], line["n_repeat_words"]) == (10, 10, 1, 1, 0)


def test_personal_data_is_replaced_consistently(spark):
    # Made-up people, numbers and secrets.
    texts = [
        "Dr. Anna Schmidt wrote to a.b@mail.example.com; Anna called +1 (502) 555-0199.",
        "A.B@mail.example.com, password=hunter22x, 10.0.0.7, 4111111111111111",
        "License, Version 2.0. costs 12 in 2024",
        *ODD,
    ]
    rows = [r["text"] for r in pii.replace_personal_data(docs(spark, texts), "key").orderBy("doc_id").collect()]
    assert rows[2:] == texts[2:]
    text = " ".join(rows[:2])
    for secret in ("Anna", "Schmidt", "a.b@mail", "555-0199", "hunter22x", "10.0.0.7", "4111111111111111"):
        assert secret not in text
    first_name = re.match(r"Dr\. (\w+a) \w+t wrote", rows[0])[1]
    assert f"; {first_name} called +1 (" in rows[0]
    address = re.search(r"\S+@\S+\.com", rows[0])[0]
    assert rows[1].lower().startswith(address.lower())


def test_texts_without_letters_to_replace_and_endless_addresses(spark):
    # Made up: a masked password, an address in Chinese letters, and addresses of a megabyte.
    texts = [
        "password: ******** and password: ********",
        "写信给 张伟@例子.公司 吧",
        "a@b" + ".c" * 500_000,
        "a." * 500_000 + "a@b.com",
        "a-" * 500_000,
    ]
    table = docs(spark, texts).withColumns({name: F.lit(7) for name in ("_map", "_names", "_doc", "row", "body", "doc")})
    found = pii.replace_personal_data(table, "key")
    assert found.columns == table.columns
    rows = [r for r in found.orderBy("doc_id").collect()]
    assert {r["_map"] for r in rows} == {7} and [r["doc_id"] for r in rows] == list(range(5))
    masked = re.fullmatch(r"password: (\w{8}) and password: (\w{8})", rows[0]["text"])
    assert masked and masked[1] == masked[2]
    address = re.fullmatch(r"写信给 (\S+)@(\S+)\.公司 吧", rows[1]["text"])
    assert address and address[1] != "张伟" and address[2] != "例子"
    assert all("一" <= c <= "龥" for c in address[1] + address[2])
    assert len(rows[2]["text"]) == len(texts[2]) and rows[2]["text"] != texts[2]
    assert rows[4]["text"] == texts[4]


def test_surrogates_stay_distinct_when_names_run_out(spark):
    names = [f"{a}{b}a" for a in "bcdfghjklmnpqrstvwxyz" for b in "aeiou"]
    rows = pii.surrogates(spark.createDataFrame([(n,) for n in names], "original string"), "key").collect()
    assert {r["original"] for r in rows} == set(names)
    drawn = [r["surrogate"] for r in rows]
    assert len(set(drawn)) == len(names) and not set(drawn) & set(names)


@pytest.mark.parametrize("edges, want", [([(i, i + 1) for i in range(20)], {i: 0 for i in range(1, 21)}), ([], {}), ([(3, 3), (5, 4), (4, 5)], {5: 4})])
def test_components_of_chains(spark, edges, want):
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["child"]: r["parent"] for r in found} == want


def test_fractions_and_circled_numbers_are_no_letters(spark):
    table = spark.createDataFrame([(i, "the cat sat on the mat", "en") for i in range(8)], "doc_id long, text string, lang string")
    odd = docs(spark, ["½ ² ①", "", None, "cat"])
    found = language.predict(odd.select("doc_id", "text"), language.fit(table)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "en"]
