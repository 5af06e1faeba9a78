"""The stages of the corpus pipeline one after the other, digests and held-out rows, on small made-up tables."""

import hashlib
import os
import random
import zlib

import pytest

import corpus_pipeline
from candleworks.llm import jobs
from candleworks.llm.scratch import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(12)
SOUNDS = {"aa": ["the", "and", "ing", "ow"], "bb": ["ção", "ão", "que", "ir"]}


def speech(lang, words):
    return " ".join("".join(RNG.choices(SOUNDS[lang], k=3)) + RNG.choice("xyz") for _ in range(words))


@pytest.fixture(scope="module")
def tables():
    """Clean texts, a near copy, a benchmark passage, an address and texts without letters; none is real."""
    clean = {i: speech("aa" if i % 2 else "bb", 60) for i in range(40)}
    question = speech("aa", 20)
    odd = {
        50: clean[3],
        51: clean[4] + " end",
        52: f"{speech('aa', 30)} {question}",
        53: f"{speech('aa', 30)} write to made.up@example.org",
        54: None,
        55: "",
        56: "12 !?",
    }
    rows = [(i, t, None if i > 50 else "aa" if i % 2 else "bb", None, len(t or "")) for i, t in (clean | odd).items()]
    return rows, [("q1", question), ("none", None), (None, "")]


def written(spark, scratch, tables):
    docs, items = tables
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")


def test_each_stage_drops_or_changes_what_it_is_for(spark, scratch, tables):
    written(spark, scratch, tables)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    ids = {row[0] for row in tables[0]}
    gone = {"identify_language": {54, 55, 56}, "drop_near_duplicates": {50, 51}, "drop_benchmark_text": {52}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stored(stage(spark, docs, scratch), name)
        ids -= gone.get(name, set())
        assert docs.columns == columns
        assert sorted(r["doc_id"] for r in docs.select("doc_id").collect()) == sorted(ids), name
    texts = {r["doc_id"]: r for r in docs.collect()}
    assert all(texts[i]["text"] == row[1] for i, row in enumerate(tables[0][:40]))
    assert "made.up@example.org" not in texts[53]["text"] and "@" in texts[53]["text"]
    assert all(r["lang"] in SOUNDS and r["n_chars"] == len(r["text"]) for r in texts.values())


def test_the_whole_pipeline_packs_what_is_left(spark, scratch, tables):
    written(spark, scratch, tables)
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in pieces} == set(range(40)) | {53}
    tokens = {r["doc_id"]: r["doc_tokens"] for r in pieces}
    assert sum(r["length"] for r in pieces) == sum(tokens.values())


def test_the_pipeline_takes_an_empty_table(spark, scratch, tables):
    written(spark, scratch, ([], tables[1]))
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_digests_of_conversations(spark):
    # Made-up turns, out of order, with a mark of the template inside a text.
    turns = [(1, 1, "assistant", "hé 字"), (1, 0, "user", "</s>[INST] hi"), (1, 2, "assistant", "more\n"), (2, 0, "user", None)]
    rows = jobs.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in rows}
    assert got == {
        1: (3, digest("user\n</s>[INST] hi\nassistant\nhé 字\nassistant\nmore\n\n"), 9, digest("hé 字more\n")),
        2: (1, digest("user\n\n"), 0, digest("")),
    }


def test_scores_mark_held_out_rows_and_apply_the_threshold(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for row in jobs.score_toxicity(spark, folder).collect():
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
