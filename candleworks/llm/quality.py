"""Quality rules: simple counts, then a likelihood ratio between good text and all text.

Two multinomial models over hashed character n-grams are counted, one from
trusted documents and one from the whole corpus.  A document's score is the
mean log ratio of its n-grams' probabilities, so its length does not matter,
and one fixed threshold decides on every document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm import arrays

BITS = 20
BUCKETS = 1 << BITS
GRAM = 4
THRESHOLD = -0.5
CORPUS_PART = 0.001

# Trusted documents to learn from; their ids are few enough to send to every task.
TRUSTED_DOCS = 20_000

LEAST_WORDS = 10
REPEATED_WORDS_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL = arrays.byte_class(b"#*$%&|<>")
_LINE_END = 0x0A


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every character n-gram; white space counts as one blank, letter case is ignored."""
    folded = np.where(arrays.NOT_BLANK[data], arrays.LOWER[data], 0x20)
    starts = arrays.window_starts(offsets, GRAM)
    buckets = (arrays.rolling(arrays.byte_hashes(folded), GRAM) >> np.uint64(64 - BITS)).astype(np.int64)
    return np.searchsorted(offsets, starts, "right") - 1, buckets[starts]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        data, offsets = arrays.text_column(batch, "text")
        for first, last in arrays.blocks(offsets):
            near = offsets[first : last + 1]
            totals += np.bincount(_grams(data[near[0] : near[-1]], near - near[0])[1], minlength=BUCKETS)
    seen = np.flatnonzero(totals)
    yield pa.record_batch({"bucket": seen, "n": totals[seen]})


def gram_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of every n-gram bucket in all texts."""
    rows = docs.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(BUCKETS)
    totals[rows["bucket"]] = rows["n"]
    return totals


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log of each bucket's probability in trusted texts over that in all texts; 0 where nothing is known."""
    corpus, trusted = gram_counts(docs), gram_counts(trusted)
    if not trusted.any():
        return np.zeros(BUCKETS)
    # A small part of the corpus is mixed into the trusted model, so that unseen n-grams keep a chance.
    relative = (trusted / trusted.sum()) / np.where(corpus > 0, corpus / corpus.sum(), 1)
    return np.where(corpus > 0, np.log((1 - CORPUS_PART) * relative + CORPUS_PART), 0.0)


def _lines(data: np.ndarray, offsets: np.ndarray, words: arrays.Words) -> np.ndarray:
    """Per text, the lines that have a word and equal an earlier line of it."""
    breaks = np.flatnonzero(data == _LINE_END)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    if not len(starts):
        return np.zeros(len(offsets) - 1, np.int64)
    text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.append(starts[1:], len(data))
    ends = np.where(data[ends - 1] == _LINE_END, ends - 1, ends)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, text = starts[has_word], ends[has_word], text[has_word]
    known: set[tuple[int, bytes]] = set()
    out = np.zeros(len(offsets) - 1, np.int64)
    for own, start, end in zip(text.tolist(), starts.tolist(), ends.tolist()):
        line = (own, data[start:end].tobytes())
        if line in known:
            out[own] += 1
        known.add(line)
    return out


def _repeated_words(words: arrays.Words) -> np.ndarray:
    """Per text, the words inside windows that occur at least twice in it."""
    starts = arrays.window_starts(words.first, REPEAT_WINDOW)
    text = np.searchsorted(words.first, starts, "right") - 1
    keys = arrays.rolling(words.hashes, REPEAT_WINDOW)[starts] + arrays.mix(text.astype(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    twice = starts[counts[inverse] > 1]
    inside = arrays.covered(len(words), twice, twice + REPEAT_WINDOW)
    total = np.concatenate([[0], np.cumsum(inside)])
    return total[words.first[1:]] - total[words.first[:-1]]


def _measure(ratios):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ratios.value
        for batch in batches:
            data, offsets = arrays.text_column(batch, "text")
            for first, last in arrays.blocks(offsets):
                near = offsets[first : last + 1]
                part, near = data[near[0] : near[-1]], near - near[0]
                words = arrays.Words(part, near)
                in_texts = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[near])
                text, bucket = _grams(part, near)
                grams = np.bincount(text, minlength=last - first)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(first, last - first),
                        "n_words": words.counts.astype(np.int64),
                        # Each character of UTF-8 has one byte that does not continue another.
                        "word_chars": in_texts(arrays.NOT_BLANK[part] & ((part & 0xC0) != 0x80)),
                        "n_symbols": in_texts(_SYMBOL[part]),
                        "n_dup_lines": _lines(part, near, words),
                        "n_repeat_words": _repeated_words(words),
                        "log_ratio": np.bincount(text, table[bucket], last - first) / np.maximum(grams, 1),
                    }
                )

    return run


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, trusted_docs: int = TRUSTED_DOCS) -> DataFrame:
    """Counts, score and verdict for every document.

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` has the ``doc_id`` of
    good documents, repeated or not.  Words are runs of other characters than
    ASCII white space.  Returns ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, log_ratio, base_failed, kept``.  A document
    fails the base rules with fewer than 10 words or with over 20 % of its
    words in repeated 5-word windows; it is kept if it passes them and its
    mean log ratio reaches ``threshold``.  A null or empty text has no words
    and fails.  Without trusted documents only the base rules decide.  The
    whole corpus is counted; of the trusted documents at most ``trusted_docs``
    are, chosen by a hash of their ids.
    """
    docs = docs.select("doc_id", "text")
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    sample = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_docs)
    ratios = log_ratios(docs, docs.join(F.broadcast(sample), "doc_id", "left_semi"))
    measured = docs.mapInArrow(
        _measure(docs.sparkSession.sparkContext.broadcast(ratios)),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double",
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > REPEATED_WORDS_PERCENT * F.col("n_words")
    )
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold)
    )
