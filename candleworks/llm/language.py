"""Language identification with a string kernel.

Two texts are similar if they share many different character n-grams (a
blended-spectrum presence kernel, normalised).  A Nyström approximation
describes each text by its kernel values with a few landmark texts, and
kernel ridge regression, one language against the rest, is solved in that
space.  The kernel of a text with a landmark is a dot product of presence
vectors, so whole batches are scored by matrix products.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleworks.llm import arrays
from candleworks.llm.scratch import stored

UNKNOWN = "und"
GRAMS = (1, 2, 3)
BUCKETS = 1 << 13
ROWS = 256

_LETTER = regex.compile(r"\p{L}")


def _fold(points: np.ndarray) -> np.ndarray:
    """Code points of lower-cased text with every run of other characters than letters as one blank."""
    letters = ((points | 32) >= 97) & ((points | 32) <= 122) & (points < 128) | (points >= 0xC0)
    folded = np.where(letters, np.where(points < 0x250, points | 32, points), 32)
    keep = np.ones(len(folded), bool)
    keep[1:] = letters[1:] | letters[:-1]
    return folded[keep]


def presence(texts: list[str]) -> np.ndarray:
    """One row per text: which hashed n-grams it contains."""
    out = np.zeros((len(texts), BUCKETS), bool)
    for row, text in enumerate(texts):
        for at in range(0, max(1, len(text)), arrays.BLOCK_BYTES):
            # Blocks overlap so that no n-gram is lost between them.
            block = text[max(0, at - max(GRAMS)) : at + arrays.BLOCK_BYTES]
            points = _fold(np.frombuffer(block.encode("utf-32-le", "replace"), np.uint32)).astype(np.uint32)
            code = points
            for size in range(1, max(GRAMS) + 1):
                if size > 1:
                    code = code[:-1] * np.uint32(0x9E3779B1) + points[size - 1 :]
                if size in GRAMS:
                    out[row, (code * np.uint32(0x85EBCA6B)) >> np.uint32(32 - 13)] = True
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Landmark presence vectors and the ridge coefficients of each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, seen: np.ndarray) -> np.ndarray:
        return normalised(seen) @ self.landmarks.T

    def scores(self, seen: np.ndarray) -> np.ndarray:
        """A share for each language; the shares of a text sum to one."""
        raw = self.kernel(seen) @ self.weights
        shares = np.exp(6 * (raw - raw.max(axis=1, keepdims=True)))
        return shares / shares.sum(axis=1, keepdims=True)


def normalised(seen: np.ndarray) -> np.ndarray:
    out = seen.astype(np.float32)
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


def _presence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = np.packbits(presence(batch.column("text").to_pylist()), axis=1)
        yield pa.record_batch({"lang": batch.column("lang"), "seen": pa.array([r.tobytes() for r in packed], pa.binary())})


def fit(
    docs: DataFrame, per_language: int = 500, landmarks: int = 300, ridge: float = 1e-2, sample_rows: int = 8000
) -> LanguageModel:
    """Learn from about ``per_language`` documents of each known language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows without text or
    language are left out.  Documents are chosen by a hash of their id.  Each
    is reduced to a presence vector of one kilobyte before it reaches the
    driver, so neither long texts nor more documents enlarge what is gathered.
    With many languages each has fewer documents, so that all together have
    about ``sample_rows``, but every language has at least one.
    """
    known = docs.where("lang is not null and text is not null and length(text) > 0").select("doc_id", "text", "lang")
    known = known.withColumn("place", F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)))
    counts = stored(known.groupBy("lang").agg(F.count("*").alias("documents"), F.min("place").alias("least")), "languages")
    found = counts.count()
    if not found:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32), np.zeros((1, 1), np.float32))
    share = min(per_language, sample_rows / found) / F.col("documents")
    chosen = (F.col("place") / float(1 << 30) < share) | (F.col("place") == F.col("least"))
    sample = known.join(counts, "lang").where(chosen).select("text", "lang").mapInArrow(_presence_rows, "lang string, seen binary")
    rows = sorted((r["lang"], bytes(r["seen"])) for r in sample.collect())
    languages = sorted({language for language, _ in rows})
    seen = normalised(np.unpackbits(np.frombuffer(b"".join(b for _, b in rows), np.uint8).reshape(len(rows), -1), axis=1))
    chosen = np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)
    marks = seen[chosen]
    # Nyström features: kernel values with the landmarks, whitened by the landmarks' own kernel.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = (seen @ marks.T) @ whiten
    # Each language weighs the same however many documents it has.
    _, first, sizes = np.unique([own for own, _ in rows], return_index=True, return_counts=True)
    weight = np.repeat(1 / sizes, sizes)[:, None]
    normal = features.T @ (features * weight) + ridge * np.eye(features.shape[1]) / len(languages)
    # Labels are 1 for a text's own language and -1 for all others.
    means = np.add.reduceat(features * weight, first)
    solution = whiten @ np.linalg.solve(normal, (2 * means - means.sum(axis=0)).T)
    return LanguageModel(languages, marks, solution.astype(np.float32))


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        names = np.array(fitted.languages, object)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                texts = [t or "" for t in part.column("text").to_pylist()]
                shares = fitted.scores(presence(texts))
                letters = np.array([_LETTER.search(t) is not None for t in texts])
                best = shares.argmax(axis=1)
                found = {
                    "lang_pred": pa.array(np.where(letters, names[best], UNKNOWN), pa.string()),
                    "score": pa.array(np.where(letters, shares.max(axis=1), 0.0).clip(0, 1), pa.float64()),
                }
                yield pa.record_batch([*part.columns, *found.values()], names=[*part.schema.names, *found])

    return run


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with the language of each whole text: ``lang_pred`` and ``score`` from 0 to 1.

    Only ``text`` is looked at; all columns are passed on, but for earlier
    ones named ``lang_pred`` or ``score``, which are replaced.  A text that is
    null or has no letter is ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(_predict(shared), schema)


def fold(doc_id: Column) -> Column:
    """One of four parts of the corpus, fixed by the document's id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4
