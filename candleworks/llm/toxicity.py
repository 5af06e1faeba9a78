"""Toxicity scores from confirmed toxic examples and unlabelled text.

Texts without a confirmed label are a mixture of both classes, so they cannot
serve as clean examples.  Non-negative positive-unlabelled learning corrects
for that with the share of toxic text (the class prior): the risk on clean
text is the risk on unlabelled text less the toxic part of it, and it is kept
from falling below zero, which would mean overfitting.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.llm import arrays
from candleworks.llm.scratch import stored

BUCKETS = 1 << 20
STEMS = (4, 5, 6)

# Words are runs of letters and digits in any script, in lower case.
_WORD = ~arrays.byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def word_presence(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word beginnings of each text, as (text, bucket) pairs in order.

    Beginnings of a few bytes stand for a stem, so a word counts whatever its ending.
    """
    data = arrays.LOWER[data]
    words = arrays.Words(data, offsets, _WORD)
    text = np.repeat(np.arange(len(offsets) - 1), words.counts)
    sizes = words.ends - words.starts
    keys = [text * BUCKETS + (words.hashes >> np.uint64(44)).astype(np.int64)]
    values = arrays.byte_hashes(data)
    for size in STEMS:
        longer = sizes > size
        stems = arrays.rolling(values, size)[words.starts[longer]]
        keys.append(text[longer] * BUCKETS + (stems >> np.uint64(44)).astype(np.int64))
    found = np.unique(np.concatenate(keys))
    return found // BUCKETS, found % BUCKETS


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, text: np.ndarray, bucket: np.ndarray, texts: int) -> np.ndarray:
        total = np.bincount(text, self.weights[bucket], texts) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    rounds: int = 60,
    rate: float = 0.05,
    shrink: float = 1e-4,
    batches: int = 20,
) -> ToxicityModel:
    """Fit a linear classifier with the non-negative risk estimator.

    Examples are arrays of word buckets.  With the logistic loss, the risk is
    ``prior * toxic as toxic + max(0, unlabelled as clean - prior * toxic as
    clean)``; when the second part turns negative, its gradient is reversed.
    """
    rng = np.random.default_rng(7)
    # Keep words whose frequency in the mixture is explained by its toxic part, and number them anew.
    spread = np.bincount(np.concatenate(toxic), minlength=BUCKETS)
    expected = np.bincount(np.concatenate(unlabelled), minlength=BUCKETS) * (len(toxic) / len(unlabelled))
    useful = (spread >= 2) & (spread > 0.5 * expected / prior) & (spread - expected > 3 * np.sqrt(expected + 0.5))
    buckets = np.flatnonzero(useful)
    number = np.cumsum(useful) - 1
    toxic = [number[x[useful[x]]] for x in toxic]
    unlabelled = [number[x[useful[x]]] for x in unlabelled]
    size = len(buckets)
    weights, bias = np.zeros(size), np.log(prior / (1 - prior))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    step = 0
    for _ in range(rounds):
        for own, other in zip(
            np.array_split(rng.permutation(len(toxic)), batches), np.array_split(rng.permutation(len(unlabelled)), batches)
        ):
            if not len(own) or not len(other):
                continue

            def side(examples: list[np.ndarray], index: np.ndarray):
                sizes = np.array([len(examples[i]) for i in index])
                bucket = np.concatenate([examples[i] for i in index])
                row = np.repeat(np.arange(len(index)), sizes)
                score = np.bincount(row, weights[bucket], len(index)) + bias
                chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
                spreads = lambda slope: np.append(np.bincount(bucket, slope[row], size), slope.sum()) / len(index)
                return chance, np.log1p(np.exp(np.clip(score, -30, 30))), spreads

            chance, clean_loss, spreads = side(toxic, own)
            chance_u, clean_loss_u, spreads_u = side(unlabelled, other)
            clean_risk = clean_loss_u.mean() - prior * clean_loss.mean()
            clean_slope = spreads_u(chance_u) - prior * spreads(chance)
            slope = prior * spreads(chance - 1) + clean_slope if clean_risk >= 0 else -clean_slope
            slope[:-1] += shrink * weights
            step += 1
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope**2
            move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            weights = weights - move[:-1]
            bias -= move[-1]
    spoken = np.zeros(BUCKETS)
    spoken[buckets] = weights
    return ToxicityModel(spoken, float(bias))


def _bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.text_column(batch, "text")
        for first, last in arrays.blocks(offsets):
            near = offsets[first : last + 1]
            text, bucket = word_presence(data[near[0] : near[-1]], near - near[0])
            seen = np.split(bucket.astype(np.uint32), np.searchsorted(text, np.arange(1, last - first)))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(first, last - first),
                    "words": pa.array([s.tobytes() for s in seen], pa.binary()),
                }
            )


def _sample(docs: DataFrame, ids: DataFrame, most: int, size: int) -> list[np.ndarray]:
    """Word buckets of at most ``most`` of the given documents, which together take ``size`` bytes at most.

    Documents are taken in the order of a hash of their ids.  The ids are
    chosen before any text is read, and only these few are sent to the texts.
    """
    place = F.xxhash64("doc_id", F.lit("sample"))
    chosen = ids.select("doc_id").distinct().orderBy(place, "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    words = stored(texts.mapInArrow(_bucket_rows, "doc_id long, words binary"), "examples")
    before = Window.orderBy(place, "doc_id", F.length("words"))
    sizes = words.select("doc_id", "words", F.sum(F.length("words")).over(before).alias("so_far"))
    rows = sizes.where(F.col("so_far") <= size).select("doc_id", "words").collect()
    return [np.frombuffer(words, np.uint32).astype(np.int64) for _, words in sorted((r["doc_id"], bytes(r["words"])) for r in rows)]


def fit(
    docs: DataFrame, labels: DataFrame, toxic_docs: int = 4000, other_docs: int = 12000, sample_bytes: int = 24 << 20
) -> ToxicityModel:
    """Learn from confirmed toxic documents and a sample of all documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``.  At most ``toxic_docs`` confirmed examples and ``other_docs``
    documents of any kind are used, each reduced to its different word buckets
    of four bytes, and at most ``sample_bytes`` of either.  The class prior is
    the toxic share of the labelled documents.  Without any toxic example
    every text scores 0.
    """
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = marks.agg(F.count("*").alias("labelled"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    toxic = _sample(docs, marks.where("toxic = 1"), toxic_docs, sample_bytes)
    if not toxic:
        return ToxicityModel(np.zeros(BUCKETS), -30.0)
    prior = min(0.5, max(0.001, sizes["toxic"] / sizes["labelled"]))
    return train(toxic, _sample(docs, docs, other_docs, sample_bytes), prior)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        for batch in batches:
            data, offsets = arrays.text_column(batch, "text")
            for first, last in arrays.blocks(offsets):
                near = offsets[first : last + 1]
                text, bucket = word_presence(data[near[0] : near[-1]], near - near[0])
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(first, last - first),
                        "score": fitted.scores(text, bucket, last - first),
                    }
                )

    return run


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Chance that each whole text is toxic: ``doc_id, score`` from 0 to 1.

    Takes ``doc_id`` and ``text``; nothing else is looked at.  A null or empty
    text has the score of a text without any known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_score(shared), "doc_id long, score double")
