"""Benchmark passages in training text, found with FM-indexes.

Each batch of documents becomes a shard with its own FM-index: the
Burrows-Wheeler transform of its words, a wavelet tree that answers rank
queries, and sampled suffix positions.  All benchmark windows are searched
backwards at once, located, and merged into spans.  Only stretches of words
that occur in the benchmark can match, so nothing else is indexed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm import arrays
from candleworks.llm.repeats import SPANS, runs_of, span_lists
from candleworks.llm.suffixes import rank_suffixes

WINDOW_WORDS = 13
CONTAMINATED_SHARE = 20
BLOCK_CHARS = 4_000_000
SAMPLING = 8

# Words are runs of letters and digits in any script.
WORD = ~arrays.byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))

# Symbols below the words: the text's end and a break between stretches.
_END, _BREAK, _FIRST_WORD = 0, 1, 2


class WaveletTree:
    """Rank queries over an array of symbols, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        self.ones, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            is_one = (symbols >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(is_one)]))
            self.zeros.append(len(symbols) - int(is_one.sum()))
            symbols = np.concatenate([symbols[~is_one], symbols[is_one]])

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, bit in enumerate(range(self.bits - 1, -1, -1)):
            ones = self.ones[level][places]
            places = np.where(symbols >> bit & 1, self.zeros[level] + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the given place."""
        return self._descend(symbols, places) - self._descend(symbols, np.zeros_like(places))


class FMIndex:
    """Backward search and location of word sequences in one text."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, _END)
        order = rank_suffixes(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last)
        self.before = np.searchsorted(np.sort(text), np.arange(int(text.max()) + 2))
        self.sampled = order % SAMPLING == 0
        self.order = np.where(self.sampled, order, 0)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each pattern (one per row)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        for symbols in patterns.T[::-1]:
            known = symbols < len(self.before) - 1
            symbols = np.where(known, symbols, 0)
            low = self.before[symbols] + self.tree.rank(symbols, low)
            high = np.where(known, self.before[symbols] + self.tree.rank(symbols, high), low)
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the nearest sampled one."""
        steps, rows = np.zeros(len(rows), np.int64), rows.copy()
        waiting = np.flatnonzero(~self.sampled[rows])
        while len(waiting):
            symbols = self.last[rows[waiting]]
            rows[waiting] = self.before[symbols] + self.tree.rank(symbols, rows[waiting])
            steps[waiting] += 1
            waiting = waiting[~self.sampled[rows[waiting]]]
        return self.order[rows] + steps


@dataclass(frozen=True)
class Phrases:
    """Windows of benchmark items as word numbers, by length, and the items of each window."""

    words: np.ndarray
    items: list[str | None]
    windows: dict[int, np.ndarray]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]


def phrases(items: list[tuple[str | None, str | None]], width: int) -> Phrases:
    texts = pa.record_batch({"text": pa.array([text for _, text in items], pa.string())})
    data, offsets = arrays.text_column(texts, "text")
    words = arrays.Words(arrays.LOWER[data], offsets, WORD)
    known, number = np.unique(words.hashes, return_inverse=True)
    number = number + _FIRST_WORD
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    for item, (first, last) in enumerate(zip(words.first[:-1], words.first[1:])):
        size = min(width, last - first)
        if size:
            own = np.lib.stride_tricks.sliding_window_view(number[first:last], size)
            found.setdefault(int(size), []).append((own, item))
    windows, owners = {}, {}
    for size, parts in found.items():
        owner = np.concatenate([np.full(len(own), item) for own, item in parts])
        windows[size], inverse = np.unique(np.concatenate([own for own, _ in parts]), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([inverse.ravel(), owner], axis=1), axis=0)
        owners[size] = (np.searchsorted(pairs[:, 0], np.arange(len(windows[size]) + 1)), pairs[:, 1])
    return Phrases(known, [item for item, _ in items], windows, owners)


def _stretches(number: np.ndarray, first: np.ndarray, least: int) -> np.ndarray:
    """Indexes of words in unbroken stretches of known words within one text."""
    text = np.searchsorted(first, np.arange(len(number)), "right") - 1
    row, start, end = runs_of(number > 0, text, np.arange(len(number)))
    long = end - start >= least
    sizes = (end - start)[long]
    at = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) - np.repeat(at, sizes) + np.repeat(start[long], sizes)


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: Phrases = shared.value
        names = np.array(wanted.items, object)
        least = min(wanted.windows, default=1)
        for batch in batches:
            data, offsets = arrays.text_column(batch, "text")
            counts, symbols, rows, places = [], [], [], []
            for first, last in arrays.blocks(offsets):
                near = offsets[first : last + 1]
                words = arrays.Words(arrays.LOWER[data[near[0] : near[-1]]], near - near[0], WORD)
                counts.append(words.counts)
                if not len(wanted.words):
                    continue
                at = np.minimum(np.searchsorted(wanted.words, words.hashes), len(wanted.words) - 1)
                number = np.where(wanted.words[at] == words.hashes, at + _FIRST_WORD, 0)
                index = _stretches(number, words.first, least)
                row = np.searchsorted(words.first, index, "right") - 1
                breaks = np.flatnonzero((np.diff(index) != 1) | (np.diff(row) != 0)) + 1
                breaks = np.append(breaks, len(index))
                symbols.append(np.insert(number[index], breaks, _BREAK))
                rows.append(np.insert(row + first, breaks, -1))
                places.append(np.insert(index - words.first[row], breaks, -1))
            text = np.concatenate([np.zeros(0, np.int64), *symbols]).astype(np.int64)
            row, place = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (rows, places))
            hit, owned = np.zeros(len(text), bool), [np.zeros(0, np.int64)]
            index = FMIndex(text) if len(text) > 1 else None
            for size, windows in wanted.windows.items() if index else ():
                low, high = index.search(windows)
                found = high - low
                window = np.repeat(np.arange(len(windows)), found)
                suffixes = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
                start = index.locate(suffixes)
                hit |= arrays.covered(len(text), start, start + size)
                # Which items' windows occur in which document.
                begin, owner = wanted.owners[size]
                seen = np.unique(row[start] * len(windows) + window)
                own, window = seen // len(windows), seen % len(windows)
                many = begin[window + 1] - begin[window]
                at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(begin[window], many)
                owned.append(np.repeat(own, many) * len(names) + owner[at])
            pairs = np.unique(np.concatenate(owned))
            in_row = np.bincount(pairs // max(1, len(names)), minlength=batch.num_rows)
            own, start, end = runs_of(hit, row, place)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": np.concatenate([np.zeros(0, np.int64), *counts]).astype(np.int64),
                    "spans": span_lists(np.bincount(own, minlength=batch.num_rows), start, end),
                    "items": pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(in_row)]).astype(np.int32),
                        pa.array(names[pairs % max(1, len(names))] if len(names) else [], pa.string()),
                    ),
                }
            )

    return run


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Where benchmark items occur: ``doc_id, n_words, n_hit, spans, items, contaminated``.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored.  Words are runs of letters and
    digits with A-Z in lower case.  A window is ``width`` consecutive words of
    an item, or all of them if it has fewer; an item without words has none.
    ``spans`` are the ranges of document words inside any window found,
    ``items`` the ids whose windows occur, as sorted strings.  A document is
    contaminated if at least a twentieth of its words is hit.

    Items travel to the executors in blocks of about 4 million characters,
    whatever the size of the benchmark, and each block is searched in all
    documents.  An item without an id is searched too but not listed.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    parts = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        wanted = phrases([(r["item_id"], r["text"]) for r in own.collect()], width)
        shared = docs.sparkSession.sparkContext.broadcast(wanted)
        parts.append(docs.mapInArrow(_search(shared), f"doc_id long, n_words long, spans {SPANS}, items array<string>"))
    found = parts[0]
    if blocks > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.flatten(F.collect_list("items")).alias("items"),
        )
    hit = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["total"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("total"),
        ),
        lambda done: done["total"],
    )
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        "spans",
        F.array_sort(F.array_distinct(F.filter("items", lambda item: item.isNotNull()))).alias("items"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words")))
