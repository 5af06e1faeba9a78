"""Removal of long passages that an earlier document already holds.

A suffix automaton recognises every substring of the passages it was built
from.  Documents stream through it in the order of their ids: each step gives
the matching statistic, the length of the longest known substring that ends
at the current word.  Where it reaches the threshold, the last words repeat an
earlier document and are removed; afterwards the document's own new passages
join the automaton.

Building one automaton over a whole corpus would need all of it in one place.
Passages are therefore divided by anchors (see :mod:`repeats`) into shards
that can share a long passage, and each shard has its own automaton.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candleworks.llm import arrays, repeats

PASSAGE_WORDS = 50


class SuffixAutomaton:
    """Automaton of all substrings of the sequences added to it."""

    def __init__(self):
        self.length = [0]
        self.link = [-1]
        self.step: list[dict] = [{}]

    def _state(self, length: int, link: int, step: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.length) - 1

    def _split(self, origin: int, symbol: int, target: int) -> int:
        """Separate the strings of ``target`` that are one longer than ``origin``'s."""
        if self.length[target] == self.length[origin] + 1:
            return target
        copy = self._state(self.length[origin] + 1, self.link[target], dict(self.step[target]))
        self.link[target] = copy
        while origin >= 0 and self.step[origin].get(symbol) == target:
            self.step[origin][symbol] = copy
            origin = self.link[origin]
        return copy

    def add(self, sequence: list[int]) -> None:
        at = 0
        for symbol in sequence:
            known = self.step[at].get(symbol)
            if known is not None:
                at = self._split(at, symbol, known)
                continue
            new = self._state(self.length[at] + 1, 0, {})
            while at >= 0 and symbol not in self.step[at]:
                self.step[at][symbol] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._split(at, symbol, self.step[at][symbol])
            at = new

    def matching_statistics(self, sequence: list[int]) -> list[int]:
        """For each position, the length of the longest known substring that ends there."""
        at = matched = 0
        out = []
        for symbol in sequence:
            while at and symbol not in self.step[at]:
                at = self.link[at]
                matched = self.length[at]
            if symbol in self.step[at]:
                at = self.step[at][symbol]
                matched += 1
            out.append(matched)
        return out


def _stream(width: int):
    """Windows of each piece that occur in a piece of an earlier document."""

    def judge(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        anchors = table.column("anchor").to_numpy()
        ids = table.column("doc_id").to_numpy()
        rows, places = [], []
        known, waiting = SuffixAutomaton(), []
        for row, piece in enumerate(table.column("piece")):
            if row and anchors[row] != anchors[row - 1]:
                known, waiting = SuffixAutomaton(), []
            elif row and ids[row] != ids[row - 1]:
                for sequence in waiting:
                    known.add(sequence)
                waiting = []
            sequence = np.frombuffer(piece.as_py(), np.uint64).tolist()
            found = np.flatnonzero(np.array(known.matching_statistics(sequence)) >= width) - width + 1
            rows.append(np.full(len(found), row))
            places.append(found)
            if len(found) < len(sequence) - width + 1:
                waiting.append(sequence)
        row, place = np.concatenate(rows).astype(np.int64), np.concatenate(places).astype(np.int64)
        return repeats.runs_of(np.ones(len(row), bool), row, place)

    return judge


def repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS, crowd: int = 20_000) -> DataFrame:
    """Word ranges that repeat an earlier document: (doc_id, spans)."""
    units = repeats.Units("words", words, max(1, words // 3))
    return repeats.repeated_spans(docs, units, _stream(words), earlier=True, shard_bytes=1 << 22, crowd=crowd)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.text_column(batch, "text")
        words = arrays.Words(data, offsets)
        spans = batch.column("spans")
        kept_texts, removed = [], []
        for row in range(batch.num_rows):
            first, last = words.first[row], words.first[row + 1]
            kept = np.ones(last - first, bool)
            if spans[row].is_valid:
                inner = spans[row].values
                kept = ~arrays.covered(last - first, inner.field("start").to_numpy(), inner.field("end").to_numpy())
            raw = data[offsets[row] : offsets[row + 1]].tobytes()
            starts = (words.starts[first:last][kept] - offsets[row]).tolist()
            ends = (words.ends[first:last][kept] - offsets[row]).tolist()
            kept_texts.append(b" ".join([raw[a:b] for a, b in zip(starts, ends)]).decode())
            removed.append(last - first - len(starts))
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_words": words.counts.astype(np.int64),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(kept_texts, pa.string()),
            }
        )


def remove_repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS, crowd: int = 20_000) -> DataFrame:
    """Remove every word covered by a passage that starts in an earlier document too.

    Takes ``doc_id`` (unique integers) and ``text``; other columns are
    ignored.  A passage is ``words`` consecutive words of one document, and
    passages are judged on the input, not on what is left.  Returns one row
    per document: ``doc_id, n_words, n_removed, kept_text``, with the kept
    words joined by one space.  A null or empty text has no words.  Of several
    equal documents the one with the smallest id stays whole.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_passages(docs, words, crowd).withColumnRenamed("doc_id", "span_doc")
    return (
        docs.join(spans, docs["doc_id"] == spans["span_doc"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept_text string")
    )
