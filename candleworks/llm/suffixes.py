"""Removal of long byte strings that occur anywhere else, by suffix arrays.

Each shard is sorted by induced sorting: suffixes are classified as smaller
or larger than their successor, the leftmost smaller ones are sorted first,
and the order of all others follows from theirs in two linear scans over the
buckets of first bytes.  Permuted common prefixes then tell where a suffix
shares enough bytes with its neighbour in the array.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candleworks.llm import arrays, repeats

STRING_BYTES = 200

# Ends a piece of text; no UTF-8 text holds this byte.
END = 0xFF


def rank_suffixes(values: np.ndarray) -> np.ndarray:
    """Suffix array of integers by doubling the compared length until all ranks differ."""
    ranks = np.unique(values, return_inverse=True)[1].astype(np.int64)
    size, span = len(values), 1
    while True:
        following = np.zeros(size, np.int64)
        following[: size - span] = ranks[span:] + 1 if span < size else 0
        keys = ranks * (size + 1) + following
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        ranks[order] = fresh
        if fresh[-1] == size - 1:
            return order
        span *= 2


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes from the order of the leftmost smaller ones."""
    size = len(text)

    def scan(buckets: list[list[np.ndarray]], byte: int, take_smaller: bool, first: np.ndarray) -> list[np.ndarray]:
        """Visit one bucket; predecessors of the wanted type go to the buckets of their bytes."""
        visited, queue = [], first
        while len(queue):
            visited.append(queue)
            before = queue[queue > 0] - 1
            before = before[smaller[before] == take_smaller]
            bytes_before = text[before]
            order = np.argsort(bytes_before, kind="stable")
            before, bytes_before = before[order], bytes_before[order]
            cuts = np.flatnonzero(np.diff(bytes_before)) + 1
            queue = before[:0]
            if len(before):
                for part in np.split(before, cuts):
                    if text[part[0]] == byte:
                        queue = part
                    else:
                        buckets[text[part[0]]].append(part)
        return visited

    seed_bytes = text[seeds]
    by_byte = np.argsort(seed_bytes, kind="stable")
    seeds = seeds[by_byte]
    seed_cuts = np.searchsorted(seed_bytes[by_byte], np.arange(257))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([size - 1]))
    for byte in range(256):
        if larger[byte]:
            larger[byte] = scan(larger, byte, False, np.concatenate(larger[byte]))
        own = seeds[seed_cuts[byte] : seed_cuts[byte + 1]]
        before = own[own > 0] - 1
        bytes_before = text[before]
        order = np.argsort(bytes_before, kind="stable")
        before, bytes_before = before[order], bytes_before[order]
        if len(before):
            for part in np.split(before, np.flatnonzero(np.diff(bytes_before)) + 1):
                larger[text[part[0]]].append(part)
    tails: list[list[np.ndarray]] = [[] for _ in range(256)]
    for byte in range(255, -1, -1):
        if tails[byte]:
            tails[byte] = scan(tails, byte, True, np.concatenate(tails[byte]))
        own = np.concatenate(larger[byte])[::-1] if larger[byte] else np.zeros(0, np.int64)
        before = own[own > 0] - 1
        before = before[smaller[before]]
        bytes_before = text[before]
        order = np.argsort(bytes_before, kind="stable")
        before, bytes_before = before[order], bytes_before[order]
        if len(before):
            for part in np.split(before, np.flatnonzero(np.diff(bytes_before)) + 1):
                tails[text[part[0]]].append(part)
    out = []
    for byte in range(256):
        out += larger[byte]
        if tails[byte]:
            out.append(np.concatenate(tails[byte])[::-1])
    return np.concatenate(out)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array in lexicographic order."""
    size = len(text)
    if size < 2:
        return np.arange(size)
    # A suffix is smaller than its successor if its next different byte is larger; the last one never is.
    steps = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(size, bool)
    if len(steps):
        rising = text[steps + 1] > text[steps]
        smaller[: steps[-1] + 1] = np.repeat(rising, np.diff(np.concatenate([[-1], steps])))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        induced = _induce(text, smaller, leftmost)
        marked = np.zeros(size, bool)
        marked[leftmost] = True
        ordered = induced[marked[induced]]
        # Name each substring up to the next leftmost smaller suffix; equal substrings share a name.
        ends = np.append(leftmost[1:] + 1, size)
        lengths = np.zeros(size, np.int64)
        lengths[leftmost] = ends - leftmost
        differ = np.ones(len(ordered), bool)
        differ[1:] = ~_equal(text, ordered[1:], ordered[:-1], lengths[ordered[1:]], lengths[ordered[:-1]])
        names = np.zeros(size, np.int64)
        names[ordered] = np.cumsum(differ) - 1
        if not differ.all():
            ordered = leftmost[rank_suffixes(names[leftmost])]
        leftmost = ordered
    return _induce(text, smaller, leftmost)


def _equal(text: np.ndarray, left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Whether two substrings are the same; one that reaches the text's end equals none."""
    same = (left_size == right_size) & (left + left_size < len(text)) & (right + right_size < len(text))
    active = np.flatnonzero(same)
    step = 0
    while len(active):
        active = active[step < left_size[active]]
        unlike = text[left[active] + step] != text[right[active] + step]
        same[active[unlike]] = False
        active = active[~unlike]
        step += 1
    return same


def common_prefixes(text: np.ndarray, order: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Permuted common prefixes: bytes each suffix shares with the one before it in the array.

    ``room`` is the number of bytes up to the end of each suffix's own piece.
    A suffix whose preceding byte equals its neighbour's shares one byte less
    than the suffix before it, so only the others are compared.
    """
    size = len(text)
    neighbour = np.full(size, -1)
    neighbour[order[1:]] = order[:-1]
    reducible = np.zeros(size, bool)
    at = np.flatnonzero(neighbour > 0)
    at = at[at > 0]
    reducible[at] = (text[at - 1] == text[neighbour[at] - 1]) & (text[at - 1] != END)
    reducible[1:] &= neighbour[1:] == neighbour[:-1] + 1
    shared = np.zeros(size, np.int64)
    active = np.flatnonzero(~reducible & (neighbour >= 0))
    most = np.minimum(room, np.where(neighbour >= 0, room[neighbour], 0))
    step = 0
    while len(active):
        active = active[step < most[active]]
        active = active[text[active + step] == text[neighbour[active] + step]]
        step += 1
        shared[active] = step
    source = np.maximum.accumulate(np.where(reducible, 0, np.arange(size)))
    return np.maximum(shared[source] - (np.arange(size) - source), 0)


def _shard(width: int):
    """Windows of each piece that also start elsewhere in the shard."""

    def judge(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pieces = table.column("piece").to_pylist()
        text = np.frombuffer(bytes([END]).join(pieces) + bytes([END]), np.uint8)
        sizes = np.array([len(piece) + 1 for piece in pieces])
        ends = np.cumsum(sizes)
        row = np.repeat(np.arange(len(pieces)), sizes)
        room = ends[row] - 1 - np.arange(len(text))
        order = suffix_array(text)
        shared = common_prefixes(text, order, room)
        repeated = shared >= width
        places = np.flatnonzero(repeated)
        neighbour = np.zeros(len(text), np.int64)
        neighbour[order[1:]] = order[:-1]
        repeated[neighbour[places]] = True
        return repeats.runs_of(repeated, row, np.arange(len(text)) - (ends - sizes)[row])

    return judge


def repeated_strings(docs: DataFrame, width: int = STRING_BYTES, crowd: int = 20_000) -> DataFrame:
    """Byte ranges whose strings occur elsewhere: (doc_id, spans)."""
    units = repeats.Units("bytes", width, max(1, width // 6))
    return repeats.repeated_spans(docs, units, _shard(width), earlier=False, shard_bytes=1 << 21, crowd=crowd)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.text_column(batch, "text")
        spans = batch.column("spans")
        kept_bytes, removed, runs = [], [], []
        for row in range(batch.num_rows):
            raw = data[offsets[row] : offsets[row + 1]]
            gone = np.zeros(len(raw), bool)
            if spans[row].is_valid:
                inner = spans[row].values
                gone = arrays.covered(len(raw), inner.field("start").to_numpy(), inner.field("end").to_numpy())
            kept_bytes.append(raw[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_bytes": np.diff(offsets),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()),
                "kept_bytes": pa.array(kept_bytes, pa.binary()),
            }
        )


def remove_repeated_strings(docs: DataFrame, width: int = STRING_BYTES, crowd: int = 20_000) -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that also starts anywhere else.

    Takes ``doc_id`` (unique integers) and ``text``; other columns are
    ignored.  Strings lie within one document and are judged on the input;
    all occurrences go, the first included, and overlapping ones count.
    Returns one row per document: ``doc_id, n_bytes, n_removed, n_spans``
    (maximal removed ranges) and ``kept_bytes``, which need not be valid UTF-8
    since a range may begin inside a character.  A null text is empty.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_strings(docs, width, crowd).withColumnRenamed("doc_id", "span_doc")
    return (
        docs.join(spans, docs["doc_id"] == spans["span_doc"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
    )
