"""Packing of tokenised documents into windows of a fixed length.

Each task packs its own documents online.  A level array counts the partly
filled windows of every fill level; a document goes to the level at which the
sum of these squared counts grows least, which keeps levels spread out and so
leaves fitting gaps for later documents.  Parts longer than a window are cut
first.  Levels are a hundredth of a window or so apart, so that a task has
enough documents to fill them all.  The few tokens that this leaves free in a
finished window are taken up by documents cut for it.  Windows that are still
open at the end are topped up, the fullest first, from the emptiest ones, and
the last rest is cut into sequences whose lengths are powers of two, which need
no padding.
"""

import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from candleworks.llm.bpe import byte_letters

WINDOW = 4096
END_OF_DOCUMENT = 2

# Fill levels of a window.
LEVELS = 128

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, moved boolean, ids array<int>"
)

# Texts without these characters are the same after normalisation but for case, so equal words have equal ids.
_CHANGED = r"[^\x00-\x1B\x20-\x{12F}\x{131}-\x{24F}\x{2010}-\x{2027}\x{2030}-\x{205E}]"
# How the tokenizer divides lower-case text before it merges.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordTokenizer:
    """Ids of whole texts, merging each different word of a batch only once.

    Words never merge across white space, so their ids can be looked up.
    Texts with characters that normalisation may change are encoded whole.
    Only words that occur twice in a batch are kept for the next ones: most of
    the others never return, and would take up most of the memory.
    """

    # A kept word takes up to 250 bytes.
    MOST_WORDS = 200_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_CHANGED, *special])
        self.visible = dict(enumerate(byte_letters()))
        self.forget()

    def forget(self) -> None:
        """Free the memory of all known words."""
        self.words: dict[str, bytes] = {}

    def _merge(self, words: list[str]) -> dict[str, bytes]:
        """The ids of lower-case words, as 32-bit integers."""
        split = [[word] if word.isalpha() else _PARTS.findall(word) for word in words]
        merge, known = self.tokenizer.model.tokenize, {}
        for part in set(chain.from_iterable(split)):
            # The model knows bytes by visible characters; those of ASCII stand for themselves.
            seen = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(self.visible)
            known[part] = array("I", [token.id for token in merge(seen)]).tobytes()
        return {word: b"".join([known[part] for part in parts]) for word, parts in zip(words, split)}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; a null has none."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, self.whole)
        split = pc.utf8_split_whitespace(pc.utf8_lower(texts.filter(pc.invert(whole))))
        used = split.flatten().dictionary_encode()
        place, words = used.indices.to_numpy(), used.dictionary.to_pylist()
        fresh = self._merge([word for word in words if word not in self.words])
        ids = [fresh[word] if word in fresh else self.words[word] for word in words]
        often = np.bincount(place, minlength=len(words)) > 1
        if len(self.words) + len(fresh) > self.MOST_WORDS:
            self.forget()
        self.words.update((word, own) for word, own, keep in zip(words, ids, often.tolist()) if keep)

        flat = np.frombuffer(b"".join(ids), np.uint32)
        size = np.array([len(own) // 4 for own in ids], np.int64)
        first = (np.cumsum(size) - size)[place]
        size = size[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        found = flat[np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)]
        bounds = iter(pairwise(ends[split.offsets.to_numpy()].tolist()))
        return [
            np.array(self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32) if odd else found[slice(*next(bounds))]
            for text, odd in zip(texts, whole.to_pylist())
        ]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, kept between tasks."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


Piece = tuple[int, int, np.ndarray, int, bool]  # document, start within it, ids, tokens of the document, cut to complete windows


def _tokens(held: list[Piece]) -> int:
    return sum(len(piece[2]) for piece in held)


class SumOfSquares:
    """Open windows by fill level, and the rule that picks a level for the next piece.

    Pieces count in whole steps between levels, so a window at the top level
    may have a few tokens free.  Such gaps wait for a piece that fits into all
    of them together.
    """

    def __init__(self, window: int):
        self.window = window
        self.step = max(1, window // LEVELS)
        self.top = window // self.step
        self.levels = np.zeros(self.top + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.gaps: deque[list[Piece]] = deque()
        self.free = 0

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Put a piece into a window, or into the gaps of finished ones; returns the windows that it fills."""
        if len(piece[2]) <= self.free:
            return self._into_gaps(piece)
        size = min(-(-len(piece[2]) // self.step), self.top)
        # Moving a window from level h to h + size changes the sum of squares by 2 * (N[h + size] - N[h] + 1).
        change = 2 * (self.levels[size:] - self.levels[: self.top + 1 - size] + 1)
        change[0] = 2 * self.levels[size] + 1  # a new window leaves no level
        change[-1] = 1 - 2 * self.levels[self.top - size]  # a finished one joins none
        change[1:][self.levels[1 : self.top + 1 - size] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change))
        held = []
        if level:
            held = self.open[level].pop()
            self.levels[level] -= 1
        held.append(piece)
        if level + size < self.top:
            self.levels[level + size] += 1
            self.open.setdefault(level + size, []).append(held)
            return []
        if room := self.window - _tokens(held):
            self.gaps.append(held)
            self.free += room
            return []
        return [held]

    def _into_gaps(self, piece: Piece) -> list[list[Piece]]:
        full, waiting = [], [piece]
        self.free -= len(piece[2])
        while waiting:
            held = self.gaps[0]
            held += _take(waiting, self.window - _tokens(held))
            if _tokens(held) == self.window:
                full.append(self.gaps.popleft())
        return full

    def rest(self) -> list[list[Piece]]:
        """The windows that are not full yet, the fullest first."""
        return sorted([*self.gaps, *chain.from_iterable(self.open.values())], key=_tokens, reverse=True)


def _take(waiting: list[Piece], room: int) -> list[Piece]:
    """Pieces of ``room`` tokens in all from the end of a list, the last one cut if need be."""
    held = []
    while room and waiting:
        doc, start, ids, tokens, _ = waiting.pop()
        held.append((doc, start, ids[:room], tokens, True))
        if len(ids) > room:
            waiting.append((doc, start + room, ids[room:], tokens, True))
        room -= min(room, len(ids))
    return held


def _close(windows: list[list[Piece]], window: int) -> Iterator[list[Piece]]:
    """Full windows from open ones, the fullest first, then sequences whose lengths are powers of two."""
    windows = deque(windows)
    spare: list[Piece] = []
    while windows:
        held = windows.popleft()
        while room := window - _tokens(held):
            if not spare:
                if not windows:
                    break
                spare = windows.pop()
            held += _take(spare, room)
        if room:
            spare = held
        else:
            yield held
    left = _tokens(spare)
    for bit in range(window.bit_length(), -1, -1):
        if left >> bit & 1:
            yield _take(spare, 1 << bit)


def _pack(path: str, window: int, end_id: int):
    def rows(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
        number = [n for n, held in sequences for _ in held]
        pieces = [p for _, held in sequences for p in held]
        lengths = np.array([len(p[2]) for p in pieces], np.int64)
        offsets = [at for _, held in sequences for at in np.cumsum([0] + [len(p[2]) for p in held[:-1]]).tolist()]
        ids = np.concatenate([p[2] for p in pieces]).astype(np.int32)
        return pa.record_batch(
            {
                "doc_id": pa.array([p[0] for p in pieces], pa.int64()),
                "start": pa.array([p[1] for p in pieces], pa.int64()),
                "length": lengths,
                "ids_crc32": pa.array([zlib.crc32(p[2].astype("<u4").tobytes()) for p in pieces], pa.int64()),
                "doc_tokens": pa.array([p[3] for p in pieces], pa.int64()),
                "sequence_id": pa.array(number, pa.int64()),
                "offset": pa.array(offsets, pa.int64()),
                "moved": pa.array([p[4] for p in pieces], pa.bool_()),
                "ids": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), ids),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, levels = tokenizer(path), SumOfSquares(window)
        next_id = TaskContext.get().partitionId() << 40
        ready: list[tuple[int, list[Piece]]] = []
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text"))):
                    ids = np.append(ids, np.uint32(end_id))
                    for start in range(0, len(ids), window):
                        for full in levels.place((doc, start, ids[start : start + window], len(ids), False)):
                            ready.append((next_id, full))
                            next_id += 1
                if len(ready) > 256:
                    yield rows(ready)
                    ready = []
        # Workers outlive their tasks; what runs next may need the memory.
        encoder.forget()
        for held in _close(levels.rest(), window):
            ready.append((next_id, held))
            next_id += 1
        for first in range(0, len(ready), 256):
            yield rows(ready[first : first + 256])

    return run


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Pack tokenised documents into sequences of at most ``window`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Each document
    is its token ids followed by ``end_id``; a null or empty text is that id
    alone.  Returns one row per piece of a document: the document and the
    piece's ``start`` in it, its ``length``, the checksum of its ``ids`` (as
    little-endian unsigned 32-bit integers), ``doc_tokens`` and its place,
    ``sequence_id`` and ``offset``; ``moved`` marks pieces that complete a
    window and were not placed there by the rule.  Every id is in exactly one piece, and the
    pieces of a sequence follow each other without gaps.  Sequences are full,
    or their length is a power of two.  Repeated documents are packed as often
    as they occur.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(tokenizer_file, window, end_id), PIECES)
