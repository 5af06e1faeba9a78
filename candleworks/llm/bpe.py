"""Byte-pair encoding and decoding with a lexicon of frequent words.

Merging a word's bytes pair by pair is slow, and most words of a corpus are
frequent ones.  These are compiled into a minimal acyclic transducer: an
automaton that shares equal beginnings and equal endings and whose transitions
carry numbers that add up to the word's place in a table of token ids.  It is
one small file that Spark hands to every executor, where all workers map the
same pages into memory.  Words that it lacks are merged exactly, so the ids do
not depend on what the lexicon holds.
"""

import functools
import heapq
import json
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candleworks.llm.texts import pieces

LEXICON_WORDS = 50_000
LONGEST_WORD = 64

# A task hands its word counts on when it holds so many different words.
WORDS_HELD = 500_000

# Words that a task looks up together.
WORDS_AT_ONCE = 500_000

_WORD = regex.compile(r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BORDER = regex.compile(r"(?<=\S)\s")
# Scripts in which all versions of Unicode agree on what is a letter, a number or a space.
_SETTLED = regex.compile(
    r"[\u0000-\u052F\u2000-\u2064\u20A0-\u20BF\u2100-\u218B\u2190-\u27BF\u3000-\u30FF\u4E00-\u9FFF"
    r"\uAC00-\uD7A3\uFE0F\uFF00-\uFFEF\U0001F300-\U0001FAFF]*"
)


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the others are numbered from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level vocabulary file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        ids, letters = described["model"]["vocab"], byte_letters()
        self.byte_ids = [ids[letter] for letter in letters]
        self.merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(map(_pair, described["model"]["merges"]))
        }
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        self.pair_ranks = np.argsort(keys)
        self.pairs = keys[self.pair_ranks]
        self.merged_ids = np.array([merged for _, merged in self.merges.values()], np.int64)
        value = {letter: byte for byte, letter in enumerate(letters)}
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        spelled = {i: bytes(map(value.__getitem__, token)) for token, i in ids.items()}
        spelled |= {i: content.encode() for content, i in self.special.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_starts = np.cumsum([0, *map(len, tokens)])
        names = sorted(self.special, key=len, reverse=True)
        self.special_border = regex.compile(f"({'|'.join(map(regex.escape, names))})" if names else r"(?!)()")

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, with the spaces before them, in lists; nothing merges across their borders."""
        for part in self.special_border.split(text):
            if part in self.special:
                yield [part]
                continue
            for piece in pieces(part, _BORDER):
                if _SETTLED.fullmatch(piece):
                    yield _WORD.findall(piece)
                else:
                    yield [piece[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(piece)]

    def merge(self, word: str) -> list[int]:
        """Token ids of one word: of all neighbours the pair learned first is merged, until none is left."""
        if word in self.special:
            return [self.special[word]]
        ids: list[int | None] = [self.byte_ids[b] for b in word.encode()]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = []

        def offer(left: int, right: int) -> None:
            found = self.merges.get((ids[left], ids[right]))
            if found:
                heapq.heappush(waiting, (found[0], left, right, ids[left], ids[right], found[1]))

        for left in range(len(ids) - 1):
            offer(left, left + 1)
        while waiting:
            _, left, right, a, b, merged = heapq.heappop(waiting)
            if ids[left] != a or ids[right] != b or after[left] != right:
                continue
            ids[left], ids[right] = merged, None
            after[left] = after[right]
            if after[left] < len(ids):
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [i for i in ids if i is not None]

    def merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words one after the other, and how many each has.

        All words merge at once, each its own best pair in every round.  Words
        that would need very many rounds are merged one by one.
        """
        encoded = [word.encode() for word in words]
        alone = [i for i, word in enumerate(encoded) if len(word) > LONGEST_WORD or words[i] in self.special]
        finished = [(np.full(len(ids), i), np.array(ids, np.int64)) for i in alone for ids in [self.merge(words[i])]]
        for i in alone:
            encoded[i] = b""
        symbols = np.array(self.byte_ids, np.int64)[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, encoded), np.int64, len(words)))
        never = len(self.pairs)
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), never - 1)
            usable = (self.pairs[at] == key) & (owner[1:] == owner[:-1])
            rank = np.append(np.where(usable, self.pair_ranks[at], never), never)
            begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(symbols)), begin)
            merging = best >> 32 < never
            active = np.repeat(merging, np.diff(np.append(begin, len(symbols))))
            finished.append((owner[~active], symbols[~active]))
            place = best[merging] & 0xFFFFFFFF
            symbols[place] = self.merged_ids[best[merging] >> 32]
            active[place + 1] = False
            symbols, owner = symbols[active], owner[active]
        owners = np.concatenate([np.zeros(0, np.int64), *(own for own, _ in finished)])
        ids = np.concatenate([np.zeros(0, np.int64), *(ids for _, ids in finished)])
        return ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))

    def spell(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return gather(self.bytes, self.byte_starts[ids], self.byte_starts[ids + 1]).tobytes().decode("utf-8", "replace")


def _pair(merge: str | list[str]) -> list[str]:
    return merge.split(" ") if isinstance(merge, str) else merge


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def gather(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The ranges ``values[first[i]:last[i]]`` one after the other."""
    sizes = last - first
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)]


class Transducer:
    """Minimal acyclic transducer from words to token ids, in one flat array of numbers."""

    def __init__(self, table: np.ndarray):
        sizes = table[:5]
        bounds = np.cumsum([5, *sizes[[0, 0, 0, 1, 2, 3]]])
        self.edges, self.targets, self.outputs, self.final, self.starts, self.ids = (
            table[a:b] for a, b in zip(bounds, bounds[1:])
        )
        self.longest = int(sizes[4])

    @staticmethod
    def compile(entries: dict[bytes, list[int]]) -> np.ndarray:
        """Build the array from words and their ids.

        Words are added in order.  Once a word leaves a path, the path's states
        cannot change any more, and each is replaced by an equal earlier one.
        """
        words = sorted(entries)
        known: dict[tuple, int] = {}
        states: list[tuple] = []  # (final, ((byte, state), ...)) of every finished state

        def finished(final: bool, edges: list[tuple[int, int]]) -> int:
            state = (final, tuple(edges))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            return known[state]

        path: list[list] = [[False, []]]
        last = b""
        for word in [*words, b""]:
            shared = len(os.path.commonprefix([last, word]))
            for depth in range(len(last), shared, -1):
                final, edges = path.pop()
                path[-1][1].append((last[depth - 1], finished(final, edges)))
            path += [[False, []] for _ in word[shared:]]
            if word:
                path[-1][0] = True
            last = word
        root = finished(*path[0])
        below = []  # words that end in or after each state; targets are finished before their sources
        for final, edges in states:
            below.append(final + sum(below[target] for _, target in edges))
        rows = []
        for state, (final, edges) in enumerate(states):
            passed = int(final)
            for byte, target in edges:
                rows.append(((root - state) << 8 | byte, root - target, passed))
                passed += below[target]
        edges = np.array(sorted(rows), np.int64).reshape(-1, 3)
        ids = [entries[word] for word in words]
        starts = np.cumsum([0, *map(len, ids)])
        final = [final for final, _ in reversed(states)]
        sizes = [len(edges), len(final), len(starts), starts[-1], max(map(len, words), default=0)]
        return np.concatenate([sizes, *edges.T, final, starts, *ids]).astype(np.int64)

    def places(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the table of ids, -1 for words that the lexicon lacks; all words step at once."""
        out = np.full(len(words), -1, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        at = np.cumsum(sizes) - sizes
        active = np.flatnonzero((sizes > 0) & (sizes <= self.longest))
        state, total = np.zeros(len(active), np.int64), np.zeros(len(active), np.int64)
        for step in range(self.longest):
            key = state << 8 | data[at[active] + step]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            alive = self.edges[edge] == key
            active, edge = active[alive], edge[alive]
            state, total = self.targets[edge], total[alive] + self.outputs[edge]
            ended = sizes[active] == step + 1
            found = ended & (self.final[state] == 1)
            out[active[found]] = total[found]
            active, state, total = active[~ended], state[~ended], total[~ended]
            if not len(active):
                break
        return out


@functools.lru_cache(2)
def _lexicon(name: str) -> Transducer:
    return Transducer(np.load(SparkFiles.get(name), mmap_mode="r"))


def _count_words(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(totals.keys(), pa.string()), "n": pa.array(totals.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                for words in vocabulary(path).words(text.as_py() or ""):
                    totals.update(words)
                if len(totals) > WORDS_HELD:
                    yield counted()
                    totals.clear()
        yield counted()

    return run


def build_lexicon(docs: DataFrame, vocabulary_file: str, size: int = LEXICON_WORDS) -> str:
    """Compile the ``size`` most frequent words of all texts and hand the file to every executor; returns its name."""
    counts = docs.select("text").mapInArrow(_count_words(vocabulary_file), "word string, n long")
    frequent = (
        counts.where(F.octet_length("word") <= LONGEST_WORD)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(size)
        .collect()
    )
    words = [row["word"] for row in frequent]
    ids, sizes = vocabulary(vocabulary_file).merge_all(words)
    ends = np.cumsum(sizes)
    table = Transducer.compile({word.encode(): ids[b - n : b].tolist() for word, b, n in zip(words, ends, sizes)})
    # Spark's own folder for shared files: it is removed with the session.
    path = os.path.join(SparkFiles.getRootDirectory(), f"lexicon-{uuid.uuid4().hex}.npy")
    np.save(path, table)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def _encode(path: str, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, lexicon = vocabulary(path), _lexicon(name)

        def encoded(texts: list[list[str]]) -> list[np.ndarray]:
            """Ids of each list of words; every different word is looked up once."""
            number = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
            place = lexicon.places([word.encode() for word in number])
            merged, sizes = known.merge_all([word for word, at in zip(number, place) if at < 0])
            values = np.concatenate([lexicon.ids, merged]).astype(np.int32)
            ends = np.cumsum([len(lexicon.ids), *sizes])
            first, last = lexicon.starts[place], lexicon.starts[place + 1]
            first[place < 0], last[place < 0] = ends[:-1], ends[1:]
            rows = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in texts]
            return [gather(values, first[row], last[row]) for row in rows]

        for batch in batches:
            texts = [[] for _ in range(batch.num_rows)]
            waiting, owners, size = [], [], 0
            for row, text in enumerate(batch.column("text")):
                for words in known.words(text.as_py() or ""):
                    waiting.append(words)
                    owners.append(row)
                    size += len(words)
                    if size > WORDS_AT_ONCE:
                        for owner, ids in zip(owners, encoded(waiting)):
                            texts[owner].append(ids)
                        waiting, owners, size = [], [], 0
            for owner, ids in zip(owners, encoded(waiting)):
                texts[owner].append(ids)
            bounds = np.cumsum([0, *(sum(map(len, own)) for own in texts)])
            ids = np.concatenate([np.zeros(0, np.int32), *chain.from_iterable(texts)])
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids)}
            )

    return run


def encode(docs: DataFrame, vocabulary_file: str, lexicon: str | None = None) -> DataFrame:
    """Token ids of whole texts: ``doc_id, ids``.

    Takes ``doc_id`` and ``text``, one row out for each row in; a null text
    counts as empty and has no ids.  Special tokens written in a text become
    their ids.  ``lexicon`` is the name of one built earlier; by default it is
    built from these texts.
    """
    lexicon = lexicon or build_lexicon(docs, vocabulary_file)
    return docs.select("doc_id", "text").mapInArrow(_encode(vocabulary_file, lexicon), "doc_id long, ids array<int>")


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            texts = [known.spell(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.record_batch({**{n: batch.column(n) for n in ("doc_id", "ids")}, "text": pa.array(texts, pa.string())})

    return run


def decode(tokens: DataFrame, vocabulary_file: str) -> DataFrame:
    """The text of each row's token ids, special tokens included: ``doc_id, ids, text``.

    A row without ids has an empty text, one whose ids are null a null text.
    """
    return tokens.select("doc_id", "ids").mapInArrow(_decode(vocabulary_file), "doc_id long, ids array<int>, text string")
