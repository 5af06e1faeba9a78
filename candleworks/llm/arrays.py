"""Text columns as numpy arrays: words, 64-bit hashes and runs of equal windows.

Everything works on the UTF-8 bytes of a whole Arrow batch, so the cost per
word is a few array operations instead of a Python object.
"""

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

_U = np.uint64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_WORD_BASE = _U(0x9E3779B97F4A7C15)
_ROLL_BASE = _U(0xD6E8FEB86659FD93)

BLANKS = bytes([0x20, *range(0x09, 0x0E)])

# Bits of a position inside an ordering key; the rest of the key is a hash.
_POSITION_BITS = _U(28)
_POSITION_MASK = _U((1 << 28) - 1)


def byte_class(members: bytes) -> np.ndarray:
    """Lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_BLANK = ~byte_class(BLANKS)

# Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows; a null is an empty text."""
    column = batch.column(name).cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES):
    """Row ranges of about ``limit`` bytes; a longer text is a block of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    values = values ^ (values >> _U(30))
    values = values * _U(0xBF58476D1CE4E5B9)
    values = values ^ (values >> _U(27))
    values = values * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words:
    """Words of several texts: byte ranges, 64-bit hashes and each text's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, member: np.ndarray = NOT_BLANK):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = member[data]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        borders = offsets[1:-1]
        borders = borders[(borders > 0) & (borders < len(data))]
        begins[borders] |= inside[1:-1][borders]
        stops[borders - 1] |= inside[1:-1][borders - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)  # word index where each text begins
        sizes = self.ends - self.starts
        kept = data[inside[1:-1]]
        at = np.cumsum(sizes) - sizes
        if len(kept):
            place = np.arange(len(kept)) - np.repeat(at, sizes)
            terms = _BYTE_VALUES[kept] * _powers(_WORD_BASE, int(sizes.max()))[place]
            self.hashes = mix(np.add.reduceat(terms, at) + sizes.astype(np.uint64))
        else:
            self.hashes = np.zeros(0, np.uint64)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)


def byte_hashes(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values, by doubling the width."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    total, size = hashes, 1
    for bit in bin(width)[3:]:
        power = _U(pow(int(_ROLL_BASE), size, 1 << 64))
        total = total[: len(total) - size] + power * total[size:]
        size *= 2
        if bit == "1":
            total = hashes[: len(total) - 1] + _ROLL_BASE * total[1:]
            size += 1
    return mix(total)


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Indexes at which a window of ``width`` units fits into its own text."""
    total = int(first[-1])
    if total < width:
        return np.zeros(0, np.int64)
    fits = np.ones(total - width + 1, bool)
    for border in first[1:-1]:
        fits[max(0, border - width + 1) : min(border, len(fits))] = False
    return np.flatnonzero(fits)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, in time independent of the width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def anchored_runs(hashes: np.ndarray, first: np.ndarray, width: int, gram: int) -> dict[str, np.ndarray]:
    """Cut the windows of each text into runs that share an anchor.

    A window's anchor is its leftmost ``gram`` of smallest hash, so equal
    windows have equal anchors at equal places wherever they stand.  Windows
    of one run follow each other; the run's content is fixed by its first and
    last window, because these overlap.  Returns, per run: ``text`` (row),
    ``start`` (unit within the text), ``windows``, ``anchor`` and ``content``.
    """
    starts = window_starts(first, width)
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return {"text": empty, "start": empty, "windows": empty, "anchor": empty, "content": empty}
    grams = rolling(hashes, gram)
    keys = (grams & ~_POSITION_MASK) | np.arange(len(grams), dtype=np.uint64)
    place = (sliding_minimum(keys, width - gram + 1)[starts] & _POSITION_MASK).astype(np.int64)
    text = np.searchsorted(first, starts, "right") - 1
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(fresh)
    last = np.append(begin[1:], len(starts)) - 1
    whole = rolling(hashes, width)
    content = mix(whole[starts[begin]] * _U(3) + mix(whole[starts[last]] + (last - begin).astype(np.uint64)))
    return {
        "text": text[begin],
        "start": starts[begin] - first[text[begin]],
        "windows": last - begin + 1,
        "anchor": grams[place[begin]].view(np.int64),
        "content": content.view(np.int64),
    }


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of ``length`` units that lie in any of the given ranges."""
    steps = np.zeros(length + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0
