"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

A document's shingles fall into 256 buckets by their hash.  Of each bucket the
sketch keeps the smallest hash as a leading-zero count and ten mantissa bits.
The registers' low bits estimate the similarity of two documents, corrected for
registers that agree by chance.  Bands of five such registers propose
candidates; these registers belong to four permutations with 64 buckets each,
which short documents fill too, and no two bands share a bucket, so that each is
a chance of its own to find a similar pair.  Sets too small for the buckets have a
permutation for each hash.  Full shingle sets confirm every link.

Groups of copies may be large, so pairs within a group are never listed.
Documents with equal sets form a class with one representative.  First each
representative is compared with one hub it resembles most, which joins nearly
all of a group.  Then only pairs in different components remain.  Those that
share a band are found by comparing what lies outside the band's largest
component with the whole band.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm import arrays
from candleworks.llm.links import components
from candleworks.llm.scratch import stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

REGISTERS = 256
MANTISSA_BITS = 10
BANDS = 44
BAND_WIDTH = 5

# Bands take their hashes from four permutations with 64 buckets each, so that sets of this size fill them.
SMALL_SET = 80
_SHARED = 4
_BUCKETS = 64

# Smaller sets have one permutation of their own for each hash of each band.
_PERMUTATIONS = np.random.default_rng(BANDS).integers(1, 2**63, (BANDS * BAND_WIDTH, 1), dtype=np.uint64)

# Estimates use four bits of each register, so unequal registers agree with this chance.
# They are stored as four planes of one bit each, which keeps comparisons short.
_PLANES = 4
_AGREE_BY_CHANCE = 1 / 2**_PLANES
_PLANE_WORDS = REGISTERS // 64

# Deviations by which an estimate may be off; a similar pair exceeds them once in 80 million.
_MARGIN = 6

SKETCH = "doc_id long, n_shingles long, low long, high long, filled int, bands array<long>, bits array<long>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a shorter text is one shingle."""
    words = arrays.Words(arrays.LOWER[data], offsets)
    grams = arrays.rolling(words.hashes, width)
    out = []
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if last - first >= width:
            out.append(np.unique(grams[first : last - width + 1]))
        elif last > first:
            out.append(arrays.rolling(words.hashes[first:last], last - first))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def compressed(hashes: np.ndarray) -> np.ndarray:
    """Leading-zero count and inverted mantissa of hashes of 56 bits; a smaller hash has a larger register."""
    value = hashes | np.uint64(1)
    # The exponent of a float is the place of the leading bit; 46 bits are enough to be exact.
    exponent = np.frexp((value >> np.uint64(MANTISSA_BITS)).astype(np.float64))[1] + MANTISSA_BITS
    exponent = np.maximum(exponent, MANTISSA_BITS + 1)
    mantissa = (value >> (exponent - MANTISSA_BITS - 1).astype(np.uint64)) & np.uint64((1 << MANTISSA_BITS) - 1)
    inverted = np.uint64((1 << MANTISSA_BITS) - 1) - mantissa
    return ((57 - exponent).astype(np.uint64) << np.uint64(MANTISSA_BITS)) | inverted


def registers(shingles: np.ndarray) -> np.ndarray:
    """Register of the smallest hash in each bucket; 0 for an empty one."""
    out = np.zeros(REGISTERS, np.uint16)
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    out[bucket[first]] = compressed(shingles[first] & np.uint64((1 << 56) - 1))
    return out


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band from the registers of the smallest hashes along the last axis."""
    # The low bits chose the bucket.
    values = compressed(least >> np.uint64(8))
    packed = arrays.mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for place in range(values.shape[-1]):
        packed = arrays.mix(packed + values[..., place] + np.uint64(1))
    return packed


def least_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hashes that make up each band of each set, no bucket being in two bands."""
    joined = np.concatenate(sets)
    first = np.repeat(np.arange(len(sets)) * _BUCKETS, [len(s) for s in sets])
    out = np.full((_SHARED, len(sets) * _BUCKETS), np.iinfo(np.uint64).max, np.uint64)
    for least, seed in zip(out, _PERMUTATIONS[:_SHARED]):
        hashes = arrays.mix(joined ^ seed)
        np.minimum.at(least, first + (hashes % np.uint64(_BUCKETS)).astype(np.int64), hashes)
    used = out.reshape(_SHARED, len(sets), _BUCKETS)[:, :, : BANDS * BAND_WIDTH // _SHARED]
    return used.swapaxes(0, 1).reshape(len(sets), BANDS, BAND_WIDTH)


def candidate_keys(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Keys of each set; similar sets share one, up to the chance that no band agrees."""
    large = [row for row, shingles in enumerate(sets) if 100 * len(shingles) >= SMALL_SET * percent]
    bands = {}
    if large:
        bands = dict(zip(large, band_keys(least_hashes([sets[row] for row in large]))))
    out = []
    for row, shingles in enumerate(sets):
        keys = [bands[row]] if row in bands else []
        if 0 < len(shingles) < SMALL_SET:
            least = arrays.mix(shingles ^ _PERMUTATIONS).min(axis=1)
            keys.append(band_keys(least.reshape(BANDS, BAND_WIDTH)))
        out.append(np.concatenate(keys) if keys else shingles[:0])
    return out


def _sketch(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_column(batch, "text")
            for first, last in arrays.blocks(offsets):
                near = offsets[first : last + 1]
                sets = shingle_sets(data[near[0] : near[-1]], near - near[0], width)
                table = np.stack([registers(s) for s in sets])
                keys = candidate_keys(sets, percent)
                planes = [np.packbits(table >> plane & 1, axis=1) for plane in range(_PLANES)]
                bits = np.concatenate(planes, axis=1).view(np.uint64)
                total = lambda seed: [int(arrays.mix(s + np.uint64(seed)).sum(dtype=np.uint64)) for s in sets]
                signed = lambda values: np.array(values, np.uint64).view(np.int64)
                lists = lambda rows: pa.ListArray.from_arrays(
                    np.cumsum([0] + [len(row) for row in rows]).astype(np.int32), np.concatenate(rows).view(np.int64)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(first, last - first),
                        "n_shingles": np.array([len(s) for s in sets], np.int64),
                        "low": signed(total(1)),
                        "high": signed(total(2)),
                        "filled": (table > 0).sum(axis=1).astype(np.int32),
                        "bands": lists(keys),
                        "bits": lists(bits),
                    }
                )

    return run


def _differing(a: str, b: str) -> Column:
    """Registers whose low bits differ."""
    total = F.lit(0)
    for word in range(_PLANE_WORDS):
        places = range(word, _PLANES * _PLANE_WORDS, _PLANE_WORDS)
        unlike = [F.get(f"{a}.bits", F.lit(place)).bitwiseXOR(F.get(f"{b}.bits", F.lit(place))) for place in places]
        total += F.bit_count(reduce(Column.bitwiseOR, unlike))
    return total


def _plausible(a: str, b: str, percent: int) -> Column:
    """Whether two sketches can belong to similar sets.

    Each shingle that only one set has changes one register at most, which
    bounds the differing registers; the estimate has a margin of six deviations.
    """
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    near = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    filled = F.least(F.lit(float(REGISTERS)), F.greatest(f"{a}.filled", f"{b}.filled") * (2 / (1 + percent / 100)))
    share = (1 - percent / 100) * (1 - _AGREE_BY_CHANCE)
    likely = share * filled + _MARGIN * F.sqrt(share * (1 - share) * filled)
    most = (sizes[0] + sizes[1]) * (100 - percent) / (100 + percent) + 0.001
    return near & (_differing(a, b) <= F.least(most, likely))


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_column(batch, "text")
            for first, last in arrays.blocks(offsets):
                near = offsets[first : last + 1]
                sets = shingle_sets(data[near[0] : near[-1]], near - near[0], width)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(first, last - first),
                        "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
                    }
                )

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(batch.column("left"), batch.column("right")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                similar.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return run


def _confirmed(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar."""
    pairs = stored(pairs, "pairs")
    # As a written table its size is known, so Spark need not shuffle the texts while it is small.
    needed = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "needed")
    sets = stored(docs.join(needed, "doc_id", "left_semi").mapInArrow(_sets(width), "doc_id long, shingles binary"), "sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return stored(pairs.join(left, "a").join(right, "b").mapInArrow(_confirm(percent), "a long, b long"), "confirmed")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group of each document: ``doc_id, n_shingles, component_id``.

    Takes ``doc_id`` (unique integers) and ``text``; other columns are
    ignored.  A document is its set of distinct ``width``-word shingles,
    with A-Z in lower case.  Two documents are linked if their sets share at
    least ``percent`` of their union; ``component_id`` is the smallest id
    reachable over links.  A text with fewer words is one shingle; one
    without words is linked with nothing.  Links are confirmed on full sets.
    One could be missed only if no band agrees or the estimate is far off.  At
    80 % similarity the first happens to about one pair in 40 million and the
    second to about one in 80 million, by binomial odds for long texts; in a
    simulation of 1.6 million pairs each shared a band.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketch(width, percent), SKETCH), "sketches")
    equal = ["n_shingles", "low", "high"]
    classes = stored(
        sketches.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("class_id")), "classes"
    )
    alone = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    own = stored(alone.select("doc_id", "n_shingles", "filled", "bands", "bits"), "representatives")

    # One comparison for each document: the hub of its bands that it resembles most.
    banded = own.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("members"))
    places = stored(banded.join(hubs.where("members > 1").drop("members"), "band"), "places")
    towards = places.where("doc_id <> hub").select("doc_id", "hub").distinct()
    narrow = own.drop("bands")
    compared = (
        towards.join(narrow.alias("x"), "doc_id")
        .join(narrow.withColumnRenamed("doc_id", "hub").alias("y"), "hub")
        .where(_plausible("x", "y", percent))
        .groupBy(F.col("doc_id").alias("a"))
        .agg(F.min_by("hub", F.struct(_differing("x", "y"), F.col("hub"))).alias("b"))
    )
    links = _confirmed(docs, compared, width, percent)
    joined = components(links)

    # What is left: pairs that share a band but are not yet in one component.
    groups = joined.withColumnRenamed("child", "doc_id")
    group = F.coalesce("parent", "doc_id").alias("group")
    places = places.join(groups, "doc_id", "left").select("doc_id", "band", group)
    # Pairs within a band's largest group are settled, so none of them is made.
    split = stored(
        places.groupBy("band", "group")
        .count()
        .groupBy("band")
        .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1")
        .drop("groups"),
        "split-bands",
    )
    # Only the few places in such bands take their sketches along.
    rows = stored(places.join(split, "band").join(own, "doc_id").select("band", "group", "main", *own.columns), "open")
    x, y = rows.where("group <> main").alias("x"), rows.alias("y")
    first_shared = F.array_min(F.array_intersect("x.bands", "y.bands"))
    across = (
        x.join(
            y,
            (F.col("x.band") == F.col("y.band"))
            & ((F.col("y.group") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))
            & (F.col("x.group") != F.col("y.group"))
            & _plausible("x", "y", percent)
            & (first_shared == F.col("x.band")),
        )
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )
    more = _confirmed(docs, across, width, percent)
    if not more.isEmpty():
        joined = components(links.unionByName(more))

    grouped = classes.join(joined.withColumnRenamed("child", "class_id"), "class_id", "left").select(
        *equal, F.coalesce("parent", "class_id").alias("component_id")
    )
    grouped = stored(grouped, "groups")
    return sketches.select("doc_id", *equal).join(grouped, equal, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
