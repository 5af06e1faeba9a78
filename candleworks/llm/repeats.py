"""Windows of text that occur more than once, found without comparing all pairs.

Windows of ``width`` units (words or bytes) are cut into runs that share an
anchor (see :func:`arrays.anchored_runs`), so equal windows always meet under
one anchor.  Counting runs settles nearly everything: an anchor seen once has
no repeat, and runs of equal content repeat as a whole.  Only anchors whose
runs differ need a closer look, and one copy of each different run is enough
for it.  The caller supplies that look as ``judge``.

No step gathers all rows of an anchor: counts combine before the shuffle,
joins on anchors can be split, and an anchor with more than ``crowd``
different runs is resolved by counting its single windows instead.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm import arrays
from candleworks.llm.scratch import stored

SPANS = "array<struct<start:long,end:long>>"
SPANS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class Units:
    """What a window is made of: ``words`` or ``bytes``, and its length."""

    kind: str
    width: int
    gram: int

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all units and the index of each text's first one."""
        if self.kind == "words":
            words = arrays.Words(data, offsets)
            return words.hashes, words.first
        return arrays.byte_hashes(data), offsets

    def content(self, data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The array that pieces are cut from: hashes of words, or the bytes themselves."""
        return hashes if self.kind == "words" else data

    def piece_hashes(self, piece: bytes) -> np.ndarray:
        if self.kind == "words":
            return np.frombuffer(piece, np.uint64)
        return arrays.byte_hashes(np.frombuffer(piece, np.uint8))


def span_lists(counts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One list of spans per row; ``counts`` says how many of the spans each row takes."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets), spans).cast(SPANS_ARROW)


def groups_by(batches: Iterator[pa.RecordBatch], key: str, limit: int) -> Iterator[pa.Table]:
    """Tables of about ``limit`` bytes that never divide a key; the input is sorted by it."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        while batch.num_rows:
            if size < limit:
                room = max(1, int(batch.num_rows * min(1.0, (limit - size) / max(1, batch.nbytes))))
                head, batch = batch.slice(0, room), batch.slice(room)
                held.append(head)
                size += head.nbytes
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            same = int(np.searchsorted(keys, held[-1].column(key)[-1].as_py(), "right"))
            held.append(batch.slice(0, same))
            batch = batch.slice(same)
            if batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _runs(units: Units):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_column(batch, "text")
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, last in arrays.blocks(offsets):
                near = offsets[first : last + 1]
                hashes, begin = units.split(data[near[0] : near[-1]], near - near[0])
                found = arrays.anchored_runs(hashes, begin, units.width, units.gram)
                yield pa.record_batch(
                    {"doc_id": ids[first:last][found["text"]]}
                    | {name: found[name] for name in ("start", "windows", "anchor", "content")}
                )

    return run


def _pieces(units: Units):
    """Cut the wanted runs out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.filter(batch.column("runs").is_valid())
            data, offsets = arrays.text_column(wanted, "text")
            for first, last in arrays.blocks(offsets):
                near = offsets[first : last + 1]
                part = data[near[0] : near[-1]]
                hashes, begin = units.split(part, near - near[0])
                source = units.content(part, hashes)
                lists = wanted.column("runs").slice(first, last - first)
                runs = lists.flatten()
                text = np.repeat(np.arange(last - first), lists.value_lengths().to_numpy())
                starts = begin[text] + runs.field("start").to_numpy()
                ends = starts + runs.field("windows").to_numpy() + units.width - 1
                yield pa.record_batch(
                    {
                        "doc_id": wanted.column("doc_id").slice(first, last - first).take(pa.array(text)),
                        "anchor": runs.field("anchor"),
                        "content": runs.field("content"),
                        "copies": runs.field("copies"),
                        "piece": pa.array([source[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    }
                )

    return run


def _judged(judge: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]], limit: int):
    """Apply ``judge`` to whole groups of pieces that share an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_by(batches, "anchor", limit):
            table = table.combine_chunks()
            row, start, end = judge(table)
            counts = np.bincount(row, minlength=table.num_rows)
            yield pa.record_batch(
                {
                    "anchor": table.column("anchor").chunk(0),
                    "content": table.column("content").chunk(0),
                    "spans": span_lists(counts, start, end),
                }
            )

    return run


def runs_of(mask: np.ndarray, row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal ranges of consecutive marked places, as (row, start, end); places ascend within a row."""
    row, place = row[mask], place[mask]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    begin = np.flatnonzero(fresh)
    last = np.append(begin[1:], len(row)) - 1 if len(row) else begin
    return row[begin], place[begin], place[last] + 1


def _single_windows(units: Units):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = arrays.rolling(units.piece_hashes(batch.column("piece")[row].as_py()), units.width)
                same = lambda name: pa.repeat(batch.column(name)[row], len(found))
                yield pa.record_batch(
                    {name: same(name) for name in ("anchor", "content", "doc_id", "copies")}
                    | {"place": np.arange(len(found)), "window": found.view(np.int64)}
                )

    return run


def _by_single_windows(pieces: DataFrame, units: Units, earlier: bool) -> DataFrame:
    """Resolve crowded anchors by counting each window; the counts combine before the shuffle."""
    windows = pieces.mapInArrow(
        _single_windows(units), "anchor long, content long, doc_id long, copies long, place long, window long"
    )
    seen = windows.groupBy("window").agg(F.sum("copies").alias("total"), F.min("doc_id").alias("first"))
    hit = F.col("first") < F.col("doc_id") if earlier else F.col("total") > 1
    return (
        windows.join(seen, "window")
        .where(hit)
        .groupBy("anchor", "content")
        .agg(F.collect_list(F.struct(F.col("place").alias("start"), (F.col("place") + 1).alias("end"))).alias("spans"))
    )


def repeated_spans(
    docs: DataFrame,
    units: Units,
    judge: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
    earlier: bool,
    shard_bytes: int,
    crowd: int,
) -> DataFrame:
    """Spans of units covered by repeated windows: (doc_id, spans), for documents that have any.

    ``docs`` has ``doc_id`` and ``text``.  With ``earlier``, a window counts
    only if a document with a smaller id holds it too; otherwise any second
    place counts.  ``judge`` gets pieces sorted by anchor and document and
    returns the repeated windows of each as (row, first, end).
    """
    runs = stored(
        docs.mapInArrow(_runs(units), "doc_id long, start long, windows long, anchor long, content long"), "runs"
    )
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("total"),
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        (F.min("content") == F.max("content")).alias("uniform"),
    )
    repeated = F.col("first_doc") < F.col("last_doc") if earlier else F.col("total") > 1
    # Written first: a join that shares its partitions with an aggregate could not split a frequent anchor.
    anchors = stored(anchors.where(repeated).select("anchor", "first_doc", "uniform"), "anchors")
    live = stored(runs.join(anchors, "anchor"), "live")

    mixed = live.where(~F.col("uniform"))
    place = F.struct("doc_id", "start", "windows")
    variants = mixed.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    wanted = variants.groupBy(F.col("place.doc_id").alias("run_doc")).agg(
        F.collect_list(F.struct("anchor", "content", "copies", "place.start", "place.windows")).alias("runs")
    )
    pieces = stored(
        docs.join(wanted, F.col("doc_id") == F.col("run_doc"), "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(_pieces(units), "doc_id long, anchor long, content long, copies long, piece binary"),
        "pieces",
    )
    crowded = pieces.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor")
    judged = (
        pieces.join(crowded, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(_judged(judge, shard_bytes), f"anchor long, content long, spans {SPANS}")
    )
    judged = judged.unionByName(_by_single_windows(pieces.join(crowded, "anchor", "left_semi"), units, earlier))

    def span(start: Column, end: Column) -> Column:
        """Units covered by the windows [start, end) of a run."""
        begin = F.col("start").cast("long")
        return F.struct((begin + start).alias("start"), (begin + end + units.width - 1).alias("end"))

    whole = F.array(span(F.lit(0), F.col("windows")))
    found = F.transform(F.col("spans"), lambda s: span(s["start"], s["end"]))
    # Written for the same reason as the anchors: one content may have very many copies.
    own = variants.select("anchor", "content", "copies", F.col("place.doc_id").alias("least_doc"))
    own = stored(own.join(judged, ["anchor", "content"], "left"), "resolved")
    copied = F.col("doc_id") > F.col("least_doc") if earlier else F.col("copies") > 1
    certain = live.where("uniform")
    if earlier:
        certain = certain.where("doc_id > first_doc")
    return (
        certain.select("doc_id", F.explode(whole).alias("span"))
        .unionByName(
            mixed.join(own, ["anchor", "content"]).select(
                "doc_id", F.explode(F.when(copied, whole).otherwise(found)).alias("span")
            )
        )
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )
