"""Conversations as token sequences with a loss mask.

Each turn is assembled at the level of tokens: its texts are encoded apart
from the template, and the template's marks are reserved ids spliced between
them, so no text can produce a mark.  Where the tokens are shown as one
string, marks that stand in a text are escaped reversibly.
"""

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# A turn reads: <s>role[INST]text[/INST]</s>.
MARKS = ("<s>", "[INST]", "[/INST]", "</s>")
ASSISTANT = "assistant"

# A mark inside a text gets a backslash after its first character, and loses one when read back.
_MARK_IN_TEXT = re.compile(r"([<\[])(\\*(?:/?s>|/?INST\]))")
_ESCAPED_MARK = re.compile(r"([<\[])\\(\\*(?:/?s>|/?INST\]))")

TURNS = "conv_id long, turn long, role string, ids array<int>, loss array<boolean>"


def escape(text: str) -> str:
    return _MARK_IN_TEXT.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARK.sub(r"\1\2", text)


_MODELS: dict[str, Tokenizer] = {}


def _model(path: str) -> Tokenizer:
    if path not in _MODELS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = Tokenizer.from_file(path)
        model.encode_special_tokens = True
        _MODELS[path] = model
    return _MODELS[path]


def _assemble(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(path)
        marks = [model.get_vocab_size() + i for i in range(len(MARKS))]
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                roles = [r or "" for r in part.column("role").to_pylist()]
                texts = [t or "" for t in part.column("text").to_pylist()]
                encode = lambda items: [e.ids for e in model.encode_batch([escape(i) for i in items], add_special_tokens=False)]
                ids, loss = [], []
                for role, head, body in zip(roles, encode(roles), encode(texts)):
                    ids.append([marks[0], *head, marks[1], *body, marks[2], marks[3]])
                    # The mask is the running sum of a step up where the text begins and a step down where it ends.
                    steps = np.zeros(len(ids[-1]) + 1, np.int8)
                    if role == ASSISTANT:
                        steps[len(head) + 2] += 1
                        steps[len(head) + 2 + len(body)] -= 1
                    loss.append(np.cumsum(steps[:-1], dtype=np.int8) > 0)
                yield pa.record_batch(
                    {
                        "conv_id": part.column("conv_id").cast(pa.int64()),
                        "turn": part.column("turn").cast(pa.int64()),
                        "role": pa.array(roles, pa.string()),
                        "ids": pa.array(ids, pa.list_(pa.int32())),
                        "loss": pa.array(loss, pa.list_(pa.bool_())),
                    }
                )

    return run


def format_turns(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids and loss mask of every turn, with its place in the conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  A null role or text is empty.  Returns one row per turn:
    ``conv_id, turn, role, ids, loss`` and ``position``, the number of tokens
    before it.  Turns follow each other by number; turns with one number are
    ordered by role and tokens, and repeated rows stay.  Only texts of the
    assistant are under the loss mask.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").mapInArrow(_assemble(tokenizer_file), TURNS)
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "ids").rowsBetween(Window.unboundedPreceding, -1)
    return turns.withColumn("position", F.coalesce(F.sum(F.size("ids")).over(before), F.lit(0)).cast("long"))


def _read(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(path)
        marks = [model.get_vocab_size() + i for i in range(len(MARKS))]

        def text(ids: np.ndarray) -> str:
            return model.decode(ids.tolist(), skip_special_tokens=False)

        for batch in batches:
            formatted, roles, texts, masked = [], [], [], []
            for row in range(batch.num_rows):
                ids = batch.column("ids")[row].values.to_numpy()
                loss = batch.column("loss")[row].values.to_numpy(zero_copy_only=False)
                start, middle, end, stop = (np.flatnonzero(ids == mark)[0] for mark in marks)
                head, body = text(ids[start + 1 : middle]), text(ids[middle + 1 : end])
                formatted.append(MARKS[0] + head + MARKS[1] + body + MARKS[2] + MARKS[3])
                roles.append(unescape(head))
                texts.append(unescape(body))
                masked.append(unescape(text(ids[loss])))
            keep = ["conv_id", "position"]
            yield pa.record_batch(
                [*batch.select(keep).columns, *(pa.array(x, pa.string()) for x in (formatted, roles, texts, masked))],
                names=[*keep, "formatted", "role", "text", "loss_text"],
            )

    return run


def read_turns(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Texts back from the tokens of :func:`format_turns`.

    Returns ``conv_id, position, formatted, role, text, loss_text``:
    ``formatted`` is the turn with its marks and escapes, the others are the
    original strings, ``loss_text`` what is under the loss mask.
    """
    return turns.select("conv_id", "position", "ids", "loss").mapInArrow(
        _read(tokenizer_file), "conv_id long, position long, formatted string, role string, text string, loss_text string"
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, state, done = object(), None, []

    def close() -> None:
        if state:
            done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

    def out() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

    for batch in batches:
        columns = (batch.column(n).to_pylist() for n in ("conv_id", "role", "text", "loss_text", "formatted"))
        for conv, role, text, loss, formatted in zip(*columns):
            if state is None or conv != current:
                close()
                current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(loss)
            state[3].update(loss.encode())
            state[4] += len(formatted)
        if len(done) > 1000:
            yield out()
            done = []
    close()
    if done:
        yield out()


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Lengths and checksums of whole conversations from the rows of :func:`read_turns`.

    Rows stream through in order, so a conversation is never held in memory,
    however many turns it has.
    """
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(
            _digest,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
