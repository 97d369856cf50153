"""Conversations as token sequences for training, with a mask of what the model learns to say.

Roles and texts are encoded on their own and put together with reserved ids that
no text can produce.  So that the sequence is also safe as plain text, control
strings occurring in a role or text are escaped before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from wardflow.llm.groups import grouped

# What the reserved ids stand for in plain text, in id order from the first one after the vocabulary.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
START, SEPARATOR, END = range(3)

# Every control string begins with these two characters; a backslash between them keeps them apart.
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """The text without any control string; ``unescape`` gives it back."""
    return _OPENING.sub(r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text) if "|" in text else text


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = read_ranks(rank_file)
    special = {name: len(ranks) + i for i, name in enumerate(CONTROL)}
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def assemble(conversations: np.ndarray, turns: list[tuple[str, str]], encoding: tiktoken.Encoding, learned: str) -> tuple:
    """Ids and mask of many conversations after one another, and where each one ends.

    ``conversations`` holds the number of turns up to the end of each.
    """
    control = [np.array([encoding.n_vocab - len(CONTROL) + i], np.uint32) for i in range(len(CONTROL))]
    roles = {role: encoding.encode_to_numpy(escape(role), disallowed_special=()) for role in {r for r, _ in turns}}
    segments = []
    for role, text in turns:
        body = encoding.encode_to_numpy(escape(text), disallowed_special=())
        segments += (control[START], roles[role], control[SEPARATOR], body, control[END])
    stops = np.cumsum([0] + [len(s) for s in segments])
    # The mask rises where a learned text begins and falls where it ends.
    texts = 5 * np.flatnonzero([role == learned for role, _ in turns]) + 3
    edges = np.bincount(stops[texts], minlength=stops[-1] + 1) - np.bincount(stops[texts + 1], minlength=stops[-1] + 1)
    ids = np.concatenate(segments) if segments else np.zeros(0, np.uint32)
    return ids.astype(np.int32), np.cumsum(edges)[:-1].astype(bool), stops[5 * conversations]


def format_chats(turns: DataFrame, rank_path: str, learned: str = "assistant") -> DataFrame:
    """Token ids and loss mask of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``tokens`` and ``loss_mask`` (one entry per token, true
    for the texts of the role ``learned``).  Each turn is a start id, its role, a
    separator, its text and an end id.  A null role or text is empty.  Turns are
    ordered by number, null first, then by role and text; repeated rows are turns
    of their own.  Rows without a ``conv_id`` form one conversation, and other
    columns are ignored.  ``rank_path`` names a file of base64 tokens and ranks
    on the driver.  One conversation, as one row, is held by one task.
    """
    saved = turns.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(saved.value)
        for table, cuts in grouped(batches, "conv_id"):
            rows = list(zip(table.column("role").to_pylist(), table.column("text").to_pylist()))
            ids, mask, stops = assemble(cuts, rows, encoding, learned)
            offsets = pa.array(stops.astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "conv_id": table.column("conv_id").take(pa.array(cuts[:-1])).combine_chunks(),
                "tokens": pa.ListArray.from_arrays(offsets, pa.array(ids)),
                "loss_mask": pa.ListArray.from_arrays(offsets, pa.array(mask)),
            })

    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    together = rows.repartition("conv_id").sortWithinPartitions(*order).drop("turn")
    return together.mapInArrow(run, f"conv_id {kind}, tokens array<int>, loss_mask array<boolean>")


def read_chats(chats: DataFrame, rank_path: str) -> DataFrame:
    """What formatted conversations say: ``conv_id``, ``turns``, ``learned`` and ``formatted_chars``.

    ``turns`` has the ``role`` and ``text`` of each turn as they were given, and
    ``learned`` every text under the loss mask.  ``formatted_chars`` is the length
    of the sequence as plain text, with control strings and escapes.
    """
    saved = chats.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())
    kind = chats.schema["conv_id"].dataType.simpleString()

    def read(tokens: np.ndarray, mask: np.ndarray, encoding: tiktoken.Encoding) -> tuple:
        first = encoding.n_vocab - len(CONTROL)
        marks = np.flatnonzero(tokens >= first)
        parts = [encoding.decode_bytes(tokens[a + 1 : b].tolist()).decode() for a, b in zip(marks[:-1], marks[1:])]
        chars = sum(map(len, parts)) + sum(len(CONTROL[i - first]) for i in tokens[marks].tolist())
        turns = [{"role": unescape(r), "text": unescape(t)} for r, t in zip(parts[::3], parts[1::3])]
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        learned = [unescape(encoding.decode_bytes(tokens[a:b].tolist()).decode()) for a, b in zip(edges[::2], edges[1::2])]
        return turns, learned, chars

    schema = f"conv_id {kind}, turns array<struct<role:string,text:string>>, learned array<string>, formatted_chars long"
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(saved.value)
        for batch in batches:
            tokens, masks = batch.column("tokens"), batch.column("loss_mask")
            ids, flags = tokens.flatten().to_numpy(), masks.flatten().to_numpy(zero_copy_only=False)
            stops = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
            rows = [read(ids[a:b], flags[a:b], encoding) for a, b in zip(stops[:-1], stops[1:])]
            turns, learned, chars = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch.column("conv_id"), "turns": pa.array(turns, pa.list_(turn)),
                "learned": pa.array(learned, pa.list_(pa.string())), "formatted_chars": pa.array(chars, pa.int64()),
            })

    return chats.select("conv_id", "tokens", "loss_mask").mapInArrow(run, schema)
