"""Conversations as training text with a loss mask aligned to tokens.

A conversation is rendered as a whole, encoded once with character offsets, and the spans of the
assistant's texts are intersected with the token spans by binary search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)


def escaped(text: str) -> str:
    """``text`` without control strings: one more backslash stands in every ``<|``, ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parsed(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in TURN.findall(formatted)]


def overlapping(spans: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which tokens share a character with any span.  Both are sorted (start, end) rows; spans are disjoint."""
    if not len(spans):
        return np.zeros(len(offsets), bool)
    first = np.searchsorted(spans[:, 1], offsets[:, 0], "right")  # the first span that ends after the token's start
    start = np.append(spans[:, 0], np.iinfo(np.int64).max)[first]
    return (start < offsets[:, 1]) & (offsets[:, 0] < offsets[:, 1])


def loss_texts(formatted: str, offsets: np.ndarray, mask: np.ndarray) -> list[str]:
    """The stretches of text under the mask, unescaped; the tokens of one character count once."""
    out, begin, end = [], None, None
    for a, b in offsets[mask].tolist():
        if begin is not None and a <= end:
            end = max(end, b)
            continue
        if begin is not None:
            out.append(unescaped(formatted[begin:end]))
        begin, end = a, b
    return out if begin is None else [*out, unescaped(formatted[begin:end])]


def formatted_chats(turns: DataFrame, tokenizer: str, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``ids``, ``starts``, ``ends``, ``mask``.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``; null roles and texts count as empty, and
    turns with equal numbers are ordered by role and text.  ``ids`` are the token ids, ``starts`` and
    ``ends`` their character offsets in ``formatted``, and ``mask`` is true for tokens to learn from.
    ``tokenizer`` is the path of a byte-level tokenizer file, to which the control strings are added.
    Rows reach a task sorted, so it holds one conversation at a time.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(tokenizer)
        model.add_special_tokens([START, SEPARATOR, END])
        names = ["conv_id", "formatted", "ids", "starts", "ends", "mask"]
        kinds = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.bool_())]

        def written(chats: list[tuple]) -> pa.RecordBatch:
            out = []
            for (conv_id, text, spans), code in zip(chats, model.encode_batch([c[1] for c in chats], add_special_tokens=False)):
                offsets = np.array(code.offsets, np.int64).reshape(-1, 2)
                # a token's own offsets may leave out the space before it
                offsets[1:, 0] = np.minimum(offsets[1:, 0], np.maximum(offsets[:-1, 1], 0))
                mask = overlapping(np.array(spans, np.int64).reshape(-1, 2), offsets)
                out.append((conv_id, text, code.ids, offsets[:, 0], offsets[:, 1], mask))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        ready, size, now, parts, spans, at = [], 0, None, [], [], 0
        for batch in batches:
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if parts and conv_id != now:
                    ready.append((now, "".join(parts), spans))
                    size, parts, spans, at = size + at, [], [], 0
                    if size > 1_000_000:
                        yield written(ready)
                        ready, size = [], 0
                now = conv_id
                head, body = f"{START}{escaped(role)}{SEPARATOR}", escaped(text)
                parts += [head, body, END]
                if role == trained_role and body:
                    spans.append((at + len(head), at + len(head) + len(body)))
                at += len(head) + len(body) + len(END)
        if parts:
            yield written([*ready, (now, "".join(parts), spans)])

    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.select("conv_id", "turn", empty("role"), empty("text")).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return rows.mapInArrow(render, "conv_id long, formatted string, ids array<int>, starts array<int>, ends array<int>, mask array<boolean>")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What :func:`formatted_chats` returned, read back: counts and SHA-256 digests per conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of every parsed turn; ``loss_sha256``
    all text under the loss mask, with nothing between the stretches.
    """
    import hashlib

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            if batch.num_rows:
                out = []
                for row in batch.to_pylist():
                    text, turns = row["formatted"], parsed(row["formatted"])
                    offsets = np.array([row["starts"], row["ends"]], np.int64).T.reshape(-1, 2)
                    loss = "".join(loss_texts(text, offsets, np.array(row["mask"], bool)))
                    out.append((row["conv_id"], len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(text)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) if any(x is not None for x in c) else pa.array(c, pa.int64()) for c in zip(*out)],
                    ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chats.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
