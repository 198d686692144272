"""Conversations as training text with a loss mask aligned to tokens.

Every turn is rendered as ``<|start|>role<|text|>text<|end|>``. The three marks are single tokens
of their own, and texts can't contain them: a backslash is put between ``<`` and ``|`` there (one
more, if backslashes stand there already), and taken out again on reading. The whole conversation
is encoded once, with the place of every token in the text; tokens that lie in a text to be learned
are found by binary search in the sorted spans of those texts.
"""

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from candlekit.llm.batches import ship_package

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
LEARNED_ROLES = ("assistant",)

_TO_ESCAPE = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text):
    return _TO_ESCAPE.sub(r"<\\\1|", text)


def unescape(text):
    return _ESCAPED.sub(r"<\1|", text)


def render(turns, learned_roles=LEARNED_ROLES):
    """The text of a conversation given as (role, text) pairs, and the sorted spans of texts to be learned."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        at += len(head)
        if role in learned_roles and body:
            spans.append((at, at + len(body)))
        parts += head, body, END
        at += len(body) + len(END)
    return "".join(parts), np.array(spans, "i8").reshape(-1, 2)


def read_turns(rendered):
    """The (role, text) pairs of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(rendered)]


@lru_cache(maxsize=2)
def marked_tokenizer(path):
    """The vocabulary with the three marks added behind its last id."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False, special=True) for mark in (START, TEXT, END)])
    return tokenizer


def mask(offsets, spans):
    """Which tokens overlap a span. ``offsets`` are the tokens' (start, end) places, both lists ascending."""
    offsets = np.array(offsets, "i8").reshape(-1, 2)
    if not len(spans):
        return np.zeros(len(offsets), bool)
    nearest = np.searchsorted(spans[:, 1], offsets[:, 0], side="right")
    inside = nearest < len(spans)
    return inside & (spans[np.where(inside, nearest, 0), 0] < offsets[:, 1])


def learned_texts(ids, under_loss, tokenizer):
    """The texts under the mask, decoded from the ids alone; each unbroken run of tokens is one text."""
    ids, under_loss = np.asarray(ids), np.asarray(under_loss, bool)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], under_loss, [False]])))
    return [unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False)) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def format_conversations(turns, tokenizer_path, learned_roles=LEARNED_ROLES):
    """One row per conversation: conv_id, n_turns, text, input_ids and loss_mask.

    ``turns`` has columns conv_id, turn, role and text; others are ignored. Turns are ordered by
    number, then role and text, nulls first. A null role or text counts as empty, repeated rows are repeated turns,
    and rows without a conv_id form one conversation. Each task holds one conversation at a time.
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "text", "input_ids", "loss_mask"]

    def encode(found, id_type):
        tokenizer = marked_tokenizer(tokenizer_path)
        rendered = [render(turns, learned_roles) for _, turns in found]
        coded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
        return pa.RecordBatch.from_arrays([
            pa.array([c for c, _ in found], id_type), pa.array([len(t) for _, t in found], pa.int64()), pa.array([t for t, _ in rendered]),
            pa.array([c.ids for c in coded], pa.list_(pa.int32())),
            pa.array([mask(c.offsets, spans) for c, (_, spans) in zip(coded, rendered, strict=True)], pa.list_(pa.bool_()))], names)

    def run(batches):
        found, size, id_type = [], 0, None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
                if not found or found[-1][0] != conv_id:
                    if size > 1 << 20:
                        yield encode(found, id_type)
                        found, size = [], 0
                    found.append((conv_id, []))
                found[-1][1].append((role, text))
                size += len(text)
        if found:
            yield encode(found, id_type)

    return ordered.mapInArrow(run, f"conv_id {kind}, n_turns long, text string, input_ids array<int>, loss_mask array<boolean>")


def digests(formatted, tokenizer_path):
    """Checksums of what formatted conversations hold, read back from their text, ids and mask.

    turns_sha256 covers each turn's role and text, a line end after both; loss_chars and loss_sha256
    cover the texts under the mask; formatted_chars is the length of the rendered text.
    """
    ship_package(formatted.sparkSession)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches):
        for batch in batches:
            found = []
            for text, ids, under_loss in zip(*(batch.column(c) for c in ("text", "input_ids", "loss_mask")), strict=True):
                turns = read_turns(text.as_py())
                learned = "".join(learned_texts(ids.values.to_numpy(), under_loss.values.to_numpy(zero_copy_only=False), marked_tokenizer(tokenizer_path)))
                found.append((len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned), digest(learned), len(text.as_py())))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*found, strict=True) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, columns, kinds)], names)

    return formatted.mapInArrow(run, schema)
