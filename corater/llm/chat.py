"""Chat formatting that is proven by reading it back.

Each turn is rendered and parsed again. If the parser does not return exactly the
role and text that went in, conflicting content is escaped and the turn is rendered
anew. Rendered turns follow one another without separators, so a conversation's
training text is the plain concatenation of its turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.common import type_of

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = re.compile(r"<(\\*)\|(im_start|im_end)\|>")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every control string, also into those that have some already."""
    return _CONTROL.sub(r"<\\\1|\2|>", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: f"<{m[1][1:]}|{m[2]}|>", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """The turns of a formatted text: role, text, and where the text stands; None if malformed."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found or START in found[1] or END in found[1] or START in found[2]:
            return None
        turns.append((_unescape_role(found[1]), unescape(found[2]), found.start(2), found.end(2)))
        at = found.end()
    return turns


def render(role: str, text: str) -> str:
    """Format one turn, escaping no more than is needed to read it back."""
    for shown_role, shown_text in ((role, text), (role, escape(text)), (_escape_role(role), text), (_escape_role(role), escape(text))):
        formatted = f"{START}{shown_role}\n{shown_text}{END}\n"
        turns = parse(formatted)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return formatted
    raise ValueError(f"no reversible form of a turn of {role!r}")


def format_turns(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format every turn: its id, ``turn``, ``formatted`` text and, for the trained role, the loss mask.

    ``loss_start`` and ``loss_end`` are the code points of ``formatted`` that the loss
    covers; other roles have null there. Null roles and texts count as empty. Each
    input row gives one turn, so repeated rows are repeated turns. Other columns are
    ignored. Ordered by ``turn``, then ``formatted``, a conversation's turns join to
    its training text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, starts, ends = [], [], []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                formatted.append(render(role, text))
                _, _, start, end = parse(formatted[-1])[0]
                starts.append(start if role == trained_role else None)
                ends.append(end if role == trained_role else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(formatted, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

    empty = F.lit("")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return rows.mapInArrow(
        run, f"conv_id {type_of(rows, 'conv_id')}, turn {type_of(rows, 'turn')}, formatted string, loss_start long, loss_end long"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the ordered turns of each conversation; only running digests are held."""
    current = None  # conversation, turns, digest, loss characters, loss digest, formatted characters

    def emit(rows):
        columns = list(zip(*rows))
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    def closed():
        conversation, turns, digest, loss, loss_digest, chars = current
        return conversation, turns, digest.hexdigest(), loss, loss_digest.hexdigest(), chars

    for batch in batches:
        kind, done = batch.column(0).type, []
        for conversation, _, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current[0] != conversation:
                if current:
                    done.append(closed())
                current = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _, _ in parse(formatted):
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
            if start is not None:
                trained = unescape(formatted[start:end])
                current[3] += len(trained)
                current[4].update(trained.encode())
            current[5] += len(formatted)
        if done:
            yield emit(done)
    if current:
        yield emit([closed()])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and digest what the formatted text gives back.

    Returns per conversation ``n_turns``, ``turns_sha256`` (of role, line end, text and
    line end of each turn), ``loss_chars`` and ``loss_sha256`` (of the text under the
    loss mask) and ``formatted_chars``.
    """
    turns = format_turns(conversations)
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .mapInArrow(
            _digests,
            f"conv_id {type_of(turns, 'conv_id')}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
