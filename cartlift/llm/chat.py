"""Conversations as training text, by a compiled chat template."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlift.llm.templates import compile_template, escaper
from cartlift.session import ship_package

# Strings with a meaning to the model; inside texts they are broken up.
CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"]

# A turn: its role, its text, an end mark.  Only what the assistant says is to be learnt.
TEMPLATE = (
    "<s>{% for m in messages %}[ROLE]{{ m.role | escape }}[/ROLE][INST]"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}[/INST]{% endfor %}</s>"
)
_TURN = re.compile(r"\[ROLE\](.*?)\[/ROLE\]\[INST\](.*?)\[/INST\]", re.DOTALL)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: list[str] = CONTROLS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows follow each other by
    turn, those of one turn by role and text, repeated rows as often as they occur; null roles
    and texts are empty.  ``spans`` are the parts to learn, as pairs of code point positions.
    """
    ship_package(turns.sparkSession)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, controls)
        for batch in batches:
            done = [
                render(messages=[{"role": r, "text": t} for r, t in zip(roles, texts)])
                for roles, texts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            ]
            formatted = pa.array([text for text, _ in done], pa.string())
            spans = pa.array([[list(s) for s in spans] for _, spans in done], pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([batch.column(0), formatted, spans], names=["conv_id", "formatted", "spans"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, formatted string, spans array<array<bigint>>")


def read_back(formatted: str, spans: list[list[int]]) -> tuple[list[tuple[str, str]], str]:
    """The turns (role, text) of a text made by ``TEMPLATE``, and all text to learn."""
    restore = escaper(CONTROLS)[1]
    turns = [(restore(role), restore(text)) for role, text in _TURN.findall(formatted)]
    return turns, "".join(restore(formatted[a:b]) for a, b in spans)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back, and returns digests of what was found."""
    formatted = format_conversations(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found, learnt = read_back(text, spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in found)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, learnt)]
                rows.append((len(found), digests[0], len(learnt), digests[1], len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [pa.array([r[i] for r in rows], pa.string() if i in (1, 3) else pa.int64()) for i in range(5)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["conv_id", *names])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        run,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
