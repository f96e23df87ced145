"""Format conversations as training text with a loss mask, and read such text back.

Turns stream through in order, so a conversation of any length needs the memory of a
few turns; each gives one row, and the rows' texts in order are the conversation's.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.chat_template import compile_template, unescape_controls, unescape_line

#: Each turn between marks; an assistant's text, without the marks, is what the model learns.
CHAT_TEMPLATE = """
{%- for message in messages -%}
{{ '<|im_start|>' + (message.role | line) + '\\n' }}
{%- if message.role == 'assistant' -%}
{% generation %}{{ message.text | controls }}{% endgeneration %}
{%- else -%}
{{ message.text | controls }}
{%- endif -%}
{{ '<|im_end|>\\n' }}
{%- endfor -%}
"""
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)

ROWS = 2000
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a bounded number of rows and characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("formatted", ""))
        if len(held) == ROWS or size > 4 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _id_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """A row for every turn: the id, ``position``, ``formatted`` text and ``loss_spans`` in it.

    Turns are ordered by number (null first), role and text, so repeated numbers or rows give
    the same result always; each row counts as a turn. A null role or text is empty. What the
    template writes before the first turn or after the last belongs to that turn's row. Spans
    are code points of ``formatted``, end exclusive. Ids are whole numbers or strings, and a null
    id is a conversation of its own; other columns are left out, whatever their names.
    """
    chosen = conversations.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_column, "role"), (text_column, "text"))))
    kind = chosen.schema[0].dataType.simpleString()
    schema = pa.schema([(id_column, _id_type(kind)), ("position", pa.int64()), ("formatted", pa.string()), ("loss_spans", SPANS)])

    def turns(name, rows: Iterable[dict], render) -> Iterator[dict]:
        held = None
        row = {id_column: name, "position": 0, "formatted": "", "loss_spans": []}
        for piece in render(messages=rows):
            if piece is None:
                if held:
                    yield held
                held, row = row, {id_column: name, "position": row["position"] + 1, "formatted": "", "loss_spans": []}
                continue
            text, marked = piece
            start = len(row["formatted"])
            row["formatted"] += text
            if marked and text:
                row["loss_spans"].append({"start": start, "end": start + len(text)})
        if held and row["formatted"]:  # what follows the last turn
            shift = len(held["formatted"])
            held["formatted"] += row["formatted"]
            held["loss_spans"] += [{k: v + shift for k, v in span.items()} for span in row["loss_spans"]]
        yield held or row

    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        by_id = groupby(_rows(batches), lambda row: row["id"])
        return _batches((row for name, rows in by_id for row in turns(name, rows, render)), schema)

    ordered = chosen.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    return ordered.mapInArrow(render_all, f"`{id_column}` {kind}, position long, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of the turns in text that the chat template wrote."""
    return [(unescape_line(role), unescape_controls(text)) for role, text in TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, and what lies under the loss mask, by count and SHA-256.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_sha256``
    the masked text without its escapes. Both grow turn by turn.
    """
    id_column = formatted.columns[0]
    kind = formatted.schema[0].dataType.simpleString()
    fields = [("n_turns", "long"), ("turns_sha256", "string"), ("loss_chars", "long"), ("loss_sha256", "string"), ("formatted_chars", "long")]
    schema = pa.schema([(id_column, _id_type(kind)), *((n, pa.int64() if k == "long" else pa.string()) for n, k in fields)])

    def digest(name, rows: Iterable[dict]) -> dict:
        n_turns = loss_chars = chars = 0
        all_turns, loss = hashlib.sha256(), hashlib.sha256()
        for row in rows:
            chars += len(row["formatted"])
            for role, text in read_turns(row["formatted"]):
                n_turns += 1
                all_turns.update(f"{role}\n{text}\n".encode())
            for span in row["loss_spans"]:
                text = unescape_controls(row["formatted"][span["start"] : span["end"]])
                loss_chars += len(text)
                loss.update(text.encode())
        return dict(zip(schema.names, (name, n_turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars)))

    def digest_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = groupby(_rows(batches), lambda row: row[id_column])
        return _batches((digest(name, rows) for name, rows in by_id), schema)

    ordered = formatted.repartition(id_column).sortWithinPartitions(id_column, "position")
    return ordered.mapInArrow(digest_all, f"`{id_column}` {kind}, " + ", ".join(f"{n} {k}" for n, k in fields))
