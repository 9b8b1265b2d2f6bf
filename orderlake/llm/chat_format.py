"""Chat transcripts in a turn template, assembled column by column.

``<|im_start|>role`` + line end + text + ``<|im_end|>`` + line end.  Lengths of all pieces
of a batch give their offsets in one output buffer; numpy scatters headers, roles and texts
there, and the buffer becomes an Arrow column as it is.

Inside roles and texts a backslash is put into every ``<|`` (and one more into ``<\\|``),
so control strings only ever stand between turns, and reading back is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

START, END = "<|im_start|>", "<|im_end|>\n"
_SCATTERED = 16_000_000      # longer columns are copied text by text, without an index per byte


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\1\\|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escaped_roles(roles: pa.Array) -> pa.Array:
    """Roles as escaped texts on one line."""
    return escaped(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def _begins(ids: list) -> list[int]:
    return [i for i, x in enumerate(ids) if not i or x != ids[i - 1]]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after the other, and the offsets of each in them."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _put(out: np.ndarray, at: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copies text i of ``data`` to ``out`` from ``at[i]`` on."""
    if len(data) <= _SCATTERED:
        out[np.repeat(at - offsets[:-1], np.diff(offsets)) + np.arange(len(data))] = data
    else:
        for to, begin, end in zip(at.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
            out[to:to + end - begin] = data[begin:end]


def assemble(roles: pa.Array, texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, list]:
    """Formats turns; rows of the result begin at the turns ``first``.

    Also returns, per row, the spans of the assistant's escaped texts in characters.
    """
    learnt = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
    role, role_at = _bytes_of(escaped_roles(roles))
    text, text_at = _bytes_of(escaped(texts))
    header, line, footer = (np.frombuffer(s.encode(), np.uint8) for s in (START, "\n", END))
    n = len(texts)
    sizes = np.column_stack([np.full(n, len(header)), np.diff(role_at), np.ones(n, np.int64),
                             np.diff(text_at), np.full(n, len(footer))])
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    begins = ends - sizes
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for column, constant in ((0, header), (2, line), (4, footer)):
        out[begins[:, column, None] + np.arange(len(constant))] = constant
    _put(out, begins[:, 1], role, role_at)
    _put(out, begins[:, 3], text, text_at)
    rows = np.append(begins[first, 0], len(out))
    characters = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    row_of = np.searchsorted(first, np.arange(n), side="right") - 1
    origin = characters[rows[row_of]]
    spans: list = [[] for _ in first]
    for i in np.flatnonzero(learnt).tolist():
        spans[row_of[i]].append({"begin": int(characters[begins[i, 3]] - origin[i]),
                                 "end": int(characters[ends[i, 3]] - origin[i])})
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(out))
    return formatted.cast(pa.string()), spans


def format_conversations(turns: DataFrame, part_turns: int = 20_000) -> DataFrame:
    """Formats conversations with the spans that a model learns from.

    ``turns`` has conv_id, turn, role and text; turns follow ``turn``, equal ones follow
    role and text, and nulls come first.  A null role or text counts as empty.  Returns
    conv_id, part, n_turns, text, loss (begin and end character of each assistant text).
    A conversation of over ``part_turns`` turns comes in several parts, in order, that
    together are its text; so none has to fit a task's memory.  Other columns are ignored.
    """
    ordered = (turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", "role", "text"))
    kind = ordered.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, part int, n_turns long, text string, loss array<struct<begin:long,end:long>>"

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written_to, next_part = None, 0      # the conversation of the last row given out

        def rows(table: pa.Table) -> pa.RecordBatch:
            nonlocal written_to, next_part
            ids = table["conv_id"].to_pylist()
            first = np.array(_begins(ids))
            parts = [0] * len(first)
            if written_to == (ids[0],):
                parts[0] = next_part
            written_to, next_part = (ids[-1],), parts[-1] + 1
            text, loss = assemble(table["role"].combine_chunks(), table["text"].combine_chunks(), first)
            return pa.RecordBatch.from_arrays(
                [table["conv_id"].combine_chunks().take(pa.array(first)), pa.array(parts, pa.int32()),
                 pa.array(np.diff(np.append(first, len(ids)))), text,
                 pa.array(loss, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                names=["conv_id", "part", "n_turns", "text", "loss"])

        held = None                          # turns of a conversation that may go on
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            last = _begins(held["conv_id"].to_pylist())[-1] if len(held) else 0
            if len(held) - last >= part_turns:
                last = len(held)
            if last:
                yield rows(held.slice(0, last))
                held = held.slice(last)
        if held is not None and len(held):
            yield rows(held)

    return ordered.mapInArrow(assembled, schema)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The roles and texts of a formatted text, as they were before."""
    for turn in text.split(END)[:-1]:
        role, _, said = turn.removeprefix(START).partition("\n")
        yield unescaped_role(role), unescaped(said)


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, read back from their texts.

    Takes the rows of ``format_conversations`` in their order and returns, per
    conversation: conv_id, n_turns, turns_sha256 (role, line end, text, line end of each
    turn), loss_chars, loss_sha256 (the text to learn from) and formatted_chars.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None

        def result() -> dict:
            return {"conv_id": current[0], "n_turns": current[1], "turns_sha256": current[2].hexdigest(),
                    "loss_chars": current[3], "loss_sha256": current[4].hexdigest(), "formatted_chars": current[5]}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if current:
                        done.append(result())
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(row["text"]):
                    current[1] += 1
                    current[2].update(f"{role}\n{said}\n".encode())
                for span in row["loss"]:
                    learnt = unescaped(row["text"][span["begin"]:span["end"]])
                    current[3] += len(learnt)
                    current[4].update(learnt.encode())
                current[5] += len(row["text"])
            yield pa.RecordBatch.from_pylist(done, schema=out)
        if current:
            yield pa.RecordBatch.from_pylist([result()], schema=out)

    out = pa.schema([("conv_id", to_arrow_type(formatted.schema["conv_id"].dataType)), ("n_turns", pa.int64()),
                     ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                     ("formatted_chars", pa.int64())])
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long")
