"""Vector compression by product quantisation, in whole numbers.

Vectors are cut into parts, and every part is replaced by the index of the nearest entry of
its position's codebook.  The codebooks come from Lloyd's rounds that look at active entries
only: a part whose entry has not moved keeps its exact distance and is compared with the
entries that have moved; any other part is compared with all.  Both ways give the nearest
entry with the lowest index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlake.llm.working import written


@dataclass(frozen=True)
class Codebooks:
    """entries[part, entry]: whole numbers; moved[part, entry]: changed in the last round."""
    entries: np.ndarray
    moved: np.ndarray

    def flat(self) -> list[int]:
        """All components by part, entry and position within the part."""
        return self.entries.ravel().tolist()


def whole_vectors(vectors: DataFrame, vector_col: str, keep: list[str], scale: int) -> DataFrame:
    """row (a struct of the kept columns) and vector: floor(scale * x) of every component."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return (vectors.where(x.isNotNull() & finite)
            .select(F.struct(*keep).alias("row"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")))


def _as_parts(column: pa.Array, parts: int, part_size: int) -> np.ndarray:
    """(rows, parts, part_size) numbers of a list column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths != parts * part_size).any():
        raise ValueError(f"all vectors must have {parts * part_size} components, as the first one has")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, parts, part_size)


def _nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry of each row; exact, ties to the lower index."""
    peak = max(-int(x.min()), int(x.max()), -int(entries.min()), int(entries.max()))
    bound = x.shape[1] * (2 * peak) ** 2
    if bound >= 1 << 63:
        raise ValueError(f"components of {peak} are too large for 64-bit distances")
    # Doubles hold every whole number up to 2**53, and multiply faster.
    kind = np.float64 if bound < 1 << 53 else np.int64
    a, b = x.astype(kind), entries.astype(kind)
    distance = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    index = distance.argmin(1)
    return index, distance[np.arange(len(x)), index].astype(np.int64)


def reassigned(x: np.ndarray, code: np.ndarray, distance: np.ndarray, entries: np.ndarray,
               moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entries after some have moved, from the ones before with their distances."""
    code, distance = code.copy(), distance.copy()
    lost = moved[code]
    if lost.any():
        code[lost], distance[lost] = _nearest(x[lost], entries)
    active = np.flatnonzero(moved)
    held = np.flatnonzero(~lost)
    if len(active) and len(held):
        index, near = _nearest(x[held], entries[active])
        index = active[index]
        better = (near < distance[held]) | ((near == distance[held]) & (index < code[held]))
        code[held[better]], distance[held[better]] = index[better], near[better]
    return code, distance


def _assigned(rows: DataFrame, books: Codebooks) -> DataFrame:
    """The rows with codes and exact distances under the given codebooks."""
    parts, _, part_size = books.entries.shape
    shared = rows.sparkSession.sparkContext.broadcast(books)
    seen = "codes" in rows.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, moved = shared.value.entries, shared.value.moved
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _as_parts(batch["vector"], parts, part_size)
            codes, distances = np.empty((2, len(x), parts), np.int64)
            if seen:
                old_codes = _as_parts(batch["codes"], parts, 1)
                old_distances = _as_parts(batch["distances"], parts, 1)
            for p in range(parts):
                codes[:, p], distances[:, p] = (
                    reassigned(x[:, p], old_codes[:, p, 0].astype(np.int64), old_distances[:, p, 0], entries[p], moved[p])
                    if seen else _nearest(x[:, p], entries[p]))
            ends = np.arange(0, len(x) * parts + 1, parts, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["vector"],
                 pa.ListArray.from_arrays(ends, pa.array(codes.ravel().astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(distances.ravel()))],
                ["row", "vector", "codes", "distances"])

    fields = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("row", "vector"))
    return (rows.select("row", "vector", *(["codes", "distances"] if seen else []))
            .mapInArrow(assign, f"{fields}, codes array<int>, distances array<long>"))


def _moved_to_means(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry replaced by the floored mean of its parts; unused entries stay."""
    parts, n_entries, part_size = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((parts, n_entries), np.int64)
        total = np.zeros((parts, n_entries, part_size), np.int64)
        for batch in batches:
            x = _as_parts(batch["vector"], parts, part_size)
            codes = _as_parts(batch["codes"], parts, 1)[:, :, 0]
            for p in range(parts):
                count[p] += np.bincount(codes[:, p], minlength=n_entries)
                np.add.at(total[p], codes[:, p], x[:, p])
        part, entry = np.nonzero(count)
        sums = total[part, entry]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]),
             pa.ListArray.from_arrays(np.arange(0, sums.size + 1, part_size, dtype=np.int32), pa.array(sums.ravel()))],
            ["part", "entry", "n", "total"])

    partial = (rows.select("vector", "codes").mapInArrow(add_up, "part long, entry long, n long, total array<long>")
               .select("part", "entry", "n", F.posexplode("total").alias("at", "x")))
    # One row for each component of a codebook, however many vectors there are.
    sums = partial.groupBy("part", "entry", "at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x"),
                                                      F.sum("n").alias("n")).collect()
    entries = books.entries.copy()
    for row in sums:
        entries[row["part"], row["entry"], row["at"]] = int(row["x"]) // row["n"]
    return Codebooks(entries, (entries != books.entries).any(2))


def compressed(vectors: DataFrame, parts: int = 4, n_entries: int = 256, rounds: int = 4, scale: int = 1024,
               id_col: str = "vec_id", vector_col: str = "embedding",
               keep: tuple[str, ...] = ()) -> tuple[DataFrame, Codebooks]:
    """The vectors as codes, and the codebooks that read them.

    Returns row (a struct of the id and the columns named in ``keep``), vector (components as
    floor(scale * x)), codes (one index per part) and distances (squared, one per part).
    Codebooks start from the ``n_entries`` smallest ids, ties by the vector itself; with fewer
    vectors they are shorter.  A vector that is null or holds a null, an infinity or a NaN is
    left out.  Repeated rows count each time.  An empty table gives an empty result and
    codebooks without entries.  Vectors of unequal length, of a length that ``parts`` does not
    divide, or too large for exact distances raise an error.  Other columns are ignored.
    """
    rows = whole_vectors(vectors, vector_col, [id_col, *keep], scale)
    first = [r["vector"] for r in rows.orderBy(F.asc_nulls_last(F.col("row")[id_col]), "vector").limit(n_entries).collect()]
    size = len(first[0]) if first else parts
    if size == 0 or size % parts or any(len(v) != size for v in first):
        raise ValueError(f"vectors must have equal lengths that {parts} divides")
    entries = np.array(first, np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    books = Codebooks(entries, np.ones(entries.shape[:2], bool))
    for _ in range(rounds):
        rows = written(_assigned(rows, books), "vector-codes")
        books = _moved_to_means(rows, books)
    return written(_assigned(rows, books), "vector-codes"), books
