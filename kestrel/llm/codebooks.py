"""Compression of vectors to a few bytes: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are fitted to all vectors in whole numbers, so results are exact and do not depend on how rows are spread. Most parts keep
their entry from one round to the next. To know which without measuring again, every part keeps bounds on its distances, stamped with the round
that they were measured in, and all codebooks since the first are kept. A bound is moved by how far entries lie from where they stood in that
round: the length of the sum of their steps, which is at most the sum of the lengths. Only parts whose bounds overlap are compared with all entries again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from kestrel.session import run_folder
from kestrel.sources.warehouse import remove_own, stage

# What each part of a vector remembers: its entry, the round of the last comparison, and then its distance to that entry and to the next one.
PART = np.dtype([("code", "u1"), ("stamp", "u1"), ("own", "<f4"), ("next", "<f4")])
ROWS = 4096


def complete(vector: str) -> Column:
    """Whether a vector is there and holds neither null nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of equal size as binary values."""
    size = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def displacements(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the entries of the last codebooks lie from where they stood in each round (round, part, entry).

    The second array holds, for each entry, the farthest of all others.
    """
    moved = np.sqrt(((history[-1] - history).astype(np.float64) ** 2).sum(axis=3))
    others = np.zeros_like(moved)
    if moved.shape[2] > 1:
        top = np.argsort(moved, axis=2)
        most = np.take_along_axis(moved, top[:, :, -1:], axis=2)
        second = np.take_along_axis(moved, top[:, :, -2:-1], axis=2)
        others = np.where(np.arange(moved.shape[2]) == top[:, :, -1:], second, most)
    return moved, others


def assign(points: np.ndarray, known: np.ndarray | None, history: np.ndarray) -> tuple[np.ndarray, int]:
    """Nearest entries of the last codebooks for points (row, part, position), and the number of parts that were compared with all entries.

    ``known`` is what an earlier call returned for the same points, when the history was shorter. Of equally near entries the first is taken.
    """
    rows, parts, _ = points.shape
    now = len(history) - 1
    if known is None:
        out, unsure = np.zeros((rows, parts), dtype=PART), np.ones((rows, parts), dtype=bool)
    else:
        out = known.copy()
        moved, others = displacements(history)
        place = (known["stamp"], np.arange(parts)[None, :], known["code"])
        # The margin covers the rounding of all terms.
        unsure = (known["own"] + moved[place]) * (1 + 1e-9) + 1e-6 >= known["next"] - others[place]
    for part in range(parts):
        row = np.flatnonzero(unsure[:, part])
        if not len(row):
            continue
        apart = points[row, part][:, None, :] - history[-1][part]
        squares = np.einsum("ijk,ijk->ij", apart, apart)
        nearest = squares.argmin(axis=1)
        own = squares[np.arange(len(row)), nearest]
        squares[np.arange(len(row)), nearest] = np.iinfo(np.int64).max
        found = out[:, part]
        found["code"][row], found["stamp"][row] = nearest, now
        found["own"][row] = np.nextafter(np.sqrt(own).astype(np.float32), np.float32(np.inf))
        found["next"][row] = np.nextafter(np.sqrt(squares.min(axis=1)).astype(np.float32), np.float32(0))
    return out, int(unsure.sum())


def _points(column: pa.Array, parts: int, width: int) -> np.ndarray:
    if not (column.value_lengths().to_numpy() == parts * width).all():
        raise ValueError(f"all vectors must have {parts * width} components")
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)


def compress(vectors: DataFrame, columns: list[str], parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
             id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to vectors and encode them.

    Components are multiplied by ``scale`` and rounded down to whole numbers, which must fit 28 bits. Vectors are cut into equal ``parts``; each part's
    codebook starts with that part of the first vectors by id, and in every round becomes the means, rounded down, of the parts nearest to
    its entries. An entry without parts stays.

    Returns the encoded rows and the final codebooks (part, entry, position). Rows have the named ``columns``, ``code`` (one byte a part) and ``error``
    (squared distance to the entries, in whole units). Vectors that are null or hold null or non-finite components are left out; rows that
    repeat an id count by themselves, and rows without an id come last. With fewer vectors than ``entries`` there are fewer entries.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "codebooks")
    whole = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * scale).cast("int"))
    source = vectors.where(complete(vector_column)).select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), whole.alias("vector"), F.lit(None).cast("binary").alias("known"))
    first = (vectors.where(complete(vector_column)).select(F.col(id_column).alias("id"), whole.alias("vector"))
             .orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect())
    dimensions = len(first[0].vector) if first else parts
    if dimensions % parts:
        raise ValueError(f"vectors of {dimensions} components can't be cut into {parts} equal parts")
    width = dimensions // parts
    start = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    history = start[None]

    def batches_of(batches: Iterator[pa.RecordBatch], history: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                points = _points(rows.column(1), parts, width)
                if np.abs(points).max(initial=0) >= 1 << 27:
                    raise ValueError("a component is too large for the scale")
                known = None
                if not rows.column(2).null_count:
                    known = np.frombuffer(b"".join(rows.column(2).to_pylist()), dtype=PART).reshape(-1, parts)
                yield rows, points, assign(points, known, history)[0]

    def step(history: np.ndarray):
        def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows with what they know now, and at the end one row with the sums and sizes of all entries' parts."""
            sums = np.zeros((parts, len(first), width + 1), dtype=np.int64)
            kind = None
            for rows, points, known in batches_of(batches, history):
                for part in range(parts):
                    np.add.at(sums[part, :, :width], known["code"][:, part], points[:, part])
                    sums[part, :, width] += np.bincount(known["code"][:, part], minlength=len(first))
                kind = rows.schema
                none = pa.nulls(len(points), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), _binary(known), none], ["row", "vector", "known", "sums"])
            if kind is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, kind.field(0).type), pa.nulls(1, kind.field(1).type), pa.nulls(1, pa.binary()),
                     pa.array([sums.ravel()], pa.list_(pa.int64()))], ["row", "vector", "known", "sums"])
        return moved

    schema = StructType([*(StructField(f.name, f.dataType) for f in source.schema), StructField("sums", ArrayType(LongType()))])
    state, written = source, []
    for number in range(rounds if first else 0):
        table = stage(state.mapInArrow(step(history), schema), f"{folder}/{number}")
        written.append(f"{folder}/{number}")
        if number:
            remove_own(spark, written[number - 1])
        totals = np.zeros(parts * len(first) * (width + 1), dtype=np.int64)
        for place, total in (table.where("sums is not null").select(F.posexplode("sums").alias("place", "value"))
                             .groupBy("place").agg(F.sum("value")).collect()):
            totals[place] = total
        totals = totals.reshape(parts, len(first), width + 1)
        size = totals[:, :, width:]
        means = np.where(size > 0, totals[:, :, :width] // np.maximum(size, 1), history[-1])
        history = np.concatenate([history, means[None]])
        state = table.where("sums is null").select("row", "vector", "known")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points, known in batches_of(batches, history):
            apart = points - history[-1][np.arange(parts)[None, :], known["code"]]
            error = np.einsum("ijk,ijk->i", apart, apart)
            yield pa.RecordBatch.from_arrays([rows.column(0), _binary(known["code"]), pa.array(error)], ["row", "code", "error"])

    kind = source.select("row").schema.add("code", "binary").add("error", "long")
    return state.mapInArrow(encoded, kind).select("row.*", "code", "error"), history[-1]


def restore(coded: DataFrame, codebooks: np.ndarray, scale: int = 4096) -> DataFrame:
    """Add ``restored``, the vector that a ``code`` stands for."""
    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = codebooks.shape
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(-1, parts)
            values = codebooks[np.arange(parts)[None, :], codes].reshape(-1) / scale
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * parts * width
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                                             [*batch.schema.names, "restored"])

    return coded.mapInArrow(looked_up, StructType([*coded.schema, StructField("restored", ArrayType(DoubleType()))]))
