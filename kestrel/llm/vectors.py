"""Near-duplicate embeddings: learned binary codes, Hamming tables on parts of the codes, exact cosine last.

A rotation of the vectors is learned so that the signs of the rotated coordinates keep as much as possible of their direction
(iterative quantisation). Vectors whose codes agree on all bits of one table meet in one of its buckets, and
their cosine is then computed from the original values in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.streams import group_bounds, sorted_groups
from kestrel.session import run_folder
from kestrel.sources.warehouse import stage

# Rows of a bucket that are compared at once; larger buckets are compared block by block.
BLOCK = 1024
BUCKET_ROWS = 256


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection (dimensions x bits) whose signs quantise the unit vectors of ``sample`` with least error."""
    centre = sample.mean(axis=0)
    _, axes = np.linalg.eigh((sample - centre).T @ (sample - centre))  # ascending variance
    principal = axes[:, ::-1][:, :bits]
    points = (sample - centre) @ principal
    turn, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(bits, bits)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(points @ turn >= 0, 1.0, -1.0).T @ points)
        turn = (left @ right).T
    return centre, principal @ turn


def pairs_at(threshold: float, units: np.ndarray, centre: np.ndarray, rotation: np.ndarray, pairs: int = 4000) -> list[np.ndarray]:
    """The code bits in which vectors differ from invented neighbours at a cosine of exactly ``threshold``.

    Centring widens the angles between vectors that share a common direction, so the agreement of codes is measured and not derived from
    the cosine. One set of neighbours lies in any direction, the other in directions in which the vectors themselves differ.
    """
    draw = np.random.default_rng(11)
    near = units[draw.integers(len(units), size=pairs)]
    place = np.uint64(1) << np.arange(rotation.shape[1], dtype=np.uint64)
    out = []
    for away in (draw.normal(size=near.shape), near[draw.permutation(pairs)] - near[draw.permutation(pairs)]):
        away -= (away * near).sum(axis=1, keepdims=True) * near
        size = np.linalg.norm(away, axis=1, keepdims=True)
        other = threshold * near + math.sqrt(max(1 - threshold ** 2, 0.0)) * away / np.maximum(size, 1e-12)
        differ = ((near - centre) @ rotation >= 0) != ((other - centre) @ rotation >= 0)
        out.append((differ * place).sum(axis=1, dtype=np.uint64)[size[:, 0] > 1e-9])
    return [x for x in out if len(x)]


def plan_tables(rows: int, bits: int, differing: list[np.ndarray], recall: float) -> list[int]:
    """Bit masks of the tables: as many as find the share ``recall`` of each set of pairs, given by the bits in which their codes differ.

    Only half as many of the invented pairs may be missed, as real ones can lie somewhat worse.
    Wide masks make small buckets but need more tables; the width with the least work is taken. If no width is worth its tables,
    a single mask without bits compares all vectors with each other.
    """
    widest = min(bits, max(8, round(math.log2(max(rows, 1) / BUCKET_ROWS))) if rows > BUCKET_ROWS else 4)
    best, least = [0], 1 + rows / BUCKET_ROWS
    for width in range(widest, 0, -1):
        work = 1 + rows / 2 ** width / BUCKET_ROWS
        masks, missed, draw = [], differing, np.random.default_rng(9)
        while (len(masks) < bits // width or any(len(m) > (1 - recall) / 2 * len(d) for m, d in zip(missed, differing))) and len(masks) * work < least:
            if len(masks) % (bits // width) == 0:
                order = draw.permutation(bits)
            at = len(masks) % (bits // width) * width
            masks.append(sum(1 << int(b) for b in order[at:at + width]))
            missed = [m[(m & np.uint64(masks[-1])) != 0] for m in missed]
        if len(masks) * work < least:
            best, least = masks, len(masks) * work
    return best


def unit_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of an array column as unit vectors in double precision, and which rows have a direction.

    Null, zero, incomplete, non-finite and differently sized vectors have none.
    """
    out = np.zeros((len(column), dimensions))
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    fits = np.flatnonzero(sizes == dimensions)
    if len(fits):
        values = column.take(pa.array(fits)).flatten().cast(pa.float64()).fill_null(math.nan)
        out[fits] = values.to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    largest = np.abs(out).max(axis=1, initial=0.0)
    good = np.isfinite(largest) & (largest > 0)
    out[~good] = 0.0
    out[good] /= largest[good, None]
    out[good] /= np.linalg.norm(out[good], axis=1, keepdims=True)
    return out, good


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches through links."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.99, sample_rows: int = 20_000,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more and group them.

    Returns one row per input row: the id column, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable through links, its own included) and ``kept`` (whether that is the row's own id). Vectors without a direction, or of another
    size than most of the sample, link with nothing. Every link reported has the cosine; ``recall`` is the
    expected share found of the links right at the threshold, closer ones are found more surely. The rotation is learned on
    ``sample_rows`` vectors at most, chosen by a hash of the id; all vectors are indexed and compared. Rows that repeat an id are counted as
    separate vectors and each get the sum of their links; rows without an id get no links.

    Equal vectors are compared once for all. A bucket is compared in blocks, which yield a count for each vector and one
    link to the root of its local group, never the list of pairs.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vectors")
    source = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    sample = source.where("id is not null and vector is not null").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    column = sample.column("vector").combine_chunks()
    sizes = np.bincount(column.value_lengths().to_numpy(zero_copy_only=False)) if len(column) else np.array([1])
    dimensions = max(int(sizes[1:].argmax()) + 1 if len(sizes) > 1 else 1, 1)
    units, good = unit_vectors(column, dimensions)
    bits = min(64, dimensions)
    points = units[good] if good.any() else np.eye(dimensions)
    centre, rotation = learn_rotation(points, bits)
    masks = np.array(plan_tables(vectors.count(), bits, pairs_at(threshold, points, centre, rotation), recall), dtype=np.uint64)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.uint64(1) << np.arange(bits, dtype=np.uint64)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                units, good = unit_vectors(part.column(1), dimensions)
                codes = (((units - centre) @ rotation >= 0) * place).sum(axis=1, dtype=np.uint64)
                raw = units.tobytes()
                step = 8 * dimensions
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(codes.view(np.int64)),
                     pa.array([raw[i * step:(i + 1) * step] if ok else None for i, ok in enumerate(good)], pa.binary())],
                    ["id", "code", "unit"])

    rows = stage(source.mapInArrow(coded, "id bigint, code bigint, unit binary")
                 .withColumn("print", F.struct(F.xxhash64("unit").alias("a"), F.xxhash64(F.lit(1), "unit").alias("b"))),
                 f"{folder}/coded")
    classes = stage(rows.where("id is not null and unit is not null").groupBy("print", "code")
                    .agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("copies"), F.any_value("unit").alias("unit")),
                    f"{folder}/classes")
    keys = F.array(*[F.struct(F.lit(t).alias("table"), F.col("code").bitwiseAND(F.lit(int(m.view(np.int64)))).alias("key"))
                     for t, m in enumerate(masks)])
    slots = classes.select("class", F.explode(keys).alias("slot")).select("class", "slot.*")
    crowds = (slots.groupBy("table", "key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
              .select("table", "key", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks")))
    # In a bucket of several blocks every vector goes to each pair of blocks that holds its own.
    block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    met = (classes.select("class", "code", "copies", "unit", F.explode(keys).alias("slot")).select("*", "slot.*").drop("slot")
           .join(crowds, ["table", "key"]).withColumn("block", block)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("table", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                   "class", "code", "copies", "block", "unit"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, 4, BLOCK):
            at = group_bounds(table, 4)
            tables, low, high, ids, codes, copies, blocks = (
                table.column(c).to_numpy() for c in ("table", "low", "high", "class", "code", "copies", "block"))
            unit = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(-1, dimensions)
            found: list[list[np.ndarray]] = [[], [], []]
            for a, b in zip(at, at[1:]):
                if b - a < 2:
                    continue
                linked = unit[a:b] @ unit[a:b].T >= threshold
                np.fill_diagonal(linked, False)
                if low[a] != high[a]:
                    linked &= blocks[a:b, None] != blocks[None, a:b]
                one, two = np.nonzero(linked)
                if not len(one):
                    continue
                differ = (codes[a:b][one] ^ codes[a:b][two]).view(np.uint64)
                first = np.ones(len(one), dtype=bool)
                for mask in masks[:tables[a]]:  # a pair counts in the first table where it meets
                    first &= (differ & mask) != 0
                number = np.bincount(one[first], weights=copies[a:b][two[first]], minlength=b - a).astype(np.int64)
                root = _roots(linked)
                some = np.flatnonzero((number > 0) | (root != np.arange(b - a)))
                for values, kept in zip(found, (ids[a:b][some], number[some], ids[a:b][root[some]])):
                    values.append(kept)
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["class", "links", "root"])

    group = ["table", "key", "low", "high"]
    links = stage(met.repartition(*group).sortWithinPartitions(*group)
                  .mapInArrow(compared, "class bigint, links bigint, root bigint"), f"{folder}/links")
    groups = components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("class").agg(F.sum("links").alias("links"))
    known = (classes.select("print", "class", "copies").join(totals, "class", "left")
             .join(groups.withColumnRenamed("id", "class"), "class", "left"))
    component = F.coalesce("component", "class", "id")
    return (rows.select("id", F.when(F.col("unit").isNotNull() & F.col("id").isNotNull(), F.col("print")).alias("print"))
            .join(known, "print", "left")
            .select(F.col("id").alias(id_column),
                    (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("bigint").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
