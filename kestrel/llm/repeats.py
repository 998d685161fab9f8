"""Removal of byte strings that repeat anywhere in a corpus, found with suffix arrays over shards.

A long repeated string need not be looked for everywhere. In every window of ``length`` bytes the run of ``ANCHOR`` bytes with the smallest
hash is its anchor, so equal windows have equal anchors. Only windows whose anchor occurs more than once go on; they are
dealt out by anchor, and each shard builds a suffix array of its stretches of text. Texts that are equal as a whole
take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.streams import sorted_groups
from kestrel.llm.suffixes import repeated_windows
from kestrel.llm.words import BASE, PIECE_BYTES, mix, powers, text_buffer
from kestrel.session import run_folder
from kestrel.sources.warehouse import remove_own, stage

ANCHOR = 32
# Stretches of text of one anchor that a single task compares by suffix array; beyond, windows are counted by hash.
CROWD = 20_000
SHARD_ROWS = 12_000

_VALUES = np.random.default_rng(6).integers(1, 2**63, (2, 256), dtype=np.uint64)


def _run_hashes(data: np.ndarray, size: int, values: np.ndarray, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """Hash of each run of ``size`` bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:len(data) - size + 1])


def _anchors(data: np.ndarray, length: int, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes, first window and last window + 1 of each run of windows with the same anchor."""
    hashes = _run_hashes(data, ANCHOR, _VALUES[0], up, down)
    width = length - ANCHOR + 1
    # Hash first, then place: among equal runs in a window the leftmost is its anchor.
    ranked = (hashes & ~np.uint64(0x1FFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = -(-len(ranked) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(ranked)] = ranked
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - length + 1
    least = np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return hashes[(least[first] & np.uint64(0x1FFFFF)).astype(np.int64)], first, np.append(first[1:], windows)


def _same_text(text: str) -> list[Column]:
    """What identifies a text: a hash and its length."""
    return [F.xxhash64(text).alias("print"), F.octet_length(text).alias("size")]


def repeated_spans(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Returns one row per input row: ``row`` (a struct of all input columns), ``text`` (null texts as empty) and ``spans``, the ascending,
    disjoint byte ranges to remove as ``(start, stop)``. Strings are judged on the input, overlaps with themselves count,
    and none crosses documents. Rows with null or repeated ids are documents like others. Only the ranges stay in the shared scratch
    folder; what was written to find them is removed.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_column).alias("id"),
                       F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    texts = rows.select("id", "text", *_same_text("text")).where(F.col("size") >= length)

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        up, down = powers(BASE, PIECE_BYTES + length + 1), powers(pow(BASE, -1, 2**64), PIECE_BYTES + length + 1)
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            found: list[list[np.ndarray]] = [[], [], [], [], []]
            for i, key in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                if key in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(key)
                for at in range(int(offsets[i]), int(offsets[i + 1]) - length + 1, PIECE_BYTES):
                    piece = data[at:min(at + PIECE_BYTES + length - 1, int(offsets[i + 1]))]
                    hashes, first, last = _anchors(piece, length, up, down)
                    begin = at - int(offsets[i])
                    for values, new in zip(found, (np.full(len(first), key[0]), np.full(len(first), key[1], np.int32),
                                                   hashes.view(np.int64), (first + begin).astype(np.int32), (last - first).astype(np.int32))):
                        values.append(new)
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["print", "size", "anchor", "first", "windows"])

    places = stage(texts.select("text", "print", "size")
                   .mapInArrow(anchored, "print bigint, size int, anchor bigint, first int, windows int"), f"{folder}/anchors")
    # Counted before anything moves, so that an anchor which most texts share does not meet in one task.
    place = F.xxhash64("print", "size", "first")
    repeated = (places.groupBy("anchor").agg(F.min(place).alias("least"), F.max(place).alias("most"), F.count(F.lit(1)).alias("n"))
                .where("least <> most").select("anchor", (F.col("n") > CROWD).alias("crowd")))
    anchors = places.join(repeated, "anchor")
    wanted = anchors.groupBy("print", "size").agg(F.collect_set(F.struct("first", "windows", "anchor", "crowd")).alias("wanted"))
    copies = stage(texts.groupBy("print", "size").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), f"{folder}/copies")
    listed = copies.join(wanted, ["print", "size"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "crowd", "print", "size", "first", "bytes"]
        for batch in batches:
            parts, held = [], 0
            for text, key, size, runs in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                data = text.as_buffer()
                view = memoryview(data)
                fields = runs.values
                first, windows = fields.field("first").to_numpy(), fields.field("windows").to_numpy()
                parts.append((fields.field("anchor"), fields.field("crowd"), pa.array(np.full(len(first), key)), pa.array(np.full(len(first), size, np.int32)),
                              fields.field("first"), pa.array([bytes(view[a:a + n + length - 1]) for a, n in zip(first, windows)], pa.binary())))
                held += len(first)
                if held > SHARD_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*parts)], names)
                    parts, held = [], 0
            if parts:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*parts)], names)

    same_row = texts["id"].eqNullSafe(listed["id"]) & (texts["print"] == listed["print"]) & (texts["size"] == listed["size"])
    shards = stage(texts.join(listed, same_row).select("text", texts["print"], texts["size"], "wanted")
                   .mapInArrow(stretches, "anchor bigint, crowd boolean, print bigint, size int, first int, bytes binary"), f"{folder}/shards")
    remove_own(spark, f"{folder}/anchors")

    def runs_of(flags: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of marked windows within stretches that begin at ``begins``: stretch number, start and stop in the stretch."""
        edge = np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))
        start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        stretch = np.searchsorted(begins, start, side="right") - 1
        return stretch, start - begins[stretch], stop - begins[stretch]

    def by_suffix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, 1, SHARD_ROWS):
            known: dict[bytes, int] = {}
            kind = np.array([known.setdefault(p, len(known)) for p in table.column("bytes").to_pylist()])
            copies = np.bincount(kind)
            # Byte 255 never occurs in UTF-8, so no repeated string crosses from one stretch to the next.
            data = np.frombuffer(b"\xff".join(known), dtype=np.uint8)
            sizes = np.array([len(p) for p in known])
            begins = np.cumsum(sizes + 1) - sizes - 1
            flags = repeated_windows(data, length)
            for k in np.flatnonzero(copies > 1):  # equal stretches repeat as a whole
                flags[begins[k]:begins[k] + sizes[k] - length + 1] = True
            wall = np.concatenate([[0], np.cumsum(data == 255)])
            flags[:max(len(data) - length + 1, 0)] &= wall[length:] == wall[:-length]
            stretch, start, stop = runs_of(flags, begins)
            # Every copy of a stretch gets its runs.
            times = copies[stretch]
            turn, offset = np.argsort(kind, kind="stable"), np.cumsum(copies) - copies
            within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row = turn[np.repeat(offset[stretch], times) + within]
            first = table.column("first").to_numpy()[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.column("print").to_numpy()[row]), pa.array(table.column("size").to_numpy()[row]),
                 pa.array((first + np.repeat(start, times)).astype(np.int32)),
                 pa.array((first + np.repeat(stop, times) + length - 1).astype(np.int32))], ["print", "size", "start", "stop"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        up, down = powers(BASE, 2 * length + 1), powers(pow(BASE, -1, 2**64), 2 * length + 1)
        for batch in batches:
            for row in batch.to_pylist():
                data = np.frombuffer(row["bytes"], dtype=np.uint8)
                hashes = [_run_hashes(data, length, v, up, down).view(np.int64) for v in _VALUES]
                count = len(hashes[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[0]), pa.array(hashes[1]), pa.array(np.full(count, row["print"])), pa.array(np.full(count, row["size"], np.int32)),
                     pa.array((row["first"] + np.arange(count)).astype(np.int32))], ["a", "b", "print", "size", "start"])

    found = (shards.where("not crowd").drop("crowd").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(by_suffix, "print bigint, size int, start int, stop int"))
    crowded = shards.where("crowd").drop("anchor", "crowd").mapInArrow(windows, "a bigint, b bigint, print bigint, size int, start int")
    often = crowded.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a", "b")
    found = found.union(crowded.join(often, ["a", "b"]).select("print", "size", "start", (F.col("start") + length).alias("stop")))
    spans = found.groupBy("print", "size").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("stop")))
    known = stage(copies.drop("id").join(spans, ["print", "size"], "left")
                  .select("print", "size", F.when(F.col("copies") > 1, whole).otherwise(F.col("spans")).alias("spans"))
                  .where("spans is not null"), f"{folder}/spans")
    for done in ("shards", "copies"):
        remove_own(spark, f"{folder}/{done}")
    # Back to the rows by id, so that a text with very many copies does not meet in one task.
    # The ranges grow with the corpus, so they are not broadcast.
    of_row = texts.select("id", "print", "size").distinct().join(known.hint("merge"), ["print", "size"]).select("id", "print", "size", "spans")
    keyed = rows.select("row", "id", *_same_text("text"))
    here = keyed["id"].eqNullSafe(of_row["id"]) & (keyed["print"] == of_row["print"]) & (keyed["size"] == of_row["size"])
    # The text travels in its row alone.
    return keyed.join(of_row, here, "left").select("row", F.coalesce(F.col(f"row.`{text_column}`").cast("string"), F.lit("")).alias("text"), "spans")


def merged(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Ranges joined where they overlap or touch, as rows of start and stop."""
    turn = np.argsort(starts, kind="stable")
    starts, reach = starts[turn], np.maximum.accumulate(stops[turn])
    fresh = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return np.stack([starts[fresh], np.append(reach[fresh[1:] - 1], reach[-1])], axis=1)


def whole_characters(data: bytes, ranges: np.ndarray) -> np.ndarray:
    """Byte ranges of UTF-8 text narrowed so that they begin and end between characters."""
    def inside(at: int) -> bool:
        return at < len(data) and data[at] & 0xC0 == 0x80

    out = []
    for start, stop in ranges.tolist():
        while inside(start):
            start += 1
        while inside(stop):
            stop -= 1
        out.append((start, max(start, stop)))
    return np.array(out)


def drop_repeats(docs: DataFrame, length: int = 200, characters: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Returns one row per input row: ``row`` (a struct of all input columns), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes. A run may begin or end within a character; with ``characters`` such characters stay, so that ``kept`` is
    valid text.
    """
    found = repeated_spans(docs, length, id_column, text_column)
    schema = found.select("row").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, bytes]] = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = text.as_buffer().to_pybytes()
                if not spans.is_valid:
                    out.append((len(data), 0, 0, data))
                    continue
                ranges = merged(spans.values.field("start").to_numpy(), spans.values.field("stop").to_numpy())
                if characters:
                    ranges = whole_characters(data, ranges)
                edges = [0, *ranges.ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(data), len(data) - len(kept), len(ranges), kept))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    return found.mapInArrow(cut, schema)

