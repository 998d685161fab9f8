"""Packing of tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length matters for packing, and there are at most ``max_tokens`` lengths. So the plan is made on
that histogram: it lists patterns of lengths and how often each is used. Pieces are then numbered within
their length and look up their place, in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import run_folder
from kestrel.sources.warehouse import stage

# Unicode white space. Byte-level tokenizers never join a token across a step from other text to white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters of Latin alphabets, and the other printing characters of ASCII but its digits.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
MARKS = "!-/:-@\\[-`{-~"
BLOCK_CHARS = 1_000_000
CACHED_RUNS = 1_000_000


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printing]
    return {byte: chr(byte) for byte in printing} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def splits_off_words(tokenizer) -> bool:
    """Whether a tokenizer takes a word of letters, with the space before it, apart from any marks that follow."""
    from tokenizers.pre_tokenizers import ByteLevel

    split = tokenizer.pre_tokenizer
    return (tokenizer.normalizer is None and isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
            and not any(token.single_word or re.match(f"[{SPACE}{LATIN}]", token.content)
                        for token in tokenizer.get_added_tokens_decoder().values()))


class RunEncoder(dict):
    """Token ids (little-endian, 32 bits each) of words with the white space before them, each encoded once.

    ``space`` lists the characters, as in a regular expression's set, at which a word's white space may begin. Where the tokenizer allows it,
    marks after a word are encoded apart, and words of Latin letters go straight to the tokenizer's model, which takes half the time.
    """

    def __init__(self, tokenizer, space: str = SPACE, cached: int = CACHED_RUNS):
        super().__init__()
        self.cached = cached
        self.tokenizer = tokenizer
        apart = splits_off_words(tokenizer)
        word = f"[{space}]*[{LATIN}]++(?![^{space}{MARKS}])|" if apart else ""
        self.run = re.compile(f"{word}[{space}]*[^{space}]+|[{space}]+")
        self.word = re.compile(f" ?[{LATIN}]+" if apart else "(?!)")
        self.model, self.characters = tokenizer.model, byte_characters()
        self.step = re.compile(f"(?<=[^{space}])(?=[{space}])")

    def ids(self, runs: list[str]) -> Iterator[list[int]]:
        words = list(map(self.word.fullmatch, runs))
        others = iter(self.tokenizer.encode_batch_fast([run for run, word in zip(runs, words) if not word], add_special_tokens=False))
        for run, word in zip(runs, words):
            if word:
                yield [token.id for token in self.model.tokenize(run.encode().decode("latin-1").translate(self.characters))]
            else:
                yield next(others).ids

    def values(self, runs: list[str]) -> Iterator[bytes]:
        """What is kept of each run."""
        return (array("I", ids).tobytes() for ids in self.ids(runs))

    merged = staticmethod(b"".join)

    def _joined(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of texts given as runs; new runs are encoded together."""
        if len(self) > self.cached:
            self.clear()
        new = [run for run in set().union(*texts) if run not in self]
        self.update(zip(new, self.values(new)))
        return [self.merged(map(self.__getitem__, runs)) for runs in texts]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, taking about ``BLOCK_CHARS`` characters at a time, also within a longer text."""
        waiting: list[list[str]] = []
        held = 0
        for text in texts:
            if len(text) > BLOCK_CHARS:
                yield from self._joined(waiting)
                waiting, held = [], 0
                parts, at = [], 0
                while at < len(text):
                    step = self.step.search(text, at + BLOCK_CHARS)
                    end = step.start() if step else len(text)
                    parts += self._joined([self.run.findall(text, at, end)])
                    at = end
                yield self.merged(parts)
                continue
            waiting.append(self.run.findall(text))
            held += len(text)
            if held > BLOCK_CHARS:
                yield from self._joined(waiting)
                waiting, held = [], 0
        yield from self._joined(waiting)


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int, end_id: int, keep_ids: bool, id_column: str,
                 text_column: str) -> DataFrame:
    """Tokenise texts, end each with ``end_id``, and cut those over ``max_tokens``; number pieces per task and length."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        encoder, task = RunEncoder(Tokenizer.from_file(tokenizer)), TaskContext.get().partitionId()
        ending = np.array([end_id], dtype="<u4").tobytes()
        seen = np.zeros(max_tokens + 1, dtype=np.int64)
        for batch in batches:
            rows: dict[str, list] = defaultdict(list)

            def flush() -> pa.RecordBatch:
                out = pa.RecordBatch.from_pydict({name: pa.array(rows[name], kind) for name, kind in kinds.items()})
                rows.clear()
                return out

            kinds = {"id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
                     "ids_crc32": pa.int64(), "task": pa.int32(), "place": pa.int64()}
            kinds |= {"ids": pa.list_(pa.int32())} if keep_ids else {}
            held = 0
            for doc, ids in zip(batch.column(0), encoder.encode([text or "" for text in batch.column(1).to_pylist()])):
                data = ids + ending
                total = len(data) // 4
                bounds = [0, *range(total - (total - 1) // max_tokens * max_tokens, total + 1, max_tokens)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    length, ids = stop - start, data[4 * start:4 * stop]
                    values = (doc.as_py(), piece, start, length, zlib.crc32(ids), task, int(seen[length]))
                    seen[length] += 1
                    for name, value in zip(kinds, values):
                        rows[name].append(value)
                    if keep_ids:
                        rows["ids"].append(np.frombuffer(ids, dtype="<i4"))
                held += total
                if held > 4_000_000:
                    yield flush()
                    held = 0
            if rows:
                yield flush()

    kinds = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, place bigint"
    return (docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(cut, kinds + (", ids array<int>" if keep_ids else "")))


def plan_patterns(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Choose how to fill sequences, given how many pieces there are of each length (``counts[length]``).

    Returns ``(times, lengths)`` patterns that use every piece once. Longest first, each length's gap is
    filled exactly by one, two or three shorter pieces whose lengths sum to it, as long as the pieces last. What is left
    then goes, longest first, into the open sequence with the smallest gap that holds it.
    """
    left, size = counts.astype(np.int64).copy(), len(counts) - 1
    patterns: list[tuple[int, list[int]]] = []

    def pair(total: int, spare: np.ndarray) -> tuple[int, int] | None:
        """Two available lengths with this sum, those in best supply."""
        if total < 2:
            return None
        a = np.arange(1, total // 2 + 1)
        supply = np.minimum(spare[a], spare[total - a])
        if total % 2 == 0:
            supply[-1] = spare[total // 2] // 2
        best = int(supply.argmax())
        return (int(a[best]), int(total - a[best])) if supply[best] > 0 else None

    def filling(gap: int, spare: np.ndarray) -> list[int] | None:
        if gap <= 0:
            return []
        if spare[gap] > 0:
            return [gap]
        if found := pair(gap, spare):
            return [*found]
        for a in np.flatnonzero(spare[:gap - 1])[::-1]:
            spare[a] -= 1
            found = pair(gap - int(a), spare)
            spare[a] += 1
            if found:
                return [int(a), *found]
        return None

    for length in range(size, 0, -1):
        while left[length] > 0:
            left[length] -= 1
            found = filling(size - length, left)
            left[length] += 1
            if found is None:
                break
            lengths = [length, *found]
            times = int(min(left[x] // lengths.count(x) for x in set(lengths)))
            for x in lengths:
                left[x] -= times
            patterns.append((times, lengths))

    open_by_gap: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in range(size, 0, -1):
        while left[length] > 0:
            gap = min((g for g, found in open_by_gap.items() if found and g >= length), default=None)
            if gap is None:
                fit = size // length
                times = int(left[length] // fit) or 1
                lengths = [length] * int(min(fit, left[length]))
                left[length] -= times * len(lengths)
                open_by_gap[size - length * len(lengths)].append((times, lengths))
                continue
            times, lengths = open_by_gap[gap].pop()
            used = int(min(times, left[length]))
            if used < times:
                open_by_gap[gap].append((times - used, lengths))
            left[length] -= used
            open_by_gap[gap - length].append((used, [*lengths, length]))
    return patterns + [x for found in open_by_gap.values() for x in found]


def pack(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, end_id: int = 0, keep_ids: bool = False,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts and pack them into as few sequences of at most ``max_tokens`` tokens as the plan finds.

    ``tokenizer`` is the path of a byte-level tokenizer file readable on every executor. Each text ends with ``end_id``; null
    texts are empty. Only texts over ``max_tokens`` tokens are cut, into full pieces after a first piece that may be
    shorter. Returns one row per piece: the id column, ``piece``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` within the sequence, and the token ``ids`` with ``keep_ids``. Rows with
    null or repeated ids are packed like others.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    pieces = stage(token_pieces(docs, tokenizer, max_tokens, end_id, keep_ids, id_column, text_column), f"{folder}/pieces")
    by_task = stage(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), f"{folder}/counts")
    counts = np.zeros(max_tokens + 1, dtype=np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n

    slots, used, sequence = [], np.zeros(max_tokens + 1, dtype=np.int64), 0
    for times, lengths in plan_patterns(counts):
        offset = 0
        for length in lengths:
            slots.append((length, int(used[length]), int(used[length]) + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    # The plan's size depends on the number of lengths, not on the number of documents.
    places = F.broadcast(spark.createDataFrame(slots, "length bigint, low bigint, high bigint, first bigint, offset bigint"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["task", "length"]).withColumn("number", F.col("before") + F.col("place"))
    placed = numbered.join(places, (numbered["length"] == places["length"]) & (F.col("number") >= F.col("low"))
                           & (F.col("number") < F.col("high")))
    return placed.select(F.col("id").alias(id_column), "piece", "start", numbered["length"], "ids_crc32",
                         (F.col("first") + F.col("number") - F.col("low")).alias("sequence_id"), "offset",
                         *(["ids"] if keep_ids else []))
