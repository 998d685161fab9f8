"""SentencePiece models run by the tokenizers library: encoding texts to piece ids and decoding them.

The model file is read as plain protocol-buffer fields. Its pieces, scores, normaliser and byte fallback are rebuilt as a
tokenizer, which encodes batches. Each new word is also encoded by the sentencepiece library, and words on which the two disagree are counted.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from kestrel.llm.packing import RunEncoder

MARKER = "▁"  # stands for a space inside pieces
# Values of the format: model kinds, and piece kinds.
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6


def proto_fields(data: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Field numbers and raw values of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        elif kind == 2:
            size = varint()
            yield key >> 3, data[at:at + size]
            at += size
        else:
            size, code = (4, "<f") if kind == 5 else (8, "<d")
            yield key >> 3, struct.unpack(code, data[at:at + size])[0]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in proto_fields(data):
            if number == 1:
                piece = dict(proto_fields(value))
                model.pieces.append((piece[1].decode(), piece.get(2, 0.0), piece.get(3, 1)))
            elif number == 2:
                trainer = dict(proto_fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(proto_fields(value))
                model.charsmap, model.dummy_prefix, model.trim_spaces = rules.get(2, b""), bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return model

    def tokenizer(self):
        """The model as a tokenizer that expects texts with their leading space already added."""
        from tokenizers import Regex, Tokenizer, models, normalizers

        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), 0)
        if self.kind == UNIGRAM:
            built = models.Unigram([p[:2] for p in self.pieces], unknown, self.byte_fallback)
        elif self.kind == BPE:
            ids = {p[0]: i for i, p in enumerate(self.pieces)}
            usable = {p[0] for p in self.pieces if p[2] not in (UNKNOWN, CONTROL, BYTE)}
            merges = [(p[:cut], p[cut:]) for p, _, _ in sorted((x for x in self.pieces if x[0] in usable), key=lambda x: -x[1])
                      for cut in range(1, len(p)) if p[:cut] in usable and p[cut:] in usable]
            built = models.BPE(ids, merges, unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            raise ValueError(f"models of kind {self.kind} are not supported")
        out = Tokenizer(built)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        steps += [normalizers.Replace(Regex(" {2,}"), " ")] if self.trim_spaces else []
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
        return out

    def crosses_words(self) -> bool:
        """Whether a piece goes on after a space that follows other text, so that words can't be encoded one by one."""
        return any(MARKER in p[0].lstrip(MARKER) for p in self.pieces)


class _CheckedEncoder(RunEncoder):
    """Encodes words, compares each with the sentencepiece library, and checks that its ids stand for it."""

    def __init__(self, model: PieceModel, path: str):
        from sentencepiece import SentencePieceProcessor

        if model.crosses_words() or model.trim_spaces or not model.dummy_prefix:
            raise ValueError("only models that keep spaces, put one before the text and split at spaces are supported")
        super().__init__(model.tokenizer(), f" {MARKER}", cached=300_000)
        self.reference = SentencePieceProcessor(model_file=path)
        self.known = piece_texts(model.pieces)
        self.differing: set[str] = set()
        self.lost: set[str] = set()

    def ids(self, runs: list[str]) -> Iterator[list[int]]:
        # The reference puts a space before each text; runs have theirs already. It only keeps a lone space before or after other text.
        for run, own, theirs in zip(runs, super().ids(runs), self.reference.encode([r[1:] for r in runs], num_threads=1)):
            if own != theirs and theirs:
                self.differing.add(run)
            if b"".join(map(self.known.__getitem__, own)) != run.encode():
                self.lost.add(run)
            yield own

    def found(self, among: set[str], texts: list[str]) -> list[int]:
        """How many runs of each text are in a set."""
        return [sum(r in among for r in self.run.findall(t)) for t in texts] if among else [0] * len(texts)


def piece_texts(pieces: list[tuple[str, float, int]]) -> list[bytes]:
    """The bytes that each piece stands for in a text."""
    return [bytes([int(p[1:-1], 16)]) if kind == BYTE else b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN
            else p.replace(MARKER, " ").encode() for p, _, kind in pieces]


def joined(ids: np.ndarray, texts: list[bytes]) -> str:
    """The text of piece ids, without the space that encoding put before it."""
    return b"".join(map(texts.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


def encode(docs: DataFrame, model: str, columns: list[str], text_column: str = "text") -> DataFrame:
    """Encode whole texts: the named columns, ``text``, ``n_differing``, ``restored`` and its piece ``ids``.

    ``model`` is the path of a model file readable on every executor. ``n_differing`` counts the words of the text that the rebuilt
    tokenizer encodes otherwise than the sentencepiece library; ``restored`` says whether the ids decode to the very text. Null and
    empty texts have no ids.
    """
    source = docs.select(*[F.col(f"`{c}`") for c in columns], F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    schema = StructType([*source.schema, StructField("n_differing", LongType()), StructField("restored", BooleanType()), StructField("ids", ArrayType(IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(model, "rb") as file:
            parsed = PieceModel.parse(file.read())
        encoder = _CheckedEncoder(parsed, model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [f" {t}" if t else "" for t in part.column(part.num_columns - 1).to_pylist()]
                ids = list(encoder.encode(texts))
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                differing = encoder.found(encoder.differing, texts)
                restored = [not lost for lost in encoder.found(encoder.lost, texts)]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(differing, pa.int64()), pa.array(restored, pa.bool_()), lists],
                                                 [*part.schema.names, "n_differing", "restored", "ids"])

    return source.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that the piece ids in ``ids`` stand for; ids outside the model raise."""
    schema = StructType([*encoded.schema, StructField("decoded", StringType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(model, "rb") as file:
            known = piece_texts(PieceModel.parse(file.read()).pieces)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            texts = [joined(x.values.to_numpy(), known) if x.is_valid else None for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, schema)
