"""Packing, toxicity, fingerprints, licenses, archives and piece encoding on small texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from made_up import docs, no_docs, odd_docs, texts
from kestrel.llm import archives, fingerprints, licenses, packing, pieces, toxicity

BYTE_BPE = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
PIECE_MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def test_packed_pieces_hold_every_token(odd_docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTE_BPE)
    rows = packing.pack(odd_docs, BYTE_BPE, max_tokens=256, keep_ids=True).collect()
    for row in rows:
        assert row.length == len(row.ids) <= 256
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
    ids = {}
    for r in sorted(rows, key=lambda r: r.piece):
        ids.setdefault(r.doc_id, []).extend(r.ids)
    for doc_id, text in odd_docs.where("doc_id not in (9, 10)").select("doc_id", "text").collect():
        assert ids[doc_id] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in places.values():
        ends = [a + n for a, n in sorted(found)]
        assert [a for a, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack(no_docs, BYTE_BPE).count() == 0


def test_plans_use_every_piece_and_fill_gaps():
    draw = np.random.default_rng(1)
    for _ in range(30):
        counts = np.concatenate([[0], draw.integers(0, 9, 64) * (draw.random(64) < 0.4)])
        used = np.zeros_like(counts)
        plan = packing.plan_patterns(counts)
        for times, lengths in plan:
            assert sum(lengths) <= 64 and times > 0
            for length in lengths:
                used[length] += times
        assert (used == counts).all()
    exact = np.zeros(65, dtype=int)
    exact[[40, 20, 4, 32, 10, 11, 11]] = [3, 3, 3, 2, 5, 0, 10]
    assert sum(times for times, _ in packing.plan_patterns(exact)) == -(-int((exact * np.arange(65)).sum()) // 64)


def test_words_encoded_alone_match_whole_texts():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTE_BPE)
    encoder = packing.RunEncoder(tokenizer)
    draw = random.Random(2)
    parts = ["a", "B", "word", "É", "×", "|", "½", " ", "  ", "\n", "'s", "'", " 12", "é", "中", "<|endoftext|>", "\x1c", "\t", "!?", "\x85", " ", "　"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(800)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_encoded_once_whatever_marks_follow():
    from tokenizers import Tokenizer

    encoder = packing.RunEncoder(Tokenizer.from_file(BYTE_BPE))
    assert len(list(encoder.encode(["An olive, an olive.", "an olive! olivé"]))) == 2
    assert set(encoder) == {"An", " olive", ",", " an", ".", "an", "!", " olivé"}


def test_toxicity_reads_nothing_but_the_text(spark):
    """Other columns stay in Spark, also those of types that cannot leave it."""
    table = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id bigint, text string").withColumn("every", F.expr("make_interval(1, 2)"))
    model = (np.zeros(0, np.uint64), np.zeros(0), 0.0)
    got = toxicity.score(table, model).select("row.doc_id", F.col("row.every").cast("string"), "score").collect()
    assert sorted(map(tuple, got)) == [(1, "1 years 2 months", 0.5), (2, "1 years 2 months", 0.5)]


def test_toxicity_learns_marked_words(spark):
    """Made-up texts: those with either of two invented insults are labelled toxic."""
    draw = random.Random(5)
    rows = []
    for i in range(600):
        words = draw.choices([f"w{j}" for j in range(200)], k=40)
        bad = i % 5 == 0
        if bad:
            words[draw.randrange(40)] = draw.choice(["Zorgface!", "blunkhead,"])
        rows.append((i, " ".join(words), int(bad), 0.0))
    table = spark.createDataFrame([*rows, (None, None, 1, 0.0), (900, "", None, 0.0), (901, None, 1, None)], "doc_id bigint, text string, toxic int, score double")
    model = toxicity.train(table, table.where("doc_id % 4 <> 1"))
    assert 0 < len(model[0]) < 200
    got = {r.row.doc_id: r.score for r in toxicity.score(table, model).collect()}
    held = [r for r in rows if r[0] % 4 == 1]
    assert min(got[r[0]] for r in held if r[2]) > max(got[r[0]] for r in held if not r[2])
    assert got[900] == got[None] < 0.3
    empty = table.limit(0)
    assert toxicity.score(empty, toxicity.train(empty, empty)).count() == 0


def test_fitting_holds_few_copies_of_rare_features():
    rng = np.random.default_rng(1)
    common = np.arange(1, 6, dtype=np.uint64)
    examples = [np.concatenate([common[:5 - i % 2], np.unique(rng.integers(10, 2**63, 5000, dtype=np.uint64))]) for i in range(200)]
    labels = np.array([float(i % 2 == 0) for i in range(200)])
    tracemalloc.start()
    keys, weights, _ = toxicity.fit_ftrl(examples, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 5 in keys and set(keys) <= set(common) and weights[list(keys).index(5)] > 0
    assert peak < 2 * sum(x.nbytes for x in examples)


def test_fingerprints(docs, odd_docs, no_docs, texts):
    marked = fingerprints.with_next(docs.select("doc_id", "text"), ["doc_id", "own"], own=lambda row: fingerprints.fingerprint(row["text"]))
    rows = {r.doc_id: r for r in marked.withColumn("near", fingerprints.likeness("own", "own")).collect()}
    assert [rows[i].following.doc_id for i in range(len(texts))] == [*range(1, len(texts)), 0]
    assert rows[7].own == rows[8].own != rows[12].own
    assert len(rows[3].own) == 1 and rows[1].own == []
    assert all(r.near == 1.0 for r in rows.values() if r.own is not None)
    assert fingerprints.with_next(odd_docs, ["text"]).count() == odd_docs.count()
    assert fingerprints.with_next(no_docs, ["text"]).count() == 0


def test_next_rows_across_uneven_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_ROWS", 2)
    monkeypatch.setattr(fingerprints, "STRIDE", 3)
    ids = [*range(40), 2**60, 2**60 + 5, -7]
    table = spark.createDataFrame([(i, f"t{i}", 0) for i in ids], "doc_id bigint, text string, place int").repartition(3)
    got = {r.doc_id: r.following.text for r in fingerprints.with_next(table, ["text"]).collect()}
    ids.sort()
    assert got == {a: f"t{b}" for a, b in zip(ids, [*ids[1:], ids[0]])}


def anchors(text: str) -> dict[int, list[int]]:
    """Anchor hashes with the places where their runs of twelve characters begin, found by trying every run."""
    text = re.sub(r"[\t-\r ]+", "", text)
    inner = [xxhash.xxh64_intdigest(text[i:i + 4].encode(), seed=42) for i in range(len(text) - 3)]
    signed = [x - 2**64 if x >= 2**63 else x for x in inner]
    out: dict[int, list[int]] = {}
    for i in range(len(text) - 11):
        if min(signed[i:i + 9]) in (signed[i], signed[i + 8]):
            value = 42
            for part in inner[i], inner[i + 4], inner[i + 8]:
                value = xxhash.xxh64_intdigest(part.to_bytes(8, "little"), seed=value)
            out.setdefault(value >> 32, []).append(i)
    return out


def test_fingerprints_hold_the_least_anchors_of_all_runs(docs, texts):
    for r in fingerprints.with_fingerprint(docs, "text", "own").collect():
        joined = re.sub(r"[\t-\r ]+", "", r.text or "")
        if r.text is None or len(joined) >= 12:
            assert r.own == (None if r.text is None else sorted(anchors(r.text))[:fingerprints.ANCHORS])
        else:
            assert len(r.own) == bool(joined)


def test_an_edit_leaves_other_anchors_alone(spark):
    words = [f"{i * 7919 % 1000:03d}x" for i in range(30)]
    pair = spark.createDataFrame([(" ".join(words), " ".join([*words[:14], "edited", *words[15:]]))], "a string, b string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(pair, "a", "one"), "b", "two")
    one, two, near = both.select("one", "two", fingerprints.likeness("one", "two")).first()
    # The edited word has the characters 56 to 59, so only runs that begin at 45 to 59 touch it.
    untouched = {x for x, places in anchors("".join(words)).items() if any(i < 45 or i > 59 for i in places)}
    assert untouched <= set(two) and set(one) - untouched and near > 0.6


def test_an_insertion_in_a_text_without_spaces_leaves_other_anchors_alone(spark):
    text = "".join(chr(0x4E00 + i * i * 7919 % 5000) for i in range(200))
    pair = spark.createDataFrame([(text, f"{text[:20]}\u597d{text[20:]}")], "a string, b string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(pair, "a", "one"), "b", "two")
    one, two, near = both.select("one", "two", fingerprints.likeness("one", "two")).first()
    assert len(one) > 20 and len(set(one) - set(two)) <= 8 and near > 0.6


def test_license_places_and_notices(spark, odd_docs, no_docs):
    notice = next(iter(licenses.NOTICES)).split()
    changed = " ".join([*notice[:10], "really", *notice[10:]])
    rows = [("GNU General  Public-License; mit license, MIT License", ["gpl", "mit", "mit"], [0, 4, 6], []),
            ("cc cc by by", ["cc-by"], [1], []), ("general public license apache", None, None, None),
            (f"intro {changed}.", [], [], ["mit"]), (None, None, None, None)]
    got = licenses.scan(spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "row int, text string")).orderBy("row.row").collect()
    for r, (_, labels, starts, notices) in zip(got, rows):
        assert (r.places and [p.label for p in r.places]) == labels
        assert (r.places and [p.start for p in r.places]) == starts
        assert (r.notices and [n.label for n in r.notices]) == notices
        assert 0 <= r.score <= 1
    assert licenses.scan(odd_docs).count() == odd_docs.count()
    assert licenses.scan(no_docs).count() == 0


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """A made-up ARC file."""
    more = "" if version == 1 else " 200 - - 0 x.arc"
    about = b"%d 0 test\nfields\n" % version
    out = f"filedesc://x.arc 0.0.0.0 20240101000000 text/plain{more} {len(about)}\n".encode() + about
    for url, block in records:
        out += f"\n{url} 192.0.2.1 20240203040506 text/html{more} {len(block)}\n".encode() + block
    return out


def test_archives_are_converted(spark, tmp_path):
    head = b"HTTP/1.1 200 OK\r\nX-Capture-Number: %d\r\n\r\n"
    same = "naïve WARC/1.1\r\n\r\n text".encode()
    files = [("a.arc", arc(1, [("http://a/ b", head % 4 + same), ("http://a/2", head % 9 + same), ("dns:a", b"192.0.2.1")])),
             ("b.arc", arc(2, [("http://b/", head % 7 + same), ("http://b/empty", head % 3), ("http://b/cut", head % 1 + b"short")])[:-2]),
             ("c.arc", None), ("d.arc", b"")]
    archives.convert(spark.createDataFrame(files, "name string, content binary"), str(tmp_path / "warc"))
    records = archives.read_warc(spark, str(tmp_path / "warc"))
    assert {(r.type, r.url, r.date) for r in records.collect()} >= {
        ("revisit", "http://a/ b", "2024-02-03T04:05:06Z"), ("resource", "dns:a", "2024-02-03T04:05:06Z")}
    full = base64.b32encode(hashlib.sha1(same).digest()).decode()
    got = {r.number: tuple(r)[1:] for r in archives.captures(records).collect()}
    assert got[4] == got[7] == ("revisit", full, len(same), 9) and got[9] == ("response", full, len(same), None)
    assert got[3][0] == "response" and got[3][2] == 0 and got[1][2] == 3


def test_piece_encoding_matches_the_library(docs, odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    reference = SentencePieceProcessor(model_file=PIECE_MODEL)
    coded = pieces.decode(pieces.encode(docs, PIECE_MODEL, ["doc_id", "id"]), PIECE_MODEL).collect()
    for r in coded:
        assert r.ids == reference.encode(r.text) and r.decoded == r.text and r.n_differing == 0
    assert pieces.encode(odd_docs, PIECE_MODEL, ["doc_id"]).count() == odd_docs.count()
    assert pieces.encode(no_docs, PIECE_MODEL, ["doc_id"]).count() == 0


def test_pipeline_stages_keep_columns(spark, tmp_path, texts):
    import corpus_pipeline

    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    table.select("doc_id", F.lit(0).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    docs = table
    for number, (_, apply) in enumerate(corpus_pipeline.STAGES[:-1]):
        apply(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == table.columns
    kept = {r.doc_id for r in docs.collect()}
    assert {7, 8} & kept == {7} and {0, 1, 3, 4} <= kept
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept


def test_pipeline_keeps_one_of_rows_with_repeated_or_missing_ids(spark, tmp_path, odd_docs):
    import corpus_pipeline

    alone = " ".join(f"alone{i}" for i in range(60))
    near = alone.replace("alone59", "changed")
    twice = " ".join(f"twice{i}" for i in range(60))
    more = spark.createDataFrame([(None, alone), (None, near), (500, twice), (500, twice)], "doc_id bigint, text string")
    table = odd_docs.select("doc_id", "text").union(more).withColumn("n_chars", F.char_length("text").cast("bigint"))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    table.select("doc_id", F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, table, str(tmp_path)).select("doc_id", "text").collect()]
    assert len([t for _, t in kept if t in (alone, near)]) == 1
    assert kept.count((500, twice)) == 1
    assert [i for i, t in kept if t == odd_docs.where("doc_id = 7").first().text] == [7]
    packed = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("tokens")).collect()
    tokens = {r.doc_id: r.tokens for r in packed}
    assert tokens[500] > 60 and tokens[None] > 60


def test_pipeline_refuses_labels_that_teach_nothing(spark, tmp_path, docs, no_docs):
    import corpus_pipeline

    labels = {"none": [], "strangers": [(-1, 0), (-2, 1)], "clean": [(7, 0), (9, 0), (10, 0)]}
    for name, rows in labels.items():
        spark.createDataFrame(rows, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    for name in ("none", "strangers"):
        with pytest.raises(ValueError, match="every document would be rejected"):
            corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{name}")
    assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/clean").count() == docs.count()
    assert corpus_pipeline.drop_toxic(spark, no_docs, f"{tmp_path}/none").count() == 0
