"""Ranked search, vector codes and token counts, held against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from pyspark.sql import functions as F

from made_up import docs, no_docs, odd_docs, texts
from kestrel.llm import codebooks, groups, queries, ranking, token_counts

BYTE_BPE = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
PIECE_MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = [(1, "This line stands; KARA, lo-mi"), (2, "this LINE kara néti"), (3, "kara kara this line changed5"), (4, "unheard of"), (5, None), (6, ""),
         (7, "puvex misο mira"), (7, "Many documents")]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def ranked(rows: list[tuple], items: list[tuple], k: int) -> dict:
    """Every document scored for every item, by the formula."""
    found = [(i, Counter(TERM.findall(lower(t or "")))) for i, t in rows]
    found = [(i, c) for i, c in found if c]
    n_docs, n_words = len(found), sum(sum(c.values()) for _, c in found)
    holding = Counter(chain.from_iterable(c for _, c in found))
    wanted: dict = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(TERM.findall(lower(text or "")))
    out = {}
    for item, terms in wanted.items():
        scores = []
        for i, c in found:
            m = 100 - 90 + 90 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1):
            out[item, rank] = (i, -score)
    return out


@pytest.mark.parametrize("together", [500, 2])
def test_search_matches_scores_of_all_pairs(spark, odd_docs, no_docs, monkeypatch, together):
    monkeypatch.setattr(ranking, "TOGETHER", together)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    rows = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    got = {(r.item_id, r.rank): (r.doc_id, r.score) for r in ranking.search(odd_docs, items, k=4).collect()}
    assert got == ranked(rows, ITEMS, 4) and {i for i, _ in got} == {1, 2, 3, 7}
    assert ranking.search(no_docs, items).count() == 0
    assert ranking.search(odd_docs, items.limit(0)).count() == 0


def test_shared_sets_add_up_to_each_query():
    draw = np.random.default_rng(3)
    queries_ = [set(draw.choice(40, size=size).tolist()) for size in (0, 1, 5, 12, 12, 20, 30, 30)] + [{1, 2, 3}, {1, 2, 3}]
    found, joins, parts = ranking.shared_sets(queries_)
    sets = [set(g) for g in found]
    for a, b in joins:
        assert not sets[a] & sets[b]
        sets.append(sets[a] | sets[b])
    for query, made_of in zip(queries_, parts):
        assert sum(len(sets[p]) for p in made_of) == len(query) and set().union(*(sets[p] for p in made_of)) == query
    assert joins and parts[-1] == parts[-2] and len(parts[-1]) == 1


def coded_plainly(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[dict, list]:
    """Codes, errors and codebooks with every distance measured in every round."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[row[p] for row in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for row in cut:
                members.setdefault(nearest(p, row[p])[1], []).append(row[p])
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e])] if e in members else entry for e, entry in enumerate(books[p])]
    out = {}
    for (i, _), row in zip(kept, cut):
        found = [nearest(p, row[p]) for p in range(parts)]
        out[i] = ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found))
    return out, books


def made_up_vectors(count: int) -> list[tuple]:
    """Invented vectors around a few centres, with copies and unusable ones."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(9, 16))
    rows = [(3 * i + 1, (centres[i % 9] + draw.normal(scale=0.2, size=16)).tolist()) for i in range(count)]
    rows += [(0, rows[1][1]), (2, rows[1][1]), (5, [0.0] * 16), (6, None), (8, [math.nan] * 16), (9, [math.inf, *[0.0] * 15]), (11, [None, *[0.0] * 15])]
    return rows


@pytest.mark.parametrize("count", [300, 3])
def test_codes_match_exhaustive_comparison(spark, tmp_path, count):
    rows = made_up_vectors(count)
    labels = {i: None if i % 5 == 0 else i % 2 for i, _ in rows}
    table = spark.createDataFrame([(i, v, labels[i], 0) for i, v in rows], "vec_id bigint, embedding array<double>, label int, code int").repartition(3)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = coded_plainly(rows)
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    by_label = Counter()
    for i, (_, error) in want.items():
        by_label[labels[i]] += error
    got = queries.vector_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want)
    assert all(r.label_error == by_label[labels[r.vec_id]] and r.codebooks_sha256 == digest for r in got)


def test_codes_restore_vectors_nearly(spark):
    table = spark.createDataFrame(made_up_vectors(200), "vec_id bigint, embedding array<double>")
    coded, books = codebooks.compress(table, ["vec_id", "embedding"])
    for r in codebooks.restore(coded, books).collect():
        off = np.floor(np.array(r.embedding) * 4096) - np.array(r.restored) * 4096
        assert round((off ** 2).sum()) == r.error
    empty, _ = codebooks.compress(table.limit(0), ["vec_id"])
    assert empty.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        codebooks.compress(table, ["vec_id"], parts=5)


def test_bounds_spare_most_comparisons():
    draw = np.random.default_rng(8)
    centres = draw.normal(scale=2000, size=(4, 1, 4))
    points = np.floor(centres[draw.integers(4, size=500)] + draw.normal(scale=50, size=(500, 1, 4))).astype(np.int64)
    history = np.floor(centres).astype(np.int64).transpose(1, 0, 2)[None]
    known, compared = codebooks.assign(points, None, history)
    assert compared == 500
    for shift in (30, -25, 20):
        history = np.concatenate([history, history[-1:] + shift])
        again, compared = codebooks.assign(points, known, history)
        fresh, _ = codebooks.assign(points, None, history)
        assert compared < 50 and (again["code"] == fresh["code"]).all()
        known = again


def test_token_counts_come_from_the_cache(spark, docs, odd_docs, no_docs, tmp_path, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    cache = f"{tmp_path}/cache"
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    special = spark.createDataFrame([(1000, "a <|endoftext|> b"), (1001, "word " * 250_000)], "doc_id bigint, text string")
    table = odd_docs.select("doc_id", "text", F.lit(1).alias("digest")).unionByName(special, allowMissingColumns=True)
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table, BYTE_BPE, cache).collect())
    assert got == Counter((r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in table.collect())
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({r.text or "" for r in table.collect()})

    # Known texts are not encoded again: a stored count that is wrong on purpose comes back.
    stored.withColumn("n_tokens", F.col("n_tokens") + 1000).write.partitionBy("version").parquet(f"{tmp_path}/other")
    more = table.unionByName(spark.createDataFrame([(2000, "a new text")], "doc_id bigint, text string"), allowMissingColumns=True)
    again = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(more, BYTE_BPE, f"{tmp_path}/other").collect()}
    assert again[2000] == 3 and again[3] == len(tokenizer.encode("word").ids) + 1000
    assert spark.read.parquet(f"{tmp_path}/other").count() == stored.count() + 1

    pieces = SentencePieceProcessor(model_file=PIECE_MODEL)
    by_piece = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, PIECE_MODEL, cache).collect()}
    assert by_piece == {r.doc_id: len(pieces.encode(r.text or "")) for r in docs.collect()}
    assert token_counts.count_tokens(no_docs, BYTE_BPE, f"{tmp_path}/empty").count() == 0


def test_values_of_groups_reach_all_rows(spark):
    keys = [None] * 3000 + ["often"] * 3000 + [f"k{i}" for i in range(4000)]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id int, key string")
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.sum("id").alias("total"))
    got = groups.join_groups(rows, sizes, "key").collect()
    assert len(got) == 10_000 and {r.total for r in got if r.key is None} == {sum(range(3000))}
