"""Near copies, shared lines, repeated strings and similar vectors against brute force."""

from __future__ import annotations

import math
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pytest

from made_up import docs, no_docs, odd_docs, texts
from kestrel.llm import lines, ngram_join, repeats, vectors
from kestrel.llm.components import components
from kestrel.llm.suffixes import repeated_windows, suffix_array
from kestrel.session import scratch_root

FOLD = str.maketrans(lines.UPPER, lines.LOWER)


def groups_of(ids, linked) -> dict[int, int]:
    """Smallest id that each id reaches."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("k, percent", [(4, 85), (5, 80)])
def test_similar_groups(docs, texts, k, percent):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").translate(FOLD).split()
        sets[i] = {tuple(words[j:j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = {i: (len(sets[i]), component) for i, component in groups_of(sets, linked).items()}
    assert len(linked) > 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, k, percent).collect()} == want


def test_similar_groups_of_odd_rows(odd_docs, no_docs):
    got = [tuple(r) for r in ngram_join.similar_groups(odd_docs).collect()]
    assert len(got) == odd_docs.count()
    assert [r[2] for r in got if r[0] == 9] == [7, 7]
    assert [r[1] for r in got if r[0] is None] == [116]
    assert ngram_join.similar_groups(no_docs).count() == 0


def test_a_repeated_row_adds_no_overlap(spark):
    """Two made-up documents share 160 of 240 words' n-grams; one of them stands in the table three times, once more with another text."""
    words = [f"w{i}" for i in range(240)]
    one, two = " ".join(words[:200]), " ".join(words[40:])
    rows = [(1, one), (2, two), (2, two), (2, two), (3, "quite another text of a few words"), (3, one + " end")]
    got = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 4, 85).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 2), (2, 2), (2, 2), (3, 1), (3, 1)]


def test_common_lines(docs, texts, odd_docs, no_docs):
    def key(line: str) -> str:
        return line.strip(lines.BLANKS).translate(FOLD)

    where: dict[str, set[int]] = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            where.setdefault(key(line), set()).add(i)
    want = {}
    for i, text in enumerate(texts):
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 20 or len(where[key(x)]) < 3 or max(where[key(x)]) == i]
        want[i] = (len(every), len(every) - len(kept), "\n".join(kept))
    cleaned = lines.drop_common_lines(docs)
    assert {r.row.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in cleaned.collect()} == want
    assert sum(n for _, n, _ in want.values()) > 5
    assert cleaned.select("row.*").columns == docs.columns
    assert lines.drop_common_lines(odd_docs).count() == odd_docs.count()
    assert lines.drop_common_lines(no_docs).count() == 0


def test_suffix_array_orders_all_suffixes():
    draw = random.Random(3)
    for size in range(1, 80):
        data = bytes(draw.choice([0, 65, 66, 255]) for _ in range(size))
        assert suffix_array(np.frombuffer(data, np.uint8), 10_000).tolist() == sorted(range(size), key=lambda i: data[i:])


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeated_strings(docs, texts, crowd, monkeypatch):
    """With a crowd limit of one, all strings go the way that otherwise only very common ones take."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    length, seen = 200, {}
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    for text in data.values():
        for at in range(len(text) - length + 1):
            seen[text[at:at + length]] = seen.get(text[at:at + length], 0) + 1
    want = {}
    for i, text in data.items():
        gone = np.zeros(len(text), dtype=bool)
        for at in range(len(text) - length + 1):
            if seen[text[at:at + length]] > 1:
                gone[at:at + length] = True
        runs = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        want[i] = (len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes())
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.drop_repeats(docs, length).collect()}
    assert got == want
    assert sum(w[2] for w in want.values()) > 8


def test_repeated_strings_of_odd_rows(odd_docs, no_docs):
    rows = repeats.drop_repeats(odd_docs, characters=True).collect()
    assert len(rows) == odd_docs.count()
    assert [r.n_removed for r in rows if r.row.doc_id is None] == [r.n_bytes for r in rows if r.row.doc_id is None]
    for r in rows:
        bytes(r.kept).decode()
    assert repeats.drop_repeats(no_docs).count() == 0


@pytest.mark.parametrize("find, name, result", [(ngram_join.similar_groups, "ngram-join", "groups"), (repeats.drop_repeats, "repeats", "spans")])
def test_only_the_result_stays_in_the_scratch_folder(spark, docs, find, name, result):
    runs = Path(scratch_root(spark).removeprefix("file:")) / "runs"
    before = set(runs.glob(f"{name}-*"))
    found = find(docs)
    (folder,) = set(runs.glob(f"{name}-*")) - before
    assert [p.name for p in folder.iterdir()] == [result]
    assert len(found.collect()) == docs.count()


def test_near_duplicate_vectors(spark, monkeypatch):
    """Blocks of a few rows, so that large buckets are compared in parts."""
    monkeypatch.setattr(vectors, "BLOCK", 7)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(8, 16))
    rows = [centres[i % 8] + draw.normal(size=16) * (0.02 if i % 3 else 0.6) for i in range(300)]
    rows += [rows[0], rows[0], rows[1] * 3]
    units = np.array([r / np.linalg.norm(r) for r in rows])
    odd = [None, [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] * 16, [1.0, 2.0], []]
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 16)]
    got = vectors.near_duplicates(spark.createDataFrame(data, "vec_id bigint, embedding array<double>"), 0.95).collect()
    assert len(got) == len(data)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    links = {r.vec_id: r.n_links for r in got}
    assert all(links[i] <= near[i].sum() for i in range(len(rows)))
    assert sum(links[i] for i in range(len(rows))) >= 0.97 * near.sum()
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in got if r.vec_id is None or r.vec_id >= 1000)
    want = groups_of(range(len(rows)), np.argwhere(near).tolist())
    assert np.mean([r.component_id == want[r.vec_id] for r in got if r.vec_id is not None and r.vec_id < 1000]) > 0.97


def test_near_duplicates_of_vectors_with_a_common_direction(spark, monkeypatch):
    """Pairs right above the threshold among vectors whose mean has a length of about 0.9; small buckets, so that there are several tables."""
    monkeypatch.setattr(vectors, "BUCKET_ROWS", 16)
    draw = np.random.default_rng(8)
    rows = draw.normal(size=(4000, 32)) * 0.085 + np.eye(32)[0]
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    away = rows[draw.permutation(2000)] - rows[2000:]
    away -= (away * rows[:2000]).sum(axis=1, keepdims=True) * rows[:2000]
    rows[2000:] = 0.951 * rows[:2000] + math.sqrt(1 - 0.951 ** 2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    near = (rows @ rows.T >= 0.95).sum() - len(rows)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>")
    found = sum(r.n_links for r in vectors.near_duplicates(table, 0.95).collect())
    assert near >= 4000 and 0.98 * near <= found <= near


def test_no_vectors(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_finding_repeats_takes_bounded_memory_a_byte():
    data = np.random.default_rng(3).integers(97, 123, 1_000_000, dtype=np.uint8)
    data[900_000:900_300] = data[:300]
    tracemalloc.start()
    found = np.flatnonzero(repeated_windows(data, 200))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == [*range(101), *range(900_000, 900_101)]
    assert peak < 50 * len(data)
