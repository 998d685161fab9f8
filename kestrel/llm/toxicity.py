"""Toxicity scores of documents: sparse logistic regression on hashed words, word pairs and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import PUNCTUATION, mix, word_groups

FILTER_BITS = 20


def _features(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's words, neighbouring pairs and pairs with one word between, and the row of each hash."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    hashes, rows = [words], [row]
    for gap, salt in ((1, 0x2545F4914F6CDD1D), (2, 0x369DEA0F31A53F85)):
        same = row[gap:] == row[:-gap]
        pair = mix(words[:-gap] * np.uint64(salt) + words[gap:])
        hashes.append(pair[same])
        rows.append(row[gap:][same])
    return np.concatenate(hashes), np.concatenate(rows)


def _common_features(examples: list[np.ndarray], least: int) -> np.ndarray:
    """The features, ascending, of at least ``least`` examples. Most features are rare, so only one sorted copy of all is ever held."""
    every = np.concatenate([*examples, np.zeros(0, np.uint64)])
    every.sort()
    ahead = every[max(least, 1) - 1:]
    return np.unique(ahead[ahead == every[:len(ahead)]])


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0,
             l2: float = 1.0, epochs: int = 6, min_examples: int = 4) -> tuple[np.ndarray, np.ndarray, float]:
    """Follow-the-regularised-leader logistic regression over sets of feature hashes.

    Every feature has its own learning rate, which falls with the gradients it has seen, and features whose accumulated
    gradient stays under ``l1`` keep a weight of exactly zero. Features in fewer than ``min_examples`` examples are left out. Returns the
    hashes with a weight (ascending), their weights, and the bias.
    """
    keys = _common_features(examples, min_examples)
    index = []
    for features in examples:
        place = np.searchsorted(keys, features)
        known = place < len(keys)
        known[known] = keys[place[known]] == features[known]
        index.append(np.append(place[known] + 1, 0))
    z, n = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
    penalty = np.full(len(keys) + 1, l1)
    penalty[0] = 0.0  # place 0 is the bias

    def weights(i: np.ndarray | slice) -> np.ndarray:
        over = np.abs(z[i]) - penalty[i]
        return np.where(over > 0, -np.sign(z[i]) * over / ((beta + np.sqrt(n[i])) / alpha + l2), 0.0)

    for epoch in range(epochs):
        for e in np.random.default_rng(epoch).permutation(len(index)):
            i = index[e]
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[e]
            z[i] += error - (np.sqrt(n[i] + error * error) - np.sqrt(n[i])) / alpha * w
            n[i] += error * error
    w = weights(slice(None))
    used = np.flatnonzero(w[1:])
    return keys[used], w[1:][used], float(w[0])


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 8000, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic") -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the classifier on labelled documents and return its sparse weights.

    ``max_examples`` bounds the labelled rows used; they are chosen by a hash of the id, so a rerun takes the same
    ones. One task fits the model on their feature hashes. Rows without id, label or text are not used. Without any
    example every text scores one half.
    """
    chosen = (labels.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(max_examples))
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    examples = texts.where("text is not null").join(F.broadcast(chosen), "id").select("id", "label", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column(0), batch.column(1)
            for first, last, words, bounds in word_groups(batch.column(2), PUNCTUATION):
                values, rows = _features(words, bounds)
                order = np.argsort(rows, kind="stable")
                cuts = np.searchsorted(rows[order], np.arange(1, last - first))
                sets = [np.unique(x).view(np.int64) for x in np.split(values[order], cuts)]
                yield pa.RecordBatch.from_arrays([ids.slice(first, last - first), marks.slice(first, last - first),
                                                  pa.array(sets, pa.list_(pa.int64()))], ["id", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            at, values = batch.column(2).offsets.to_numpy(), batch.column(2).values.to_numpy().view(np.uint64)
            rows += [(i, label, values[a:b]) for i, label, a, b in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist(), at, at[1:])]
        if rows:
            rows.sort(key=lambda r: r[:2])
            keys, values, bias = fit_ftrl([r[2] for r in rows], np.array([r[1] for r in rows], dtype=float))
            yield pa.RecordBatch.from_arrays([pa.array([*keys.view(np.int64).tolist(), None], pa.int64()),
                                              pa.array([*values.tolist(), bias], pa.float64())], ["feature", "weight"])

    model = (examples.mapInArrow(hashed, "id bigint, label int, features array<bigint>").repartition(1)
             .mapInArrow(fit, "feature bigint, weight double").collect())
    weights = sorted((r.feature % 2**64, r.weight) for r in model if r.feature is not None)
    bias = next((r.weight for r in model if r.feature is None), 0.0)
    return np.array([w[0] for w in weights], dtype=np.uint64), np.array([w[1] for w in weights]), bias


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text_column: str = "text") -> DataFrame:
    """Score every whole text: ``row`` (a struct of all input columns) and ``score``, the estimated probability of toxicity.

    A feature counts once per text. Null and empty texts get the score of a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys, weights, bias = shared.value
        low = np.uint64((1 << FILTER_BITS) - 1)
        known = np.zeros(1 << FILTER_BITS, dtype=bool)
        known[(keys & low).astype(np.int64)] = True
        for texts in batches:
            total = np.full(len(texts), bias)
            for first, _, words, bounds in word_groups(texts, PUNCTUATION):
                values, rows = _features(words, bounds)
                near = known[(values & low).astype(np.int64)]
                values, rows = values[near], rows[near]
                place = np.minimum(np.searchsorted(keys, values), max(len(keys) - 1, 0))
                hit = keys[place] == values if len(keys) else np.zeros(0, dtype=bool)
                found = np.unique(np.stack([rows[hit], place[hit]]), axis=1)
                np.add.at(total, first + found[0], weights[found[1]])
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    # Only the texts leave Spark, once; the rows they belong to wait there.
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), scored(F.col(text_column).cast("string")).alias("score"))
