"""Ranked lexical search of many queries at once, sharing the work on terms that queries have in common.

The queries' term sets are mined for sets of terms that several of them contain. These form a graph: single terms at the bottom,
shared sets above, made of smaller ones, and queries on top. For every block of documents each set's partial scores are computed once and every
query adds up the few sets that it consists of, so no document meets the same terms twice.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.words import PUNCTUATION, word_groups
from kestrel.session import run_folder
from kestrel.sources.warehouse import stage

# Queries that are mined and scored together; more queries take several passes.
TOGETHER = 500
# Partial scores held at a time, in documents times term sets.
HELD = 4_000_000


def shared_sets(queries: list[set[int]]) -> tuple[list[list[int]], list[tuple[int, int]], list[list[int]]]:
    """Plan the sums of several term sets so that what they share is added up once.

    Returns ``groups`` of terms that occur in exactly the same queries, ``joins`` of two earlier sets each, and for each query the ``parts``
    that make it up. Sets are numbered in this order: groups, then joins. Of two sets that stand together in several queries, those
    in most queries are joined first.
    """
    holders: dict[int, list[int]] = defaultdict(list)
    for number, terms in enumerate(queries):
        for term in terms:
            holders[term].append(number)
    alike: dict[tuple[int, ...], list[int]] = defaultdict(list)
    for term, held in sorted(holders.items()):
        alike[tuple(held)].append(term)
    parts: list[set[int]] = [set() for _ in queries]
    within: list[set[int]] = []
    for number, held in enumerate(alike):
        within.append(set(held))
        for query in held:
            parts[query].add(number)

    together = Counter(pair for found in parts for pair in combinations(sorted(found), 2))
    waiting = [(-times, pair) for pair, times in together.items() if times > 1]
    heapq.heapify(waiting)
    joins: list[tuple[int, int]] = []
    while waiting:
        times, (a, b) = heapq.heappop(waiting)
        both = within[a] & within[b]
        if len(both) < 2:
            continue
        if len(both) < -times:  # sets were joined elsewhere since
            heapq.heappush(waiting, (-len(both), (a, b)))
            continue
        new = len(within)
        joins.append((a, b))
        within.append(both)
        within[a], within[b] = within[a] - both, within[b] - both
        met: Counter[int] = Counter()
        for query in both:
            parts[query] -= {a, b}
            met.update(parts[query])
            parts[query].add(new)
        for other, times in met.items():
            if times > 1:
                heapq.heappush(waiting, (-times, (other, new)))
    return list(alike.values()), joins, [sorted(found) for found in parts]


def query_terms(items: DataFrame, id_column: str, text_column: str) -> tuple[list, np.ndarray, list[set[int]]]:
    """Ids of the queries, the hashes of all their terms ascending, and each query's terms as places among these."""
    rows = items.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).toArrow()
    ids, found = rows.column("id").to_pylist(), defaultdict(set)
    for first, _, words, bounds in word_groups(rows.column("text").combine_chunks(), PUNCTUATION):
        for row in range(len(bounds) - 1):
            found[ids[first + row]].update(words[bounds[row]:bounds[row + 1]].tolist())
    terms = np.array(sorted(set().union(*found.values())), dtype=np.uint64)
    place = {term: i for i, term in enumerate(terms.tolist())}
    return list(found), terms, [{place[t] for t in held} for held in found.values()]


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For every document (``id``, ``text``) with any words: their number ``n``, and the ``terms`` it holds with their ``times``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, bounds in word_groups(batch.column(1), PUNCTUATION):
                place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                hit = np.flatnonzero(terms[place] == words)
                row = np.searchsorted(bounds, hit, side="right") - 1
                keys, times = np.unique(row * len(terms) + place[hit], return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(last - first + 1) * len(terms)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(offsets, pa.array((keys % len(terms)).astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64)))], ["id", "n", "terms", "times"])

    return docs.mapInArrow(counted, "id bigint, n bigint, terms array<int>, times array<bigint>").where("n > 0")


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` best rows of each query, given as query, score, whether the id is missing, and id; and their rank from 0."""
    query, score, missing, ids = found
    order = np.lexsort((ids, missing, -score, query))
    starts = np.searchsorted(query[order], query[order])
    kept = order[np.arange(len(order)) - starts < k]
    return [values[kept] for values in found]


def _search(docs: DataFrame, items: DataFrame, k: int, item_column: str, text_column: str, folder: str) -> DataFrame | None:
    """Search for queries that fit into one pass; see ``search``."""
    spark = docs.sparkSession
    ids, terms, queries = query_terms(items, item_column, text_column)
    if not len(terms):
        return None
    counts = stage(term_counts(docs, terms), f"{folder}/counts")
    documents, words = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
    weights = np.zeros(len(terms), dtype=np.int64)
    for term, holding in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))

    groups, joins, parts = shared_sets(queries)
    group_of = np.zeros(len(terms), dtype=np.int64)
    for number, held in enumerate(groups):
        group_of[held] = number
    sets = len(groups) + len(joins)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, dtype=np.int64) for _ in range(4)]
        least = np.zeros(len(parts), dtype=np.int64)  # a document with a lower score is not among a query's best
        step = max(HELD // sets, 1)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                held, times = rows.column(2), rows.column(3).flatten().to_numpy()
                row = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
                term = held.flatten().to_numpy()
                size = 10 + 90 * rows.column(1).to_numpy() * documents // words
                part = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * size[row]))
                sums = np.zeros((sets, len(held)), dtype=np.int64)
                np.add.at(sums, (group_of[term], row), part)
                for number, (a, b) in enumerate(joins, len(groups)):
                    np.add(sums[a], sums[b], out=sums[number])
                scores = np.stack([sums[found].sum(axis=0) for found in parts])
                query, row = np.nonzero(scores >= np.maximum(least, 1)[:, None])
                missing = rows.column(0).is_null().to_numpy(zero_copy_only=False).astype(np.int64)
                numbers = rows.column(0).fill_null(0).to_numpy()
                new = [query, scores[query, row], missing[row], numbers[row]]
                best = _best([np.concatenate(pair) for pair in zip(best, new)], k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(parts)) == k)
                last = np.searchsorted(best[0], full, side="right") - 1
                least[full] = best[1][last]
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array(best[1]), pa.array(best[3], mask=best[2] == 1)], ["query", "score", "id"])

    found = counts.mapInArrow(scored, "query bigint, score bigint, id bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    kind = items.schema[item_column].dataType.simpleString()
    names = spark.createDataFrame(list(enumerate(ids)), f"query bigint, item {kind}")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item", "rank", "id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` documents that match each query best, by rare terms, how often they occur, and the document's length.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z lower-cased. A term weighs ``w = floor(1000 ln((2N + 2) / (2 df +
    1)))`` and adds ``w * (10**9 tf div (1000 tf + 8 m))`` once per query, where ``m = 10 + 90 n N div L`` follows from the document's ``n`` terms, the
    ``N`` documents with terms and all their ``L`` terms. All statistics cover all documents.

    Returns the item column, ``rank`` from 1, the id column and ``score``. Documents with score 0 are left out, so a query without known terms has no
    rows. Equal scores rank by ascending id, missing ids last. Null and empty texts match nothing. Rows that repeat a query's id are one
    query with the terms of all; documents that repeat an id rank by themselves.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ranking")
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    passes = -(-items.count() // TOGETHER)
    out = None
    for number in range(passes):
        turn = F.pmod(F.xxhash64(item_column), F.lit(passes)) == number
        found = _search(texts, items.where(turn), k, item_column, item_text_column, f"{folder}/{number}")
        if found is not None:
            found = stage(found, f"{folder}/{number}/found")
            out = found if out is None else out.unionByName(found)
    if out is None:
        out = items.limit(0).select(F.col(item_column).alias("item"), F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("id"),
                                    F.lit(0).cast("bigint").alias("score"))
    return out.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
