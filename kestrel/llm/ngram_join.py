"""Set-similarity join of documents on word n-grams, by vertical partitioning of the global n-gram order.

All n-grams of the corpus stand in one global order, rare ones first. Two documents can only reach the wanted Jaccard
similarity if they share an n-gram among their first few in that order, so only those prefixes meet in a join. The order is
then cut into fragments of equal weight; each candidate pair's overlap is counted in every fragment by itself and the
partial overlaps are summed per pair, which spreads very long documents over many tasks.

Groups of copies never expand into all pairs. Documents with equal n-gram sets form one class. Around each shared n-gram,
every class is first compared with one leader only; the links found give provisional groups, and just the pairs that
still lie in different groups are compared afterwards. No link between different groups is lost that way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.words import mix, shingles, word_groups
from kestrel.session import run_folder
from kestrel.sources.warehouse import broadcast_if_small, remove_own, stage

# Bits of an n-gram hash that choose its cell in the table of corpus counts behind the global order.
CELL_BITS = 20
FRAGMENTS = 8


def _ordered_sets(texts: pa.Array, k: int, rank: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per run of rows, the distinct n-grams of each row as 64-bit keys sorted in the global order, with offsets.

    A key is the rank of the hash's cell followed by the remaining hash bits: a one-to-one recoding of the hash.
    """
    for first, last, words, bounds in word_groups(texts):
        grams, at = shingles(words, bounds, k)
        cells = (grams & np.uint64(len(rank) - 1)).astype(np.int64)
        keys = (rank[cells].astype(np.uint64) << np.uint64(64 - CELL_BITS)) | (grams >> np.uint64(CELL_BITS))
        for i in range(last - first):
            keys[at[i]:at[i + 1]].sort()
        fresh = np.ones(len(keys), dtype=bool)
        fresh[1:] = keys[1:] != keys[:-1]
        fresh[at[:-1][np.diff(at) > 0]] = True
        seen = np.zeros(len(keys) + 1, dtype=np.int64)
        np.cumsum(fresh, out=seen[1:])
        yield first, last, keys[fresh], seen[at]


def _set_print(keys: np.ndarray, at: np.ndarray, salt: int = 0) -> pa.Array:
    """A 64-bit print of each set that does not depend on the order of its n-grams."""
    sums = np.zeros(len(keys) + 1, dtype=np.uint64)
    np.cumsum(mix(keys ^ np.uint64(salt)), out=sums[1:])
    return pa.array((sums[at[1:]] - sums[at[:-1]]).view(np.int64))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(values.view(np.int64))).cast(pa.list_(pa.int64()))


def global_order(texts: DataFrame, k: int) -> np.ndarray:
    """Rank of every hash cell by how many n-grams of the whole corpus fall in it, rarest first.

    The table has a fixed number of cells whatever the corpus size. It only decides how few candidates there are:
    any order gives the same links.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, words, bounds in word_groups(batch.column(0)):
                cells = (shingles(words, bounds, k)[0] & np.uint64(len(counts) - 1)).astype(np.int64)
                counts += np.bincount(cells, minlength=len(counts))
        found = np.flatnonzero(counts)
        for i in range(0, len(found), 100_000):
            part = found[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], ["cell", "n"])

    table = texts.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(1 << CELL_BITS, dtype=np.int64)
    totals[table["cell"].to_numpy()] = table["n"].to_numpy()
    order = np.argsort(totals, kind="stable")
    rank = np.empty(len(order), dtype=np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    weight = np.cumsum(totals[order])
    cuts = np.searchsorted(weight, weight[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS)
    return np.concatenate([rank, cuts.astype(np.int32)])


def _need(a: str, b: str, percent: int) -> Column:
    """The smallest overlap with which sets of sizes ``a`` and ``b`` reach the similarity."""
    total = 100 + percent
    return F.expr(f"(({a} + {b}) * {percent}L + {total - 1}) div {total}")


def _similar(pairs: DataFrame, texts: DataFrame, k: int, percent: int, order, folder: str) -> DataFrame:
    """The candidate pairs ``(a, b)`` of document ids that reach the similarity, by their overlaps summed over all fragments.

    An id may stand in several rows. Its texts are compared one by one, and a text that is repeated counts once.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, cuts = order.value[:1 << CELL_BITS], order.value[1 << CELL_BITS:]
        starts = np.concatenate([[0], cuts]).astype(np.uint64) << np.uint64(64 - CELL_BITS)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, keys, at in _ordered_sets(batch.column(1), k, rank):
                fragment = np.searchsorted(starts, keys, side="right") - 1
                row = np.repeat(np.arange(last - first), np.diff(at))
                place = row * FRAGMENTS + fragment
                cut = np.flatnonzero(np.diff(place, prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first:last][row[cut]]), pa.array(np.diff(at)[row[cut]].astype(np.int32)),
                     _set_print(keys, at).take(pa.array(row[cut])), pa.array(fragment[cut].astype(np.int32)),
                     _lists(keys, np.append(cut, len(keys)))], ["id", "n", "print", "fragment", "grams"])

    involved = stage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{folder}/involved")
    sets = stage(texts.join(broadcast_if_small(involved), "id", "left_semi").select("id", "text")
                 .mapInArrow(segments, "id bigint, n int, print bigint, fragment int, grams array<bigint>"), f"{folder}/segments")
    left = (sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("print").alias("print_a"), "fragment", F.col("grams").alias("grams_a"))
            .join(broadcast_if_small(pairs), "a"))
    both = left.join(sets.withColumnRenamed("id", "b"), ["b", "fragment"])
    partial = both.select("a", "b", "n_a", "n", "print_a", "print", "fragment", F.size(F.array_intersect("grams_a", "grams")).alias("common"))
    # Rows that repeat a text give the same overlap again, so a fragment counts by its largest.
    of_fragments = [F.max(F.when(F.col("fragment") == i, F.col("common"))).alias(f"common_{i}") for i in range(FRAGMENTS)]
    common = sum((F.coalesce(f"common_{i}", F.lit(0)) for i in range(FRAGMENTS)), F.lit(0))
    return (partial.groupBy("a", "b", "n_a", "n", "print_a", "print").agg(*of_fragments)
            .where(common >= _need("n_a", "n", percent)).select("a", "b").distinct())


def similar_groups(docs: DataFrame, k: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Groups of documents linked, directly or through others, by word ``k``-gram Jaccard of ``percent`` or more.

    Returns one row per input row: the id column, ``n_shingles`` (distinct k-grams) and ``component_id`` (the smallest id
    reachable through links, its own included). A text of fewer than ``k`` words counts as one shingle; a null, empty or blank text
    has none and links with nothing. Rows that repeat an id count as one document, which links by any of its texts. Rows without an id get a
    null component. Only these rows stay in the shared scratch folder; what was written to find them is removed.
    """
    spark = docs.sparkSession
    result = run_folder(spark, "ngram-join")
    folder = f"{result}/steps"
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    order = spark.sparkContext.broadcast(global_order(texts.select("text"), k))

    def parities(keys: np.ndarray, at: np.ndarray) -> list[pa.Array]:
        """For each set, whether an odd number of its n-grams falls on each of 256 bits."""
        out = []
        for word in range(4):
            bits = np.where((keys >> np.uint64(6)) & np.uint64(3) == word, np.uint64(1) << (keys & np.uint64(63)), np.uint64(0))
            seen = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bits)])
            out.append(pa.array((seen[at[1:]] ^ seen[at[:-1]]).view(np.int64)))
        return out

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = order.value[:1 << CELL_BITS]
        for batch in batches:
            for first, last, keys, at in _ordered_sets(batch.column(1), k, rank):
                n = np.diff(at)
                kept = np.where(n > 0, n - (n * percent + 99) // 100 + 1, 0)
                offsets = np.concatenate([[0], np.cumsum(kept)])
                taken = np.arange(offsets[-1]) + np.repeat(at[:-1] - offsets[:-1], kept)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(n.astype(np.int32)),
                     _set_print(keys, at), _set_print(keys, at, 0x5851F42D4C957F2D),
                     _lists(keys[taken], offsets), *parities(keys, at)],
                    ["id", "n", "print_a", "print_b", "prefix", "p0", "p1", "p2", "p3"])

    sets = stage(texts.mapInArrow(prefixes, "id bigint, n int, print_a bigint, print_b bigint, prefix array<bigint>, "
                                  "p0 bigint, p1 bigint, p2 bigint, p3 bigint"), f"{folder}/sets")
    same = ["n", "print_a", "print_b"]
    classes = stage(sets.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("class")), f"{folder}/classes")
    grams = (sets.join(classes.select(F.col("class").alias("id")).distinct(), "id", "left_semi")
             .select("id", "n", F.posexplode("prefix").alias("pos", "gram")))
    around = Window.partitionBy("gram")
    shared = stage(grams.withColumn("members", F.count(F.lit(1)).over(around))
                   .withColumn("leader", F.min(F.struct("pos", "id", "n")).over(around))
                   .where("members > 1").drop("members"), f"{folder}/shared")

    def may_link(n_a: str, pos_a: str, n_b: str, pos_b: str) -> Column:
        """Whether sets whose first common n-gram has these positions can still overlap enough."""
        return F.least(F.expr(f"{n_a} - {pos_a}"), F.expr(f"{n_b} - {pos_b}")) >= _need(n_a, n_b, percent)

    sketches = classes.select(F.col("class").alias("id")).distinct().join(sets, "id").groupBy("id").agg(
        *[F.max(c).alias(c) for c in ("n", "p0", "p1", "p2", "p3")], F.count(F.lit(1)).alias("rows"))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that reach the similarity. Two sets differ in at least as many n-grams as their parities differ in bits, which
        rules out most pairs without reading their texts."""
        distinct = pairs.groupBy("a", "b").agg(F.min("need").alias("need"))
        one, two = sketches.alias("one"), sketches.alias("two")
        differing = sum((F.bit_count(F.col(f"one.{c}").bitwiseXOR(F.col(f"two.{c}"))) for c in ("p0", "p1", "p2", "p3")), F.lit(0))
        # An id with several texts has no single sketch.
        possible = ((F.col("one.n") + F.col("two.n") - differing) >= 2 * F.col("need")) | (F.col("one.rows") + F.col("two.rows") > 2)
        pairs = stage(distinct.join(one, F.col("a") == F.col("one.id")).join(two, F.col("b") == F.col("two.id"))
                      .where(possible).select("a", "b"), f"{folder}/{name}-pairs")
        links = stage(_similar(pairs, texts, k, percent, order, f"{folder}/{name}"), f"{folder}/{name}-links")
        remove_own(spark, f"{folder}/{name}")
        return links

    ends = [F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")]
    starred = (shared.where((F.col("id") != F.col("leader.id")) & may_link("n", "pos", "leader.n", "leader.pos"))
               .select(F.col("id").alias("x"), F.col("leader.id").alias("y"), _need("n", "leader.n", percent).alias("need"))
               .select(*ends, "need"))
    links = linked(starred, "leaders")
    groups = components(links)

    near = broadcast_if_small(groups)
    grouped = (shared.join(near, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
               .join(near.select(F.col("id").alias("leader_id"), F.col("component").alias("leader_group")),
                     F.col("leader.id") == F.col("leader_id"), "left")
               .withColumn("leader_group", F.coalesce("leader_group", F.col("leader.id")))
               .select("gram", "id", "n", "pos", "group", "leader_group"))
    grouped = stage(grouped, f"{folder}/grouped")
    apart = grouped.where(F.col("group") != F.col("leader_group")).select(
        "gram", F.col("id").alias("x"), F.col("n").alias("n_x"), F.col("pos").alias("pos_x"), F.col("group").alias("group_x"))
    others = grouped.select("gram", F.col("id").alias("y"), "n", "pos", "group")
    crossing = apart.join(others, (apart["gram"] == others["gram"]) & (F.col("group_x") != F.col("group"))
                          & may_link("n_x", "pos_x", "n", "pos"))
    more = linked(crossing.select(*ends, _need("n_x", "n", percent).alias("need")), "others")
    if not more.isEmpty():
        groups = components(links.union(more))

    members = sets.join(classes, same, "left").join(groups.withColumnRenamed("id", "class"), "class", "left")
    found = stage(members.select("id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component", "class", "id").alias("component_id")),
                  f"{result}/groups")
    remove_own(spark, folder)
    return found.withColumnRenamed("id", id_column)
