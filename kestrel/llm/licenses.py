"""License mentions and notices in documents, found by diagonal voting.

A notice that stands in a document, perhaps with words added or left out, matches a template in many short runs of words. Each run votes for
the offset between its place in the document and in the template, its diagonal. A phrase must win all votes of one
diagonal; a longer notice may spread its votes over neighbouring diagonals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.words import PUNCTUATION, shingles, word_groups
from kestrel.session import run_folder
from kestrel.sources.warehouse import stage

# Phrases that name a license, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Characteristic sentences of standard notices, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
    "to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
    "published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "all rights reserved": "all-rights-reserved",
}
PHRASE_RUN, NOTICE_RUN = 2, 3
FILTER_BITS = 16


@dataclass(frozen=True)
class Template:
    """Hashes of a text's runs of words, in order."""

    number: int
    label: str
    phrase: bool
    runs: tuple[int, ...]


def _templates(phrases: dict[str, str], notices: dict[str, str]) -> list[Template]:
    texts = [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for t, label in notices.items()]
    out = []
    for number, (text, label, phrase) in enumerate(texts):
        _, _, words, bounds = next(word_groups(pa.array([text]), PUNCTUATION))
        runs = shingles(words, bounds, PHRASE_RUN if phrase else NOTICE_RUN)[0]
        out.append(Template(number, label, phrase, tuple(runs.view(np.int64).tolist())))
    return out


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, coverage: float = 0.7, drift: int = 3,
         text_column: str = "text") -> DataFrame:
    """Find license phrases (of two words or more) and notices in whole texts.

    Words are runs of ASCII letters and digits and of all other characters outside ASCII, with A-Z in lower case. Returns one row per input
    row: ``row`` (a struct of the columns beside the text), ``n_words``, ``places`` (``label, start, words`` of each place of a phrase, by start),
    ``notices`` (``label, start, stop, share`` of each notice with at least ``coverage`` of its runs on diagonals at most ``drift`` apart) and
    ``score``: the best share of a template's votes, 1 for a phrase. Null and empty texts have no words and a score of 0.
    """
    folder = run_folder(docs.sparkSession, "licenses")
    templates = _templates(phrases, notices)
    every = np.array(sorted({r for t in templates for r in t.runs}), dtype=np.int64)
    low = (1 << FILTER_BITS) - 1

    def voting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(low + 1, dtype=bool)
        known[every & low] = True
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, last, words, bounds in word_groups(batch.column(1), PUNCTUATION):
                hits, places, rows = [], [], []
                for size in (PHRASE_RUN, NOTICE_RUN):
                    runs, at = shingles(words, bounds, size)
                    runs = runs.view(np.int64)
                    near = np.flatnonzero(known[runs & low])
                    near = near[np.isin(runs[near], every)]
                    row = np.searchsorted(at, near, side="right") - 1
                    hits.append(runs[near])
                    places.append(near - at[row])
                    rows.append(row)
                row = np.concatenate(rows)
                turn = np.argsort(row, kind="stable")
                offsets = pa.array(np.searchsorted(row[turn], np.arange(last - first + 1)).astype(np.int32))
                votes = pa.StructArray.from_arrays([pa.array(np.concatenate(hits)[turn]), pa.array(np.concatenate(places)[turn].astype(np.int64))],
                                                   ["run", "place"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(number + np.arange(last - first)), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(offsets, votes)], ["row", "number", "n_words", "votes"])
                number += last - first

    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column]).alias("row"),
                         F.col(text_column).cast("string").alias("text"))
    schema = source.select("row").schema.add("number", "long").add("n_words", "long")
    votes = F.lit(None).cast("array<struct<run:bigint,place:bigint>>").alias("votes")
    schema.add(docs.select(votes).schema["votes"])
    read = stage(source.mapInArrow(voting, schema), f"{folder}/votes")

    spark = docs.sparkSession
    places = F.broadcast(spark.createDataFrame(
        [(t.number, t.label, t.phrase, len(t.runs), run, i) for t in templates for i, run in enumerate(t.runs)],
        "template int, label string, phrase boolean, runs int, run bigint, at bigint"))
    diagonals = (read.select("number", F.explode("votes").alias("vote")).select("number", "vote.*").join(places, "run")
                 .groupBy("number", "template", "label", "phrase", "runs", (F.col("place") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("at").alias("won"), F.min("place").alias("first"), F.max("place").alias("last")))
    phrase = (diagonals.where(F.col("phrase") & (F.size("won") == F.col("runs")))
              .select("number", F.struct(F.col("diagonal").alias("start"), F.col("runs").alias("words"), "label").alias("place"), F.lit(None).alias("notice")))
    in_order = Window.partitionBy("number", "template").orderBy("diagonal")
    fresh = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(in_order) > drift).cast("int"), F.lit(1))
    share = F.size(F.array_distinct(F.flatten(F.collect_list("won")))) / F.first("runs")
    notice = (diagonals.where(~F.col("phrase")).withColumn("fresh", fresh).withColumn("cluster", F.sum("fresh").over(in_order))
              .groupBy("number", "template", "label", "cluster")
              .agg(share.alias("share"), F.min("first").alias("start"), (F.max("last") + NOTICE_RUN).alias("stop"), F.first("runs").alias("runs"))
              # A real notice is not spread over much more text than its template.
              .where((F.col("share") >= coverage) & (F.col("stop") - F.col("start") <= 2 * (F.col("runs") + NOTICE_RUN)))
              .select("number", F.lit(None).alias("place"), F.struct("start", "stop", "share", "label").alias("notice")))
    found = (phrase.unionByName(notice).groupBy("number")
             .agg(F.array_sort(F.collect_list("place")).alias("places"), F.array_sort(F.collect_list("notice")).alias("notices")))
    best = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
    return read.join(found, "number", "left").select("row", "n_words", "places", "notices", best.alias("score"))
