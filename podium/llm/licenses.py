"""License scan: find license phrases and notices in texts by diagonal voting.

Every pair of neighbouring words of every text is joined to the places where
the same pair stands in a template. Hits whose text position minus template
position is equal lie on one diagonal, so a template that occurs word for word
fills its diagonal, and one with inserted or missing words fills a few
neighbouring ones. An occurrence is verified by how many different places of the
template stand on such neighbours, so that a text that repeats a few of its
words again and again doesn't pass for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm import wordarrays as wa

#: Words in a rolling hash.
RUN = 2
#: Diagonals at most so far apart belong to one occurrence.
DRIFT = 3
#: The least share of a notice's word pairs that makes an occurrence.
LEAST_SHARE = 0.7


class Template(NamedTuple):
    label: str
    words: str
    #: A phrase must stand word for word; a notice may deviate.
    phrase: bool = False


TEMPLATES = (
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
    Template("apache", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
    Template("cc0", "to the extent possible under law the author has waived all copyright and related rights"),
    Template("epl", "made available under the terms of the eclipse public license which is available at"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
)


def _template_runs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row per word pair of each template; as few as the templates have words."""
    found = wa.words(pa.array([t.words for t in templates]), wa.ALPHANUMERIC)
    hashes, first = wa.shingles(found, RUN)
    rows = [
        (int(hashes[first[n] + i].view("int64")), n, i, int(first[n + 1] - first[n]), t.label, t.phrase)
        for n, t in enumerate(templates)
        for i in range(first[n + 1] - first[n])
    ]
    return spark.createDataFrame(rows, "run long, template int, place int, runs int, label string, phrase boolean")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in wa.slices(batches, "text"):
        found = wa.words(batch.column("text"), wa.ALPHANUMERIC)
        hashes, first = wa.shingles(found, RUN)
        runs = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view("int64")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.counts, pa.int64()), runs], ["doc_id", "n_words", "runs"])


def license_spans(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Find every occurrence of the templates.

    Returns one row per input row: doc_id, n_words and spans, an array of
    (label, phrase, first_word, share) in text order. ASCII upper case is
    folded; words are runs of ASCII letters, digits and non-ASCII characters. A
    null text has no words. Repeated rows are scanned each on their own, and
    other columns are ignored.
    """
    places = _template_runs(documents.sparkSession, templates)
    hits = (
        documents.select("doc_id", "text")
        .mapInArrow(_runs, "doc_id long, n_words long, runs array<long>")
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", "n_words", F.posexplode_outer("runs").alias("at", "run"))
        .join(F.broadcast(places), "run", "left")
        .withColumn("diagonal", F.col("at") - F.col("place"))
    )
    key = ["row", "doc_id", "n_words"]
    votes = hits.groupBy(*key, "template", "label", "phrase", "runs", "diagonal").agg(F.collect_set("place").alias("places"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order)
    occurrence = F.sum(F.when(F.col("phrase") | (apart > DRIFT), 1).otherwise(0)).over(order)
    near = F.array_distinct(F.flatten(F.collect_list("places").over(order.rangeBetween(0, DRIFT))))
    found = F.size(F.when(F.col("phrase"), F.col("places")).otherwise(near)) / F.col("runs")
    share = F.max("found")
    verified = F.when(F.first("phrase"), share == 1.0).otherwise(share >= LEAST_SHARE)
    start = F.greatest(F.min_by("diagonal", F.struct(-F.col("found"), "diagonal")), F.lit(0)).cast("long")
    span = F.struct(start.alias("first_word"), "label", F.first("phrase").alias("phrase"), share.alias("share"))
    return (
        votes.withColumns({"occurrence": occurrence, "found": found})
        .groupBy(*key, "template", "label", "occurrence")
        .agg(F.when(F.first("template").isNotNull() & verified, span).alias("span"))
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        .drop("row")
    )


def license_report(documents: DataFrame) -> DataFrame:
    """Count the license phrases of each document and name its licenses.

    Returns doc_id, n_words, n_base (places of the phrases), first_word and
    last_word (their smallest and largest start, null without any), base_labels
    and labels (of the phrases, and of notices too; distinct, sorted,
    comma-joined) and score (the largest share of a template that was found).
    """
    base = F.filter("spans", lambda s: s["phrase"])

    def joined(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return license_spans(documents).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["first_word"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
