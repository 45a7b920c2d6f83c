"""License notices in documents: exact phrases, and an exact set-similarity join
of text windows with notice templates. DataFrame functions only.

A text matches a template when a run of its words, at most SPREAD times as long
as the template, holds at least THRESHOLD percent of the template's distinct
words, among them its license's NAMES, and no other TERMS than the template: one such word makes
another license of it. Line breaks do not matter. Windows overlap by the longest such run, so
every run lies whole in one of them.

The join is exact. Words are ordered from rare to common over all windows; a
window and a template that share enough words must share one within the first
few of each, so only those are joined. Pairs whose remaining words cannot reach
the threshold any more, by the windows' sizes or by the positions of the shared
word, are dropped before the whole sets and then the runs are compared. Only
words of the templates can add to an overlap, so all others are left out of the sets.

A-Z are lowered. Words are runs of ASCII letters and digits and of any
non-ASCII characters. Null texts are empty: no words, no labels, score 0.
"""

from __future__ import annotations

import re
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import fresh_dir

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases and the labels they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Common notices and their labels.
TEMPLATES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This library is free software licensed under the GNU Lesser General Public License": "lgpl",
    "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
    "Released under the MIT License.": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is dedicated to the public domain": "public-domain",
    "Copyright all rights reserved.": "reserved",
}
# The terms that a Creative Commons attribution license can add: in its short and in its long name.
ADDED = {"nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
for _terms in ((), ("nc",), ("nd",), ("sa",), ("nc", "nd"), ("nc", "sa")):
    _label = "-".join(("cc-by", *_terms))
    TEMPLATES[f"Licensed under CC {'-'.join(('BY', *_terms))} 4.0."] = _label
    TEMPLATES[f"This work is licensed under a Creative Commons {'-'.join(('Attribution', *(ADDED[t] for t in _terms)))} International License"] = _label
TERMS = ("affero", "lesser", *ADDED, *(name.lower() for name in ADDED.values()))
NAMES = ("apache", "cc", "commons", "domain", "gnu", "mit", "mozilla")
THRESHOLD = 85
# Names, years and the like may stand between a notice's words.
SPREAD = 2


def _lowered(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _framed_words(text: Column) -> Column:
    """Every word with one space on both sides."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(_lowered(F.coalesce(text, F.lit(""))), SEPARATORS, " ")), F.lit(" "))


def _phrase_columns(docs: DataFrame) -> DataFrame:
    """Word counts and the places of the phrases. `words` is every word with one
    space on both sides, so a place's word number is the spaces before it."""
    docs = docs.withColumn("words", _framed_words(F.col("text")))
    words = F.col("words")
    firsts, lasts, counts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        framed = f" {phrase} "
        here = words.contains(framed)
        at = F.locate(framed, words)
        end = F.locate(framed[::-1], F.reverse(words))
        firsts.append(F.when(here, _spaces(F.substring(words, F.lit(1), at)) - 1))
        lasts.append(F.when(here, _spaces(F.substring(words, F.lit(1), F.length(words) - end - len(framed) + 2)) - 1))
        counts.append(F.when(here, F.regexp_count(words, F.lit(f"(?<= ){phrase}(?= )"))).otherwise(0))
        labels.append(F.when(here, F.lit(label)))
    return docs.select(
        "doc_id",
        "key",
        F.when(words == "  ", 0).otherwise(_spaces(words) - 1).cast("long").alias("n_words"),
        reduce(Column.__add__, counts).cast("long").alias("n_base"),
        F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"),
        F.array_sort(F.array_compact(F.array(*labels))).alias("base"),
    )


def _template_words(notice: str) -> list[str]:
    return re.sub(SEPARATORS, " ", notice.lower()).split()


def template_matches(docs: DataFrame, templates: dict[str, str] | None = None, percent: int = THRESHOLD) -> DataFrame:
    """(key, label, share) for every window of `docs` (key, text) and template where a run
    of words holds at least `percent` percent of the template's words."""
    spark = docs.sparkSession
    templates = templates or TEMPLATES
    spans = {notice: SPREAD * len(_template_words(notice)) for notice in templates}
    sets = {notice: sorted(set(_template_words(notice))) for notice in templates}
    needed = {notice: ceil(len(words) * percent / 100) for notice, words in sets.items()}
    least, longest = min(needed.values()), max(spans.values())
    vocabulary = sorted({*TERMS, *(word for words in sets.values() for word in words)})
    # Words of no template become dots, which keep the others' distances.
    others = f"(?<= )(?!(?:{'|'.join(vocabulary)}) )[^ ]++"
    texts = docs.select("key", F.split(F.trim(F.regexp_replace(_framed_words(F.col("text")), others, ".")), " ").alias("all"))
    last = F.greatest(F.ceil(F.size("all") / longest) - 2, F.lit(0)).cast("int")
    windows = texts.select("key", "all", F.explode(F.sequence(F.lit(0), last)).alias("k")).select("key", F.slice("all", F.col("k") * longest + 1, F.lit(2 * longest)).alias("run"))
    path = f"{fresh_dir(spark, 'license-windows')}/windows"
    windows.withColumn("words", F.array_except("run", F.array(F.lit("."), F.lit("")))).where(F.size("words") >= least).write.parquet(path)
    windows = spark.read.parquet(path)

    # One row per word of the templates.
    counted = dict(windows.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    rank = {word: k for k, word in enumerate(sorted(vocabulary, key=lambda w: (counted.get(w, 0), w)))}
    probes = []
    for notice, words in sets.items():
        ordered = sorted(words, key=rank.__getitem__)
        probes += [(word, spans[notice], templates[notice], ordered, needed[notice], at) for at, word in enumerate(ordered[: len(words) - needed[notice] + 1])]
    probe_table = spark.createDataFrame(probes, "word string, span int, label string, template array<string>, needed int, at int")

    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    ordered = F.array_sort(F.transform("words", lambda w: F.struct(ranks[w].alias("rank"), w.alias("word"))))
    prefixes = windows.select("key", "run", "words", F.size("words").alias("size"), ordered.alias("ordered"))
    prefixes = prefixes.select("key", "run", "words", "size", F.posexplode(F.slice("ordered", F.lit(1), F.col("size") - least + 1)).alias("place", "entry"))
    rest = F.least(F.size("template") - F.col("at"), F.col("size") - F.col("place"))
    possible = (F.col("size") >= F.col("needed")) & (F.least("at", "place") + rest >= F.col("needed"))
    met = prefixes.withColumn("word", F.col("entry.word")).join(F.broadcast(probe_table), "word").where(possible)
    whole = met.where(F.size(F.array_intersect("words", "template")) >= F.col("needed"))
    terms = F.array(*map(F.lit, TERMS))
    telling = F.array_intersect("template", F.array(*map(F.lit, TERMS + NAMES)))

    def shared(run: Column) -> Column:
        same = (F.size(F.array_except(telling, run)) == 0) & (F.size(F.array_except(F.array_intersect(run, terms), "template")) == 0)
        return F.when(same, F.size(F.array_intersect(run, "template"))).otherwise(0)

    # Runs of the template's own length are compared too: a longer one may reach into the next notice.
    lengths = (F.col("span"), (F.col("span") / SPREAD).cast("int"))
    held = F.transform(F.sequence(F.lit(1), F.size("run")), lambda at: F.greatest(*(shared(F.slice("run", at, n)) for n in lengths)))
    return whole.withColumn("shared", F.array_max(held)).where("shared >= needed").select("key", "label", (F.col("shared") / F.size("template")).alias("share"))


def license_scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, the number of phrase places (n_base)
    with the smallest and largest word number where one starts, the phrases'
    labels (base_labels), these and the templates' labels (labels), and a score:
    1 with a phrase, else the largest share of a matching template's words.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    found = template_matches(keyed).groupBy("key").agg(F.collect_set("label").alias("extra"), F.max("share").alias("share"))
    joined = _phrase_columns(keyed).join(found, "key", "left")
    every = F.array_sort(F.array_distinct(F.concat("base", F.coalesce("extra", F.array().cast("array<string>")))))
    return joined.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
