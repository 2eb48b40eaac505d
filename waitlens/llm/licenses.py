"""Find licence notices in texts by diagonal voting, with DataFrame functions only.

Every pair of consecutive words in a text is joined, by hash, to the positions
where a template has the same pair. A pair at word i of the text and word j of
the template votes for diagonal i - j, where a notice would start. Votes on one
diagonal, and on neighbouring ones if words were added or left out, cover a part
of the template; a span counts once that part is large enough.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.session import literal_rows

# Phrases that name a licence; each place where their words stand in a row counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Wording of common licence notices, in lower case without punctuation; parts of them count too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution international license": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "free and unencumbered software released into the public domain": "unlicense",
}

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text) -> F.Column:
    """A text's words, with A-Z in lower case: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def word_pairs(words: F.Column) -> F.Column:
    """Every word with the next one; the last has none."""
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.size(words)).alias("next"))


def template_pairs(spark, notices: DataFrame | None, notice_share: float) -> DataFrame:
    """Word pairs of all templates: `first`, `second`, `position`, `template`, `label`, `phrase`, `slack` (words a notice may gain or lose), `needed` (pairs), `pairs`.

    Pairs of short words alone are left out of long notices, as they stand in any text.
    """
    schema = "text string, label string, phrase boolean"
    known = [(*item, True) for item in PHRASES.items()] + [(*item, False) for item in NOTICES.items()]
    templates = literal_rows(spark, known, spark.createDataFrame([], schema).schema)
    if notices is not None:
        templates = templates.union(notices.select(F.col("text").cast("string"), F.col("label").cast("string"), F.lit(False)))
    templates = templates.where("label is not null").select(
        F.xxhash64("text", "label", "phrase").alias("template"), "label", "phrase", words_of(F.col("text")).alias("words")
    )
    short = F.size("words") < 5
    placed = F.transform(word_pairs(F.col("words")), lambda pair, i: F.struct(pair["word"].alias("first"), pair["next"].alias("second"), i.alias("position")))
    telling = F.filter(placed, lambda p: p["second"].isNotNull() & (short | (F.greatest(F.length(p["first"]), F.length(p["second"])) > 4)))
    counted = templates.withColumn("telling", telling).withColumn("pairs", F.size("telling"))
    needed = F.when(short, F.col("pairs")).otherwise(F.greatest(F.lit(3), F.bround(notice_share * F.col("pairs")).cast("int")))
    slack = F.when(short, 0).otherwise(3)
    return counted.select("template", "label", "phrase", slack.alias("slack"), needed.alias("needed"), "pairs", F.inline("telling"))


def find_licenses(docs: DataFrame, notices: DataFrame | None = None, notice_share: float = 0.5) -> DataFrame:
    """Licence phrases and notices in every row's whole `text`.

    Returns `doc_id`, `n_words`, `n_base` (places of phrases), `first_word` and
    `last_word` (their first and last start, words counted from 0; null if none),
    `base_labels` (of phrases), `labels` (of phrases and notices, both sorted and
    comma-joined) and `score`, the largest share of a template found. A notice
    counts once `notice_share` of its telling word pairs are found.

    `notices` (`text`, `label`) names further notices of any length, such as whole
    licence texts; those without a label or with fewer than two words are never found.

    A missing text is empty: no words, no labels, score 0. Repeated rows each
    get the same result; other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    placed = texts.select("doc_id", "version", words_of(F.col("text")).alias("words"))
    placed = placed.select("doc_id", "version", F.posexplode(word_pairs(F.col("words"))).alias("at", "pair")).select("doc_id", "version", "at", "pair.*")
    templates = template_pairs(docs.sparkSession, notices, notice_share).withColumn("hash", F.xxhash64("first", "second"))
    if notices is None:  # a given table may have any size, so Spark chooses the join
        templates = F.broadcast(templates)
    hits = placed.withColumn("hash", F.xxhash64("word", "next")).join(templates, "hash").where("word = first and next = second")
    source, same = ["doc_id", "version"], ["template", "label", "phrase", "slack", "needed", "pairs"]
    # The covered positions of a template are the bits of one number per 64 of them.
    bit, block = F.expr("shiftleft(1L, position % 64)"), F.expr("position div 64").alias("block")
    votes = hits.groupBy(*source, *same, block, (F.col("at") - F.col("position")).alias("diagonal")).agg(F.bit_or(bit).alias("covered"))
    along = Window.partitionBy(*source, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack"), F.lit(True))
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
    spans = spans.groupBy(*source, *same, "span", "block").agg(F.min("diagonal").alias("start"), F.bit_count(F.bit_or("covered")).alias("covered"))
    spans = spans.groupBy(*source, *same, "span").agg(F.min("start").alias("start"), F.sum("covered").alias("covered"))
    found = spans.where("covered >= needed")
    phrase = F.col("phrase")
    labels = lambda kept: F.array_join(F.array_sort(F.collect_set(kept)), ",")
    found = found.groupBy(*source).agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max(F.col("covered") / F.col("pairs")).alias("score"),
    )
    counted = texts.select("doc_id", "version", F.size(words_of(F.col("text"))).cast("long").alias("n_words")).alias("t")
    same_row = F.col("t.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("t.version") == F.col("f.version"))
    joined = counted.join(found.alias("f"), same_row, "left").select("t.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    return joined.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
