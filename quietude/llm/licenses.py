"""Find licence names and notices in texts by diagonal voting. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# separators: every ASCII character but digits and letters
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# phrases whose every exact occurrence counts, with their labels
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# longer names and opening words of licence notices; a few changed or missing words are tolerated
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted": "isc",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed"
    " on an as is basis": "apache",
}

COVERAGE = 0.8  # of a notice's indexed word pairs that must be found
DRIFT = 2  # words by which neighbouring diagonals may be apart
INDEXED_LETTERS = 5  # a notice's word pair is indexed if one of its words is that long


def templates(spark: SparkSession) -> DataFrame:
    """One row per indexed word pair of a phrase: pair_hash, template, label, exact, pairs, length, place."""
    rows = []
    for number, (phrase, label) in enumerate([*NAMES.items(), *NOTICES.items()]):
        words, exact = phrase.split(), phrase in NAMES
        places = [i for i in range(len(words) - 1)
                  if exact or max(len(words[i]), len(words[i + 1])) >= INDEXED_LETTERS]
        rows += [f"({number}, '{label}', {str(exact).lower()}, {len(places)}, {len(words)}, {i}, "
                 f"'{words[i]}', '{words[i + 1]}')" for i in places]
    table = spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} "
                      "AS t(template, label, exact, pairs, length, place, first, second)")
    return table.withColumn("pair_hash", F.xxhash64("first", "second"))


def scan_licenses(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Find licence names and notices in every whole text.

    The hashes of all word pairs of a text are joined with the pairs of the phrases. Every match votes
    for a diagonal, its place in the text minus its place in the phrase. A diagonal with all pairs is
    an exact occurrence; for notices, neighbouring diagonals are merged, so that an added or missing
    word does not hide them, and kept if they cover most of the phrase within a span of about its length.

    Returns per row doc_id, n_words, n_base (exact occurrences of the names), first_word and last_word
    (smallest and largest start of these), base_labels, labels (with the notices'; both distinct,
    sorted and joined by commas) and score, the largest covered share of a phrase. Null and empty texts
    have no words and score 0; repeated rows stay repeated; an empty table gives an empty result.
    Other columns are ignored.
    """
    words = F.split(F.coalesce("text", F.lit("")), SEPARATOR, -1)
    split = docs.select("doc_id", words.alias("words")).withColumn("row", F.monotonically_increasing_id())
    opening = (F.get("words", F.lit(0)) == "").cast("int")
    closing = ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    placed = split.select("row", "doc_id", "words", (F.size("words") - opening - closing).cast("long").alias("n_words"),
                          opening.alias("opening"), F.posexplode_outer("words").alias("place_in_text", "word"))
    pairs = placed.select(
        "row", "doc_id", "n_words", "place_in_text", (F.col("place_in_text") - F.col("opening")).alias("word_no"),
        F.xxhash64(F.lower("word"), F.lower(F.get("words", F.col("place_in_text") + 1))).alias("pair_hash"),
        F.lower("word").alias("word"), F.lower(F.get("words", F.col("place_in_text") + 1)).alias("next_word"))
    index = F.broadcast(templates(spark))
    same = (pairs["pair_hash"] == index["pair_hash"]) & (pairs["word"] == index["first"]) & (
        pairs["next_word"] == index["second"])
    # the first word of each text stays even without a match, to carry the row
    votes = pairs.join(index, same, "left").where("template is not null or place_in_text = 0").withColumn(
        "diagonal", F.col("word_no") - F.col("place"))

    diagonals = votes.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "pairs", "length", "diagonal").agg(
        F.count("place").alias("votes"), F.min("word_no").alias("low"), (F.max("word_no") + 1).alias("high"))
    previous = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(previous) > DRIFT, F.lit(True))
    spans = diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(previous)).groupBy(
        "row", "doc_id", "n_words", "template", "label", "exact", "pairs", "length", "span").agg(
        F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.min("diagonal").alias("start"))
    compact = F.col("high") - F.col("low") < F.col("length") * 2 - F.floor(F.col("length") * COVERAGE)
    share = F.when(F.col("template").isNotNull() & (F.col("exact") | compact),
                   F.least(F.col("votes") / F.col("pairs"), F.lit(1.0)))
    found = spans.withColumn("share", share).withColumn(
        "base", F.coalesce(F.col("exact") & (F.col("votes") == F.col("pairs")), F.lit(False))).withColumn(
        "notice", F.coalesce(~F.col("exact") & (F.col("share") >= COVERAGE), F.lit(False)))
    start = F.when(F.col("base"), F.col("start")).cast("long")
    joined = lambda keep: F.array_join(F.array_sort(F.collect_set(F.when(keep, F.col("label")))), ",")
    return found.groupBy("row", "doc_id", "n_words").agg(
        F.count_if("base").alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.col("base") | F.col("notice")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")
