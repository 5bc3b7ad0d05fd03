"""Find license notices by voting for the diagonals on which texts and templates agree.

Each word k-gram that a text shares with a template votes for a diagonal: its position in
the text minus its position in the template. An untouched notice puts all of its votes on
one diagonal; one with added or missing words spreads them over neighbouring diagonals,
which are merged before the span is judged by the share of the template that it holds.

Templates are names and usual sentences of licenses, and the full texts in `license_texts`,
cut into passages so that an excerpt is found too.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.words import DOCUMENT_KEY, join_documents, keyed, kgram_hashes, with_word_hashes, words_of

#: Words in a k-gram of a name or a sentence.
GRAM = 2

#: Words in a k-gram of a passage: the full texts hold too many usual pairs of words.
PASSAGE_GRAM = 4

#: Words in a passage; the last one of a text may have up to twice as many.
PASSAGE = 24

#: Names of licenses: a text holds them only whole and unchanged.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: Sentences of public licenses and usual notices; a text may hold them with small changes.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    ("cc", "licensed under cc by 4 0"),
    ("cc", "licensed under cc by nc 4 0"),
    ("cc", "this work is licensed under a creative commons attribution license"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("reserved", "all rights reserved"),
]

#: Share of a notice's k-grams that a span must hold.
MIN_SHARE = 0.7

#: Diagonals so close belong to one place: so many words may be added or missing between them.
SLACK = 3


def license_texts() -> list[tuple[str, str]]:
    """Label and full text of each license; a file's name starts with the label."""
    found = sorted((f.name, f.read_text(encoding="utf-8")) for f in files(__package__).joinpath("license_texts").iterdir())
    return [(re.split(r"[-.]", name)[0], text) for name, text in found]


def license_passages(texts: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Label and words of each passage, without those that licenses of another label hold too.

    A disclaimer that several licenses share tells none of them.
    """
    grams = lambda words: {tuple(words[i : i + PASSAGE_GRAM]) for i in range(len(words) - PASSAGE_GRAM + 1)}
    split = [(label, re.findall(r"[a-z0-9]+", text.lower())) for label, text in texts]
    held: dict[tuple[str, ...], set[str]] = {}
    for label, words in split:
        for gram in grams(words):
            held.setdefault(gram, set()).add(label)
    passages = {}
    for label, words in split:
        starts = range(0, max(len(words) - PASSAGE, 0) + 1, PASSAGE)
        for start in starts:
            passage = words[start : None if start == starts[-1] else start + PASSAGE]
            own = grams(passage)
            if 2 * sum(len(held[g]) > 1 for g in own) < len(own):
                passages[label, " ".join(passage)] = None
    return list(passages)


def license_templates(spark: SparkSession, phrases=PHRASES, notices=NOTICES, texts=None) -> DataFrame:
    """`template`, `label`, `exact`, `gram` (words in a k-gram) and `text` of every template.

    Phrases and notices need two words or more. `texts` are (label, full text) pairs, those of
    `license_texts` by default.
    """
    passages = license_passages(license_texts() if texts is None else texts)
    listed = [(label, True, GRAM, t) for label, t in phrases] + [(label, False, GRAM, t) for label, t in notices]
    listed += [(label, False, PASSAGE_GRAM, t) for label, t in passages]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(listed)], "template int, label string, exact boolean, gram int, text string")


def find_notices(docs: DataFrame, templates: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Every place where a document holds a template.

    `docs` comes from `keyed`. Returns the document key, `label`, `exact`, `first_word`,
    `last_word` (positions from 0) and `share`, the part of the template found there.
    """
    short, long = (kgram_hashes(F.col("word_hashes"), k) for k in (GRAM, PASSAGE_GRAM))
    sought = with_word_hashes(templates, "template", "label", "exact", F.col("gram").alias("words"))
    sought = sought.withColumn("grams", F.when(F.col("words") == GRAM, short).otherwise(long)).select(
        "template", "label", "exact", "words", F.size("grams").alias("length"), F.posexplode("grams").alias("at", "gram")
    )
    hashed = with_word_hashes(docs, *DOCUMENT_KEY)
    n_short = F.greatest(F.size("word_hashes") - (GRAM - 1), F.lit(0)).alias("n_short")
    grams = hashed.select(*DOCUMENT_KEY, n_short, F.posexplode(F.concat(short, long)).alias("place", "gram"))
    # Both lengths of k-grams lie one after the other, and each starts at the first word.
    position = F.col("place") - F.when(F.col("place") >= F.col("n_short"), F.col("n_short")).otherwise(0)
    grams = grams.select(*DOCUMENT_KEY, position.alias("position"), "gram")
    place = [*DOCUMENT_KEY, "template", "label", "exact", "words", "length"]
    # The templates are those above or the caller's own: some ten thousand k-grams.
    votes = (
        grams.join(F.broadcast(sought), "gram")
        .groupBy(*place, (F.col("position") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("held"))
    )
    near = Window.partitionBy(*DOCUMENT_KEY, "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(2**30)).over(near) > SLACK)
    merged = (
        votes.where(~F.col("exact") | (F.size("held") == F.col("length")))
        .withColumn("apart", apart.cast("int"))
        .withColumn("spot", F.sum("apart").over(near))
        .groupBy(*place, "spot")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("held"))).alias("held"),
            F.min(F.col("diagonal") + F.array_min("held")).alias("first_word"),
            F.max(F.col("diagonal") + F.array_max("held") + F.col("words") - 1).alias("last_word"),
        )
    )
    share = F.size("held") / F.col("length")
    return merged.withColumn("share", share).where(F.col("share") >= min_share).select(
        *DOCUMENT_KEY, "label", "exact", "first_word", "last_word", "share"
    )


def _unrivalled(notices: Column) -> Column:
    """Notices, in order, without those whose place fits another license next to them better.

    Some licenses open with almost the same sentence.
    """

    def outdone(n: Column, other: Column) -> Column:
        same_place = (other["first_word"] <= n["last_word"]) & (n["first_word"] <= other["last_word"])
        return F.coalesce(same_place & (other["label"] != n["label"]) & (other["share"] > n["share"]), F.lit(False))

    return F.filter(notices, lambda n, i: ~outdone(n, F.get(notices, i - 1)) & ~outdone(n, F.get(notices, i + 1)))


def scan_licenses(docs: DataFrame, templates: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Per row of `docs`: its words and the license notices in it.

    Takes `doc_id` and `text`; other columns are ignored. Returns `doc_id`, `text_key`,
    `n_words` and `notices`, an array of (first_word, last_word, label, exact, share) in
    order, empty for a text without notices and for a NULL or empty text. Repeated rows are
    each reported.
    """
    docs = keyed(docs)
    notice = F.struct("first_word", "last_word", "label", "exact", "share")
    sorted_where = lambda chosen: F.array_sort(F.collect_list(F.when(chosen, notice)))
    found = find_notices(docs, templates, min_share).groupBy(*DOCUMENT_KEY).agg(
        sorted_where(F.col("exact")).alias("names"), sorted_where(~F.col("exact")).alias("others")
    )
    found = found.select(*DOCUMENT_KEY, F.array_sort(F.concat("names", _unrivalled(F.col("others")))).alias("notices"))
    counted = docs.select(*DOCUMENT_KEY, F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    kind = found.schema["notices"].dataType
    return join_documents(counted, found).withColumn("notices", F.coalesce("notices", F.array().cast(kind)))
