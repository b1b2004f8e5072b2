"""Finding licence notices in texts by an exact set-similarity join with templates.

A block matches a template when it holds at least ``share`` of the template's
different words.  Blocks are the lines and, because notices are often wrapped,
overlapping runs of words that go on past line ends.  All words are put in one order, the rarest in the
corpus first.  A matching block must then hold one of the template's first few
words, so only blocks with such a word are joined at all (prefix filter); those
with too few template words (length filter), or with too few left after the
first shared one (positional filter), are dropped before the words are compared.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.text import only_texts, read_documents

#: Phrases that name a licence outright.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common public licence notices.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
SHARE = 0.8
#: Words of a wrapped notice, for each word of its template.
SPREAD = 1.25

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _word_parts(text: Column) -> Column:
    """The words of a small-letter text; an empty part may stand first and last."""
    return F.split(text, _GAP)


def _number_of_words(parts: Column) -> Column:
    only = F.size(parts) == 1
    edges = (F.get(parts, F.lit(0)) == "").cast("int") + (~only & (F.element_at(parts, -1) == "")).cast("int")
    return (F.size(parts) - edges).cast("long")


def _places(words: Column, phrase: str) -> Column:
    """Word numbers at which the words of ``phrase`` stand one after another."""

    def begins(i: Column) -> Column:
        same = F.lit(True)
        for k, word in enumerate(phrase.split()):
            same = same & F.coalesce(F.get(words, i + k) == word, F.lit(False))
        return same

    return F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))), begins)


def word_order(texts: DataFrame, templates: list[tuple[str, str]]) -> list[str]:
    """The templates' words, those in the fewest documents of the corpus first.

    The counts cover all documents; only one row per template word is fetched.
    """
    vocabulary = sorted({w for _, t in templates for w in t.split()})
    held = F.explode(F.array_intersect(_texts(vocabulary), _word_parts(F.lower("text")))).alias("word")
    counts = dict(texts.select(held).groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _prefix(template: str, order: list[str], share: float) -> tuple[list[str], int, list[str]]:
    """A template's words in order, how many of them a block needs, and the first ones, of which it needs one."""
    words = sorted(set(template.split()), key=order.index)
    need = ceil(share * len(words) - 1e-9)
    return words, need, words[: len(words) - need + 1]


def _blocks(low: Column, longest: int) -> Column:
    """The lines of a small-letter text and, if there are several, runs of its words, each after a line end.

    Any ``longest`` words that follow one another stand together in one of the runs.
    """
    step = longest // 2 + 1

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(step))
        return F.transform(starts, lambda i: F.concat(F.lit("\n"), F.array_join(F.slice(words, i, longest + step - 1), " ")))

    wrapped = F.flatten(F.transform(F.array(_word_parts(low)), runs))  # the words are split once
    return F.concat(F.split(low, "\n"), F.when(low.contains("\n"), wrapped).otherwise(_texts([])))


def _most_together(words: Column, template: Column, span: Column) -> Column:
    """The most different template words among any ``span`` words that follow one another."""
    starts = F.sequence(F.lit(1), F.size(words))
    return F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect(F.slice(words, i, span), template))))


def matching_blocks(
    texts: DataFrame, order: list[str], templates: list[tuple[str, str]], share: float = SHARE
) -> DataFrame:
    """(doc_id, label, containment) for every block that holds enough of a template's words.

    In a run of words past line ends they must stand about as close as in the template.
    ``texts`` needs ``doc_id`` and ``text``; a block that matches several times gives several rows.
    """
    index = []
    for label, template in templates:
        words, need, first = _prefix(template, order, share)
        span = ceil(SPREAD * len(template.split()))
        index += [(word, k, label, words, need, span) for k, word in enumerate(first)]
    prefix = sorted({row[0] for row in index})
    entries = F.array(
        *(
            F.struct(
                F.lit(word).alias("word"), F.lit(k).alias("at"), F.lit(label).alias("label"),
                _texts(words).alias("template"), F.lit(need).alias("need"), F.lit(span).alias("span"),
            )
            for word, k, label, words, need, span in index
        )
    )
    by_word = F.broadcast(texts.sparkSession.range(1).select(F.inline(entries)))  # one row per template word at most
    longest = max((row[-1] for row in index), default=1)
    blocks = texts.select("doc_id", F.explode(_blocks(F.lower("text"), longest)).alias("block")).select(
        "doc_id",
        F.array_intersect(_texts(order), _word_parts(F.col("block"))).alias("held"),
        F.when(F.col("block").startswith("\n"), F.col("block")).alias("run"),
    )
    seeds = blocks.select("doc_id", "held", "run", F.explode(F.array_intersect("held", _texts(prefix))).alias("word"))
    shared = F.array_intersect("held", "template")
    left = F.size("held") - F.array_position("held", F.col("word"))
    close = (
        seeds.join(by_word, "word")
        .where(F.size("held") >= F.col("need"))
        .where(F.least(left, F.size("template") - F.col("at") - 1) + F.col("at") + 1 >= F.col("need"))
        .select("doc_id", "label", "need", "run", "template", "span", F.size(shared).alias("common"), F.size("template").alias("size"))
        .where("common >= need")
    )
    together = _most_together(_word_parts(F.col("run")), F.col("template"), F.col("span"))
    close = close.withColumn("common", F.when(F.col("run").isNull(), F.col("common")).otherwise(together))
    return close.where("common >= need").select("doc_id", "label", (F.col("common") / F.col("size")).alias("containment"))


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, share: float = SHARE
) -> DataFrame:
    """Licence phrases and matching templates of every document.

    Words are runs of digits, small letters and non-ASCII characters.
    ``n_base``, ``first_word`` and ``last_word`` tell how often and where the
    phrases of ``PHRASES`` stand; ``labels`` adds those of matching templates.
    ``score`` is 1 for a phrase, else the largest share of a matching template's
    words, else 0.  Null and empty texts have no words and no labels.  Repeated
    rows are each answered; rows without an id get no template labels; an empty
    table gives no rows; other columns of ``docs`` are ignored.
    """
    texts = only_texts(docs)
    order = word_order(texts, templates)
    telling = {w for _, t in templates for w in _prefix(t, order, share)[2]}
    low = texts.select("doc_id", "text", F.lower("text").alias("low")).select(
        "doc_id", "text", "low", _word_parts(F.col("low")).alias("parts")
    )
    named = F.col("low").contains("license") | F.col("low").rlike(rf"cc{_GAP}by")
    words = F.filter(_word_parts(F.translate("text", _CAPITALS, _SMALL)), lambda w: w != "")
    base = low.select(
        "doc_id",
        _number_of_words(F.col("parts")).alias("n_words"),
        F.when(named, words).otherwise(_texts([])).alias("words"),
    ).select("doc_id", "n_words", *(_places(F.col("words"), p).alias(label) for p, label in PHRASES.items()))
    places = F.array_sort(F.concat(*(F.col(f"`{label}`") for label in PHRASES.values())))
    labels = F.array_compact(
        F.array(*(F.when(F.size(F.col(f"`{label}`")) > 0, F.lit(label)) for label in PHRASES.values()))
    )
    base = base.select("doc_id", "n_words", places.alias("places"), labels.alias("named"))

    suspects = low.where(F.arrays_overlap("parts", _texts(sorted(telling)))).select("doc_id", "text")
    matched = (
        matching_blocks(suspects, order, templates, share)
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("matched"), F.max("containment").alias("containment"))
    )
    listed = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    n_base = F.size("places")
    return base.join(matched, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_base.cast("long").alias("n_base"),
        F.get("places", F.lit(0)).cast("long").alias("first_word"),
        F.when(n_base > 0, F.element_at("places", -1)).cast("long").alias("last_word"),
        listed(F.col("named")).alias("base_labels"),
        listed(F.concat("named", F.coalesce("matched", _texts([])))).alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(read_documents(spark, data_dir))
