"""Licence notices found by a positional index of rare words.

Document frequencies over the whole table tell the rarest words of each
template's mandatory key phrase.  The index maps each such word to postings:
the templates that have it and its offset in their key phrases.  Each place of
an indexed word in a text thus proposes places where a key phrase would begin.
Where the postings of two rare words agree on the place, the whole key phrase
is verified, and the rest of the template is aligned with the text to score the
match.  Texts without indexed words are left after one set lookup per word.
Templates are rows of the index, so more of them add no further expressions.
There is no shuffle but that of the word frequencies.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import PLAIN_WORD, fold


class Template(NamedTuple):
    label: str
    text: str  # folded words, space-joined
    key: str   # the part of the text that must stand in full


# Notices that count as places: the whole phrase is its own key.
PHRASES = (
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
)

# Sentences of well-known licences and their notices, which only add labels.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
             " and associated documentation files", "permission is hereby granted free of charge"),
    Template("apache-2", "you may not use this file except in compliance with the license",
             "use this file except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("gpl-3", "licensed under the gnu general public license version 3",
             "gnu general public license version 3"),
    Template("gpl-3", "under the terms of the gnu general public license as published by the free software foundation"
             " either version 3 of the license", "free software foundation either version 3"),
    Template("gpl-2", "under the terms of the gnu general public license as published by the free software foundation"
             " either version 2 of the license", "free software foundation either version 2"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "permission to use copy modify and or distribute this software"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software released into the public domain"),
)


def rarest_words(words: DataFrame, templates: tuple[Template, ...]) -> list[tuple[str, str]]:
    """The two key-phrase words that the fewest texts have, for each template.

    ``words`` has a column of word lists.  The driver receives one count for
    each word of the key phrases.  A key phrase of one word has it twice.
    """
    vocabulary = sorted({w for t in templates for w in t.key.split()})
    found = words.select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word"))
    texts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    ranked = [sorted(set(t.key.split()), key=lambda w: (texts.get(w, 0), w)) for t in templates]
    return [(words[0], words[min(1, len(words) - 1)]) for words in ranked]


def _proposed(templates: tuple[Template, ...], rare: list[str]) -> Column:
    """Key-phrase beginnings proposed by one rare word of each template, as ``start * templates + template``.

    A phrase can have its rare word more than once; any one of its places will do.
    """
    postings: dict[str, list[int]] = {}
    for number, (template, word) in enumerate(zip(templates, rare)):
        postings.setdefault(word, []).append(number - template.key.split().index(word) * len(templates))
    index = F.create_map(*(x for word, places in postings.items()
                           for x in (F.lit(word), F.lit(places).cast("array<long>"))))
    hits = F.filter("hits", lambda h: h.word.isin(list(postings)))
    return F.flatten(F.transform(hits, lambda h: F.transform(
        F.element_at(index, h.word), lambda place: h.at * len(templates) + place)))


def _verified(templates: tuple[Template, ...], proposed: Column) -> Column:
    """``template, start`` of the proposals where the whole key phrase stands."""
    keys = F.array(*(F.lit(t.key.split()) for t in templates))
    places = F.transform(F.filter(proposed, lambda p: p >= 0), lambda p: F.struct(
        (p % len(templates)).cast("int").alias("template"), F.floor(p / len(templates)).cast("int").alias("start")))
    return F.filter(places, lambda p: F.slice("words", p.start + 1, F.size(F.get(keys, p.template)))
                    == F.get(keys, p.template))


def _aligned(templates: tuple[Template, ...], place: Column) -> Column:
    """Share of the template's words that stand at their places around a key phrase."""
    leads = [f" {t.text} ".index(f" {t.key} ") for t in templates]
    leads = F.lit([len(t.text[:at].split()) for t, at in zip(templates, leads)])
    text = F.get(F.array(*(F.lit(t.text.split()) for t in templates)), place.template)
    begin = place.start - F.get(leads, place.template)
    same = F.filter(text, lambda word, i: F.coalesce(F.get("words", begin + i) == word, F.lit(False)))
    return F.size(same) / F.size(text)


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_scan(docs: DataFrame) -> DataFrame:
    """Licence labels, places and score of every row.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: ``n_base`` counts the places of the plain phrases,
    ``labels`` also has those of longer notices, and ``score`` is the best
    aligned share of any template found.  A null text is empty: no words, no
    places, score 0.  Rows are judged alone, so repeated rows get equal results.
    """
    templates = PHRASES + NOTICES
    words = docs.select("doc_id", F.regexp_extract_all(fold(F.col("text")), F.lit(PLAIN_WORD), F.lit(0)).alias("words"))
    rare = rarest_words(words, templates)
    indexed = sorted({word for pair in rare for word in pair})
    placed = F.transform("words", lambda w, i: F.struct(i.cast("long").alias("at"), w.alias("word")))
    hits = F.when(F.arrays_overlap("words", F.lit(indexed)), F.filter(placed, lambda h: h.word.isin(indexed)))
    looked = words.withColumn("hits", F.coalesce(hits, F.array().cast("array<struct<at: bigint, word: string>>")))
    agreed = F.array_intersect(*(_proposed(templates, list(column)) for column in zip(*rare)))
    found = looked.select("doc_id", "words", _verified(templates, agreed).alias("places"))
    base = F.filter("places", lambda p: p.template < len(PHRASES))
    names = F.lit([t.label for t in templates])
    found = found.select("*", base.alias("base"))
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        _joined(F.transform("base", lambda p: F.get(names, p.template))).alias("base_labels"),
        _joined(F.transform("places", lambda p: F.get(names, p.template))).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: _aligned(templates, p))), F.lit(0.0)).alias("score"))
