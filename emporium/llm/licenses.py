"""License scan: a positional index over rare licence words.

Every notice is a template with a mandatory key phrase. The index holds, for each phrase, its
rarest words (by document frequency over the whole corpus) with their positions. A document's
words are looked up in this index once; each hit says where the phrase would have to start. Where
all rare words of a phrase agree on a start, the phrase is verified word by word, and the notice is
scored by the share of its rarity-weighted words that stand at their expected positions.

Only DataFrame functions are used. The counts fetched for the index are one number per word
of the notices, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import let

# Characters that separate words: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


# Rare words of a phrase whose places must agree.
RARE_WORDS = 3


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: str         # must stand in the text, its words consecutive
    text: str           # the usual wording around the phrase
    base: bool = False  # whether the places of its phrase are reported as base findings


NOTICES = (
    Notice("mit", "under the mit license", "released under the mit license", base=True),
    Notice("apache-2", "apache license version 2", "licensed under the apache license version 2 0", base=True),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0", base=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software."""),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    Notice("apache-2", "you may not use this file except in compliance with the license", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    Notice("gpl-3", "gnu general public license version 3",
           "This work is licensed under the GNU General Public License version 3"),
    Notice("gpl-3", "free software foundation either version 3 of the license", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
    Notice("mpl-2", "mozilla public license v 2",
           "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("bsd", "redistribution and use in source and binary forms", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer."""),
    Notice("cc0", "cc0 1 0 universal", "licensed under CC0 1.0 Universal"),
    Notice("unlicense", "free and unencumbered software released into the public domain",
           "This is free and unencumbered software released into the public domain."),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def template_words(text: str) -> list[str]:
    return re.sub(SEPARATORS, " ", text.lower()).split()


def words_of(text: Column) -> Column:
    """The text's words with A-Z lower-cased; an empty string may stand at either end.

    The Kelvin sign lower-cases to an ASCII k, so another letter takes its place first."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("¤"))
    return F.split(F.lower(plain), SEPARATORS)


def document_frequencies(docs: DataFrame, text: str, words: list[str]) -> dict[str, int]:
    """In how many documents each of `words` stands."""
    known = F.array(*[F.lit(w) for w in words])
    rows = (docs.select(F.explode(F.array_intersect(words_of(F.col(text)), known)).alias("word"))
                .groupBy("word").count().collect())
    return {r["word"]: r["count"] for r in rows}


def implied_starts(hits: Column, word: str, at: int) -> Column:
    """Where a phrase would start, for each hit of its word at position `at`."""
    return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - at)


def scan_licenses(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES,
                  result: str = "licenses") -> DataFrame:
    """`docs` with a struct column `result`: `n_words`, `found` (an array with, per notice in
    order, its label, whether it is a base notice, the starts of its phrase counted in words from 0,
    and the best score of its whole wording from 0 to 1).

    A null or empty text has no words and nothing found. Rows are handled one by one, so
    repeated rows and other columns stay as they are; a column named `result` is replaced.
    """
    vocabulary = sorted({w for n in notices for w in template_words(n.text) + n.phrase.split()})
    seen = document_frequencies(docs, text, vocabulary)
    most = max([1, *seen.values()])
    rarity = {w: 1 + math.log(most / max(1, seen.get(w, 0))) for w in vocabulary}

    index = {}  # the rarest words of each phrase, with their positions in it
    for n in notices:
        phrase = n.phrase.split()
        order = sorted(range(len(phrase)), key=lambda k: (-rarity[phrase[k]], k))
        index[n] = [(phrase[k], k) for k in order[:RARE_WORDS]]
    rare = sorted({word for words in index.values() for word, _ in words})

    def found(w: Column) -> Column:
        empty_first = F.when(w[0] == "", 1).otherwise(0)
        empty_last = F.when(F.element_at(w, -1) == "", 1).otherwise(0)
        n_words = F.greatest(F.lit(0), F.size(w) - empty_first - empty_last).cast("long")
        hits = F.filter(F.transform(w, lambda x, i: F.when(x.isin(*rare), F.struct(
            i.alias("at"), x.alias("word")))), lambda h: h.isNotNull())
        return let(hits, lambda h: F.struct(
            n_words.alias("n_words"),
            F.array(*[match(n, w, h, empty_first) for n in notices]).alias("found")))

    def match(n: Notice, w: Column, hits: Column, empty_first: Column) -> Column:
        phrase, wording = n.phrase.split(), template_words(n.text)
        lead = next(k for k in range(len(wording)) if wording[k:k + len(phrase)] == phrase)
        weights = [rarity[x] for x in wording]
        implied = [implied_starts(hits, word, at) for word, at in index[n]]
        starts = F.filter(reduce(F.array_intersect, implied),
                          lambda s: (s >= 0) & (F.slice(w, F.greatest(s, F.lit(0)) + 1, len(phrase))
                                                == F.array(*[F.lit(x) for x in phrase])))
        expected = F.array(*[F.struct(F.lit(k - lead).alias("at"), F.lit(x).alias("word"), F.lit(weights[k]).alias("weight"))
                             for k, x in enumerate(wording)])

        def agreement(s: Column) -> Column:
            stands = lambda e: F.coalesce(F.get(w, s + e["at"]) == e["word"], F.lit(False))
            return F.aggregate(expected, F.lit(0.0), lambda total, e: total + F.when(stands(e), e["weight"]).otherwise(0.0)
                               ) / sum(weights)

        return let(starts, lambda s: F.struct(
            F.lit(n.label).alias("label"), F.lit(n.base).alias("base"),
            F.transform(s, lambda x: (x - empty_first).cast("long")).alias("starts"),
            F.coalesce(F.array_max(F.transform(s, agreement)), F.lit(0.0)).alias("score")))

    return docs.withColumn(result, let(words_of(F.col(text)), found))


def license_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, word count, places and labels of the base phrases, all
    labels, and the score of the notice that fits best."""
    scanned = scan_licenses(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    found = F.filter(F.col("licenses.found"), lambda f: F.size(f["starts"]) > 0)
    base = F.filter(found, lambda f: f["base"])
    places = F.flatten(F.transform(base, lambda f: f["starts"]))

    def labels(fs: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(fs, lambda f: f["label"]))), ",")

    return scanned.select(
        "doc_id", F.col("licenses.n_words").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform(found, lambda f: f["score"])),
                                       F.lit(0.0))).alias("score"))
