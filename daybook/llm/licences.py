"""Licence notices found through a positional index of rare words.

Each notice is a template with a key phrase.  The index lists where each word stands in the key
phrases.  A document looks up its own rarest licence words there: as many as any
phrase that it could hold needs.  Where a second rare word of the phrase stands at the right
distance, the whole phrase is compared.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.storage import read_table

#: Everything but ASCII letters, digits and characters beyond ASCII, in lower-cased text.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A notice: its label, the key phrase that must stand there, and the text around it that adds to the score."""

    label: str
    phrase: str
    text: str = ""

    def key_words(self) -> list[str]:
        return self.phrase.split()

    def words(self) -> list[str]:
        return [word for word in re.split(BREAKS, self.text.lower()) if word] or self.key_words()

    def key_start(self) -> int:
        """Where the key phrase begins in the text."""
        words, key = self.words(), self.key_words()
        return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


BASE = (
    Template("gpl", "gnu general public license", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    Template("apache", "apache license", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License."""),
    Template("cc-by", "cc by"),
    Template("mit", "mit license", "This project is licensed under the MIT License"),
)
#: Wordings of well-known public licences.
MORE = (
    Template("lgpl", "gnu lesser general public license", """
        This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License
        as published by the Free Software Foundation"""),
    Template("agpl", "gnu affero general public license", """
        it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"""),
    Template("mpl", "mozilla public license", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
        with this file, You can obtain one at"""),
    Template("epl", "eclipse public license", """
        This program and the accompanying materials are made available under the terms of the Eclipse Public License"""),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0 universal"),
    Template("bsd", "redistribution and use in source and binary forms", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer."""),
    Template("mit", "permission is hereby granted free of charge", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""),
    Template("isc", "permission to use copy modify and or distribute this software", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""),
    Template("zlib", "this software is provided as is without any express or implied warranty", """
        This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for
        any damages arising from the use of this software."""),
    Template("unlicense", "free and unencumbered software released into the public domain", """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software"""),
    Template("boost", "boost software license", "Distributed under the Boost Software License, Version 1.0."),
    Template("apache", "www apache org licenses license 2 0"),
)


def words_of(text: Column) -> Column:
    """Words of the text with A-Z lowered; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, BREAKS), "")


def strings(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def word_rarity(documents: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency, over all documents, of the words in the templates' phrases."""
    vocabulary = sorted({word for t in templates for word in t.phrase.split()})
    present = F.array_intersect(words_of(F.col("text")), strings(vocabulary))
    # a row for each word of the templates, and one for the number of documents
    counted = documents.select(F.explode(F.concat(present, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    count = {row["word"]: row["count"] for row in counted.collect()}
    return {word: math.log((count.get("", 0) + 1) / (count.get(word, 0) + 1)) for word in vocabulary}


def index_of(templates: tuple[Template, ...]) -> Column:
    """For each word of a key phrase, the templates that have it and where: a map to arrays of ``template, offset``."""
    postings: dict[str, list[Column]] = {}
    for i, template in enumerate(templates):
        for offset, word in enumerate(template.key_words()):
            postings.setdefault(word, []).append(F.struct(F.lit(i).alias("template"), F.lit(offset).alias("offset")))
    return F.create_map(*[part for word, found in postings.items() for part in (F.lit(word), F.array(*found))])


def scan_licences(
    documents: DataFrame, base: tuple[Template, ...] = BASE, more: tuple[Template, ...] = MORE
) -> DataFrame:
    """Licence notices of each document.

    Result: ``doc_id, n_words, n_base`` (places of base phrases), ``first_word``
    and ``last_word`` (their smallest and largest start, null if none),
    ``base_labels``, ``labels`` (sorted, comma-joined, without repeats) and
    ``score``: 0 without a notice, else the largest share of a notice's words
    found in place.

    Null and empty texts have no words.  Equal rows are scanned one by one.
    """
    templates = base + more
    rarity = word_rarity(documents, templates)
    ranked = [sorted(set(t.key_words()), key=lambda w: (-rarity[w], w)) for t in templates]
    phrases = F.array(*[strings(t.key_words()) for t in templates])
    texts = F.array(*[strings(t.words()) for t in templates])
    key_starts = F.array(*[F.lit(t.key_start()) for t in templates])
    # the second rarest word of each phrase, and where it stands
    partners = F.array(*[F.struct(F.lit(r[1]).alias("word"), F.lit(t.key_words().index(r[1])).alias("offset")) for t, r in zip(templates, ranked, strict=True)])

    scanned = documents.select("doc_id", words_of(F.col("text")).alias("_words"))
    own = F.array_intersect("_words", strings(sorted(rarity)))
    anchors = strings(sorted({words[0] for words in ranked}))
    scanned = scanned.withColumn("_own", F.when(F.arrays_overlap("_words", anchors), own))
    # phrases whose words the document has, each with the rarity of its rarest word
    possible = [F.when(F.size(F.array_except(strings(words), "_own")) == 0, F.lit(rarity[words[0]])) for words in ranked]
    scanned = scanned.withColumn("_least", F.when(F.col("_own").isNotNull(), F.array_min(F.array(*possible))))
    by_word = F.create_map(*[F.lit(part) for pair in rarity.items() for part in pair])
    looked_up = F.when(F.col("_least").isNotNull(), F.filter("_own", lambda word: by_word[word] >= F.col("_least")))
    scanned = scanned.withColumn("_rarest", looked_up)

    hits = F.filter(
        F.transform("_words", lambda word, i: F.struct(word.alias("word"), i.alias("at"))),
        lambda hit: F.array_contains("_rarest", hit["word"]),
    )
    index = index_of(templates)
    starts = F.flatten(F.transform(hits, lambda hit: F.transform(
        index[hit["word"]], lambda p: F.struct(p["template"].alias("template"), (hit["at"] - p["offset"]).alias("at"))
    )))

    def stands(start: Column) -> Column:
        """Whether the key phrase stands at ``start``: first its second rarest word, then all."""
        partner, phrase = partners[start["template"]], phrases[start["template"]]
        near = F.get("_words", start["at"] + partner["offset"]) == partner["word"]
        return (start["at"] >= 0) & near & (F.slice("_words", F.greatest(start["at"], F.lit(0)) + 1, F.size(phrase)) == phrase)

    def share_in_place(start: Column) -> Column:
        text, begin = texts[start["template"]], start["at"] - key_starts[start["template"]]
        return F.size(F.filter(text, lambda word, i: F.get("_words", begin + i) == word)) / F.size(text)

    found = F.when(F.col("_rarest").isNotNull(), F.array_distinct(F.filter(starts, stands)))
    nothing = F.array().cast("array<struct<template:int,at:int>>")
    scanned = scanned.withColumn("_found", F.coalesce(found, nothing))
    scanned = scanned.withColumn("_base", F.filter("_found", lambda start: start["template"] < len(base)))
    names = strings([t.label for t in templates])

    def labels(starts: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(starts, lambda start: names[start["template"]]))), ",")

    return scanned.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.size("_base").cast("long").alias("n_base"),
        F.array_min("_base.at").cast("long").alias("first_word"),
        F.array_max("_base.at").cast("long").alias("last_word"),
        labels("_base").alias("base_labels"),
        labels("_found").alias("labels"),
        F.coalesce(F.array_max(F.transform("_found", share_in_place)), F.lit(0.0)).alias("score"),
    )


def licences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases of each document, with labels and a score."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
