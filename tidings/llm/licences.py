"""Licence scan: compare passages of text with licence templates by the Dice coefficient of their word bigrams.

Texts and templates are normalised to lower-case words. A passage starts at any word that begins a bigram of
the template and is as long as the template. Two bounds prune the work without losing a match: a text is compared only with
templates of which it holds enough bigrams, and a text that holds none of the templates' telling words is left out, because
what remains of any template is too small to reach the threshold.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources.tables import read_table

THRESHOLD = 0.8

# Licence notices by SPDX identifier: short statements as they stand in documents, and the texts of short licences.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS
        IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
        FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version."""),
    ("AGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
    ("GPL-2.0-or-later", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
        any later version."""),
    ("LGPL-2.1-or-later", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
        option) any later version."""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def normalised_words(text: str) -> list[str]:
    """Lower-case words of ASCII letters and digits; the same rule as ``_WORD`` applies to the documents."""
    return "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()


_WORD = "[a-z0-9]+"
# Frequent words and numbers, which tell little about a text.
_COMMON = {"the", "of", "and", "to", "in", "by", "a", "for", "or", "is", "as", "with", "this", "you", "any", "on", "0", "1", "2", "3", "4"}


def bigrams(words: list[str]) -> set[str]:
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def telling_words(templates: list[tuple[str, str]], threshold: float) -> list[str]:
    """Words such that a passage without any of them cannot reach ``threshold`` with any of the templates.

    A passage that lacks m of a template's n bigrams scores 2 (n - m) / (2 n - m) at best.
    """
    telling: set[str] = set()
    for _, text in templates:
        own = bigrams(normalised_words(text))
        left = {b for b in own if not telling & set(b.split())}
        while 2 * len(left) >= threshold * (len(own) + len(left)):
            word, _ = min(Counter(w for b in left for w in set(b.split())).items(), key=lambda x: (len(x[0]) < 5, x[0] in _COMMON, -x[1], x[0]))
            telling.add(word)
            left = {b for b in left if word not in b.split()}
    return sorted(telling)


def _template_column(templates: list[tuple[str, str]]) -> Column:
    rows = []
    for name, text in templates:
        pairs = sorted(bigrams(normalised_words(text)))
        rows.append(F.struct(F.lit(name).alias("name"), F.lit(len(normalised_words(text))).alias("words"), F.split(F.lit(",".join(pairs)), ",").alias("pairs")))
    return F.array(*rows)


def licence_matches(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each document and licence found in it: ``doc_id``, ``licence``, ``dice`` and ``passage``.

    Of templates that match overlapping passages, one that shares more bigrams there and holds the other's too takes the
    place of the other. ``dice`` is the licence's best score in the document and ``passage`` the line or sentence in which the
    first passage with it starts, counted from 0 over those that hold a word. Documents without a licence, null and empty texts
    give no row; rows that repeat a ``doc_id`` count as one document.
    """
    once = lambda value, use: F.transform(F.array(value), use)[0]  # computes a value once for several uses
    held = lambda **columns: F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))  # computes columns once
    low = F.lower("text")
    words = F.transform(F.split(low, "\n|(?<=[.!?:;])\\s"), lambda p: F.regexp_extract_all(p, F.lit(_WORD), 0))
    pieces = docs.filter(low.rlike(f"\\b(?:{'|'.join(telling_words(templates, threshold))})\\b")).select("doc_id", held(pieces=F.filter(words, lambda p: F.size(p) > 0)))
    numbers = F.flatten(F.transform("pieces", lambda p, i: F.array_repeat(i, F.size(p))))
    joined = lambda w: F.slice(F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)), 1, F.size(w) - 1)
    texts = pieces.filter(F.size("pieces") > 0).select("doc_id", held(numbers=numbers, pairs=once(F.flatten("pieces"), joined)))
    enough = lambda t: F.size(F.array_intersect("pairs", t["pairs"])) >= F.size(t["pairs"]) * (threshold / (2 - threshold))
    near = texts.select("doc_id", "numbers", "pairs", held(fits=F.filter(_template_column(templates), enough))).filter(F.size("fits") > 0)

    def match(t: Column, i: Column) -> Column:
        def scored(own: Column) -> Column:
            common = F.size(F.array_intersect(own, t["pairs"]))
            dice = 2 * common / (F.size(own) + F.size(t["pairs"]))
            return F.struct(common.alias("common"), dice.alias("dice"), t["name"].alias("licence"), i.alias("start"), (i + t["words"]).alias("end"), own.alias("own"), t["pairs"].alias("pairs"))

        return once(F.array_distinct(F.slice("pairs", i + 1, t["words"] - 1)), scored)

    def matches(t: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size("pairs") - 1), lambda i: F.array_contains(t["pairs"], F.get("pairs", i)))
        return F.filter(F.transform(starts, lambda i: match(t, i)), lambda m: m["dice"] >= threshold)

    def replaced(m: Column, by: Column) -> Column:
        overlap = (by["licence"] != m["licence"]) & (by["start"] < m["end"]) & (m["start"] < by["end"])
        return overlap & (by["common"] > m["common"]) & (F.size(F.array_intersect(m["own"], by["pairs"])) >= m["common"])

    found = near.select("doc_id", "numbers", held(found=F.flatten(F.transform("fits", matches))))
    best = F.filter("found", lambda m: ~F.exists("found", lambda by: replaced(m, by)))
    rows = F.transform(best, lambda m: F.struct(m["licence"].alias("licence"), m["dice"].alias("dice"), (-F.get("numbers", m["start"])).alias("back")))
    best = found.select("doc_id", F.inline(rows)).groupBy("doc_id", "licence").agg(F.max(F.struct("dice", "back")).alias("best"))
    return best.select("doc_id", "licence", "best.dice", (-F.col("best.back")).alias("passage"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that the stored documents name or quote."""
    return licence_matches(read_table(spark, folder, "documents"))
