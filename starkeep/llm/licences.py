"""Which licence each file of a source tree is under.

Licence notices, in file headers and in licence files, are compared with
template notices by the cosine of their TF-IDF weights. Each passage of a file
is compared by itself and the closest one counts, so neither a long licence text
nor other talk of permissions hides a notice. A file that states no licence
inherits from the nearest directory above it that has a licence file.

Everything is built-in DataFrame functions. Only passages that speak of
licensing are weighed, so the work after the scan grows with the notices. Files with a
null path are reported by their own notice only; null and empty texts state
nothing; of several licence files in one directory the most similar counts,
then the first by licence name.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import stored, temporary_name

#: Template notices: how each licence is usually stated, and the title or opening words of its text.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Licensed under the Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
]
#: A passage that speaks of licensing.
NOTICE = r"(?i)licen[sc]e|permission|redistribut|public\W+domain|creative\W+commons"
#: Passages are up to so many neighbouring pieces; a piece ends with its line or sentence.
PASSAGE_PIECES = 3
PIECE_END = r"\R|(?<=[.;:!?])\s+"
#: Version numbers stay whole.
WORD = r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-][a-z0-9.-]*)?$"
SIMILARITY = 0.6


def notice_passages(text: Column) -> Column:
    """The lower-cased words of each passage that speaks of licensing, sorted."""
    pieces = F.filter(F.split(text, PIECE_END), lambda piece: piece.rlike("[A-Za-z0-9]"))
    passages = [pieces]
    for skipped in range(1, PASSAGE_PIECES):
        following = F.slice(pieces, F.lit(skipped + 1), F.size(pieces))
        passages.append(F.zip_with(passages[-1], following, lambda passage, piece: F.concat_ws(" ", passage, piece)))
    notices = F.filter(F.concat(*passages), lambda passage: passage.rlike(NOTICE))
    return F.transform(F.array_distinct(notices), lambda notice: F.array_sort(F.regexp_extract_all(F.lower(notice), F.lit(WORD), F.lit(0))))


def template_weights() -> tuple[dict[str, float], list[dict[str, float]]]:
    """How telling each word of the templates is, and each template's TF-IDF weights, of unit length."""
    counts = [Counter(re.findall(WORD, text.lower())) for _, text in TEMPLATES]
    uses = Counter(word for words in counts for word in words)
    telling = {word: 1 + log(len(TEMPLATES) / n) for word, n in uses.items()}
    weights = [{word: n * telling[word] for word, n in words.items()} for words in counts]
    lengths = [sqrt(sum(weight**2 for weight in words.values())) for words in weights]
    return telling, [{word: weight / length for word, weight in words.items()} for words, length in zip(weights, lengths)]


def stated_licence(text: Column, similarity: float = SIMILARITY) -> Column:
    """A struct of ``similarity`` and ``licence`` of the template closest to any passage; null if none is close.

    Words are weighted by how few templates have them; words of no template
    lower the cosine by their number.
    """
    telling, templates = template_weights()
    weight_of = F.create_map(*(F.lit(x) for pair in telling.items() for x in pair))
    products = {word: [weight * template.get(word, 0.0) for template in templates] for word, weight in telling.items()}
    products_of = F.create_map(*(F.lit(x) for pair in products.items() for x in pair))
    nothing = F.lit([0.0] * len(TEMPLATES))
    licences = F.lit([licence for licence, _ in TEMPLATES])

    def add_word(sum_: Column, word: Column) -> Column:
        # the n-th use of a word raises the square of its count by 2n - 1
        n = F.when(word == sum_["word"], sum_["n"] + 2).otherwise(1)
        return F.struct(word.alias("word"), n.alias("n"), (sum_["square"] + n * F.coalesce(F.try_element_at(weight_of, word), F.lit(1.0)) ** 2).alias("square"))

    def closest(words: Column) -> Column:
        start = F.struct(F.lit("").alias("word"), F.lit(1).alias("n"), F.lit(0.0).alias("square"))
        length = F.aggregate(words, start, add_word, lambda sum_: F.sqrt(sum_["square"]))
        known = F.filter(F.transform(words, lambda word: F.try_element_at(products_of, word)), F.isnotnull)
        sums = F.aggregate(known, nothing, lambda sums, more: F.zip_with(sums, more, lambda a, b: a + b))
        best = F.array_max(F.zip_with(sums, licences, lambda product, licence: F.struct(product.alias("similarity"), licence.alias("licence"))))
        return F.struct((best["similarity"] / length).alias("similarity"), best["licence"].alias("licence"))

    best = F.array_max(F.transform(notice_passages(text), closest))
    return F.when(text.rlike(NOTICE), F.get(F.filter(F.array(best), lambda found: found["similarity"] >= similarity), F.lit(0)))


def find_licences(files: DataFrame) -> DataFrame:
    """``files`` (path, text and others but text) with ``licence``, ``similarity``, ``found_in`` and ``inherited``.

    ``found_in`` is the path of the file whose notice applies; all are null for
    files without any licence.
    """
    others = [name for name in files.columns if name.lower() not in {"text", "licence", "similarity", "found_in", "inherited"}]
    notice = temporary_name(files, "notice")
    closest = files.select(*others, stated_licence(F.col("text")).alias(notice))
    stated = stored(closest.select(*others, f"{notice}.licence", f"{notice}.similarity"), "stated-licences")

    folder, name = F.regexp_extract("path", r"^(.*)/[^/]*$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    governing = (
        stated.where(name.rlike(LICENCE_FILE) & F.col("licence").isNotNull())
        .groupBy(folder.alias("folder"))
        .agg(F.max_by(F.struct("licence", "similarity", "path"), F.struct("similarity", F.col("licence"), "path")).alias("rule"))
    )
    # every directory that holds files, joined with each directory above it
    folders = stated.where(F.col("licence").isNull() & F.col("path").isNotNull()).select(folder.alias("below")).distinct()
    parts = F.split("below", "/")
    above = folders.select("below", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")).select(
        "below", "depth", F.array_join(F.slice(F.split("below", "/"), F.lit(1), F.col("depth")), "/").alias("folder")
    )
    inherited = above.join(governing, "folder").groupBy("below").agg(F.max_by("rule", "depth").alias("rule"))
    own = F.col("licence").isNotNull()
    return (
        stated.withColumn("below", F.when(~own, folder))
        .join(inherited, "below", "left")
        .select(
            *others,
            F.coalesce("licence", "rule.licence").alias("licence"),
            F.coalesce("similarity", "rule.similarity").alias("similarity"),
            F.when(own, F.col("path")).otherwise(F.col("rule.path")).alias("found_in"),
            (~own & F.col("rule").isNotNull()).alias("inherited"),
        )
    )
