"""The licence of every file of a tree, stated in the file or inherited.

An SPDX identifier is read as it stands. Other statements are compared with
templates by the cosine of their TF-IDF word vectors: each word that tells of a
licence is laid on the first such word of a template, and as many words around it
as the template has are compared, however they are wrapped over lines and whatever
stands beside them. Of the templates above a threshold, the one with the
greatest weight in common gives a file its own licence. A file without one takes
that of the nearest directory above it that has a licence file. Directories are
resolved once each, by joining them with the directories on their path, so a
directory with a third of all files costs no more than any other.

Rules for odd input: a null or empty text states nothing; a file with a null
path has no directory and inherits nothing; a repeated file_id with the same path is one file;
of several licence files in a directory the best match counts, ties to the
smaller name. Columns other than file_id, path and text are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import broadcast_if_small

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted"
# Statements by which common licences are stated in file headers and licence files.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("ISC", "ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", _GNU.format("General Public", "3")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", _GNU.format("General Public", "2")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", _GNU.format("Lesser General Public", "3")),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", _GNU.format("Lesser General Public", "2.1")),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AGPL-3.0", _GNU.format("Affero General Public", "3")),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("BSD-2-Clause", _BSD),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
# Each template has one of these words.
TELLING_WORD = r"licen[cs]ed?|permission|redistribution"
SPDX = r"SPDX-License-Identifier:\s*\(?([A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*)"
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|notice)(\..*)?$"
# Characters read on either side of a telling word; no template is longer.
AROUND = 400


def terms(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")


def _squares(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, word: total + word["weight"] * word["weight"])


def _templates(spark: SparkSession) -> tuple[list[dict], dict[str, float]]:
    """Each template's words, the place of its first telling word and its norm; and the squared weight of each word."""
    rows = spark.createDataFrame(TEMPLATES, "licence string, line string").select("licence", terms(F.col("line")).alias("words")).collect()
    held = Counter(word for row in rows for word in set(row.words))
    weights = {word: math.log(1 + len(rows) / n) for word, n in held.items()}
    return [
        {
            "licence": row.licence,
            "words": sorted(set(row.words)),
            "size": len(row.words),
            "before": next(i for i, word in enumerate(row.words) if re.fullmatch(TELLING_WORD, word)),
            "norm": math.sqrt(sum(weights[word] ** 2 for word in set(row.words))),
        }
        for row in rows
    ], weights


def _best_match(text: Column, templates: list[dict], weights: dict[str, float], least: float) -> Column:
    """The template that a text states with the greatest common weight: struct of common, cosine and licence."""
    known = F.create_map(*[F.lit(value) for pair in weights.items() for value in pair])
    rare = F.lit(math.log(1 + 2 * len(templates)))

    def weighed(part: Column) -> Column:
        weight = lambda word: F.coalesce(F.try_element_at(known, word), rare)
        return F.transform(terms(part), lambda word: F.struct(word.alias("word"), weight(word).alias("weight")))

    # Every part but the first begins with a telling word; the blank keeps the first from being one.
    parts = F.split(F.concat(F.lit(" "), text), rf"(?i)(?<![\p{{L}}\p{{N}}])(?=(?:{TELLING_WORD})(?![\p{{L}}\p{{N}}]))")

    def context(i: Column) -> Column:
        before = F.right(F.get(parts, i - 1), F.lit(AROUND))
        after = F.array_join(F.transform(F.slice(parts, i + 1, F.lit(12)), lambda part: F.left(part, F.lit(AROUND))), "")
        return F.struct(weighed(before).alias("before"), weighed(F.left(after, F.lit(AROUND))).alias("after"))

    def compared(place: Column) -> Column:
        def match(template: dict) -> Column:
            begin, rest = F.size(place["before"]) - template["before"], template["size"] - template["before"]
            words = F.array_distinct(
                F.concat(
                    F.slice(place["before"], F.greatest(begin + 1, F.lit(1)), F.lit(template["before"])),
                    F.slice(place["after"], F.lit(1), F.lit(rest)),
                )
            )
            own = F.lit(template["words"])
            common = _squares(F.filter(words, lambda word: F.array_contains(own, word["word"])))
            cosine = common / (F.sqrt(_squares(words)) * template["norm"])
            return F.struct(common.alias("common"), cosine.alias("cosine"), F.lit(template["licence"]).alias("licence"))

        return F.array(*map(match, templates))

    places = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), context)
    matches = F.flatten(F.transform(places, compared))
    return F.when(F.size(parts) > 1, F.array_max(F.filter(matches, lambda match: match["cosine"] >= least)))


def stated_licences(files: DataFrame, least: float = 0.75) -> DataFrame:
    """file_id, path, name of the licence stated in each file's text (or null) and its cosine (1 for an identifier)."""
    templates, weights = _templates(files.sparkSession)
    text = F.col("text")
    named = F.nullif(F.regexp_replace(F.regexp_extract(text, SPDX, 1), "-(only|or-later)$", ""), F.lit(""))
    telling = F.when(text.rlike(rf"(?i){TELLING_WORD}"), _best_match(text, templates, weights, least))
    # A file may be listed more than once; all its rows state the same.
    return (
        files.select("file_id", "path", named.alias("named"), telling.alias("match"))
        .groupBy("file_id", "path")
        .agg(F.max("named").alias("named"), F.max("match").alias("match"))
        .select(
            "file_id",
            "path",
            F.coalesce("named", "match.licence").alias("licence"),
            F.when(F.col("named").isNotNull(), 1.0).otherwise(F.col("match.cosine")).alias("cosine"),
        )
    )


def directory_of(path: Column) -> Column:
    """The part of a path up to its last slash, without it; empty at the top."""
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def file_licences(files: DataFrame) -> DataFrame:
    """file_id, path, licence, cosine and `source`: `own`, the directory that it is inherited from, or null."""
    stated = stated_licences(files).withColumn("directory", directory_of(F.col("path"))).checkpoint()
    name = F.regexp_extract("path", r"[^/]*$", 0)
    licensed = (
        stated.where(F.col("licence").isNotNull() & name.rlike(LICENCE_FILES))
        .groupBy("directory")
        .agg(F.max_by("licence", F.struct("cosine", "licence")).alias("licence"))
        .select(F.col("directory").alias("above"), F.col("licence").alias("inherited"))
    )
    directories = stated.where("directory is not null").select("directory").distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest"))
    )
    return stated.join(broadcast_if_small(nearest.checkpoint()), "directory", "left").select(
        "file_id",
        "path",
        F.coalesce("licence", "nearest.inherited").alias("licence"),
        "cosine",
        F.when(F.col("licence").isNotNull(), "own").otherwise(F.col("nearest.above")).alias("source"),
    )
