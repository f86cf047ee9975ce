"""Licence scans: TF-IDF cosine of notices to templates, and inheritance from the nearest directory.

Every line of a file may be a licence notice, and so may the comment at its start, each sentence of that comment,
and a licence file as a whole.  All become sparse TF-IDF vectors that are joined with those of the templates by word.  A licence file covers its directory: files
without a notice of their own take the licence of the nearest directory above them that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import packed, unpacked
from tidepool.llm.storage import written

# Licence and wording of common short notices and header texts.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met. BSD license."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License. CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright. Released to the public domain under the CC0 license."),
]
# Every template has one of these, so a line without them is no notice.
NOTICE_WORDS = r"(?i)licen[sc]e|redistribut|permission|copyright"
LICENSE_FILE_NAMES = r"(?i)^(un)?licen[sc]e|^copying|^notice"
MIN_COSINE = 0.7
# The first line that is neither blank nor starts with a comment mark.
_CODE_LINE = r"(?m)^(?!\s*+(?:#|//|/?\*|--|;|%|<!--|$))"
# A comment at the start whose lines need no marks of their own.
_BLOCK_COMMENT = r"(?s)\A(?:#![^\n]*\n)?\s*+(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3})"
_COMMENT_MARKS = r"(?m)^\s*+(?:#+!?|//+!?|/?\*+/?|--+>?|;+|%+|<!--+|\"{3}|'{3})|\*+/|--+>|\"{3}|'{3}"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _frequencies(texts: DataFrame, key: str) -> DataFrame:
    """``key, term, tf``: how often each word occurs in each text."""
    return texts.select(key, F.explode(_terms(F.col("text"))).alias("term")).groupBy(key, "term").agg(
        F.count(F.lit(1)).alias("tf")
    )


def template_similarity(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """``text, license, cosine``: the closest template of each distinct ``text`` that shares a word with one.

    Words are weighted by how few templates have them; a word of no template weighs most.
    """
    numbered = templates.select(F.xxhash64("license", "text").alias("template"), "license", "text")
    count = F.lit(float(numbered.count()))
    terms = _frequencies(numbered, "template")
    idf = terms.groupBy("term").agg((F.log((1 + count) / (1 + F.count(F.lit(1)))) + 1).alias("idf"))
    weights = terms.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weights.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_norm"))
    weights = weights.select("template", "term", F.col("weight").alias("template_weight"))

    found = notices.select(F.xxhash64("text").alias("notice"), "text").dropDuplicates(["notice"])
    vectors = _frequencies(found, "notice").join(idf, "term", "left")
    vectors = vectors.withColumn("weight", F.col("tf") * F.coalesce("idf", F.log(1 + count) + 1))
    lengths = vectors.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    products = vectors.join(weights, "term").groupBy("notice", "template").agg(
        F.sum(F.col("weight") * F.col("template_weight")).alias("product")
    )
    scored = products.join(lengths, "notice").join(norms, "template").join(numbered.select("template", "license"), "template")
    best = F.max(F.struct(F.least(F.lit(1.0), F.col("product") / (F.col("norm") * F.col("template_norm"))).alias("cosine"), "license"))
    scored = scored.groupBy("notice").agg(best.alias("best"))
    return found.join(scored, "notice").select("text", "best.license", "best.cosine")


def directory_of(path: Column) -> Column:
    """Everything before the last ``/``; empty for a file at the top."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def inherited(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """``directory, license`` from the nearest directory at or above each that has one."""
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    chain = directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
    found = chain.join(licensed.select(F.col("directory").alias("above"), "license"), "above")
    return found.groupBy("directory").agg(F.max_by("license", F.length("above")).alias("license"))


def header_units(text: Column) -> Column:
    """The comment at the start of a file as one line without comment marks, and each of its sentences."""
    block = F.regexp_extract(text, _BLOCK_COMMENT, 0)
    header = F.when(block != "", block).otherwise(F.get(F.split(text, _CODE_LINE, 2), F.lit(0)))
    header = F.trim(F.regexp_replace(F.regexp_replace(header, _COMMENT_MARKS, " "), r"\s+", " "))
    return F.array_append(F.split(header, r"(?<=[.!?:]) (?=\p{Lu})"), header)


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``files`` without ``text`` but with ``license``, ``cosine`` and ``origin`` (own, directory or null).

    Needs ``path`` and ``text``.  The most similar notice of a file decides, the last licence in order of name
    between equals.  Null and empty texts have no notice; a null path has no directory to inherit from.
    Repeated rows are judged alike, long texts are read whole, and columns named like a result are replaced.
    """
    replaced = ("license", "cosine", "origin", "text")
    if templates is None:
        rows = F.inline(F.array(*(F.struct(*map(F.lit, t)) for t in TEMPLATES)))
        templates = files.sparkSession.range(1).select(rows).toDF("license", "text")
    is_license_file = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE_NAMES)
    units = F.concat(F.split("text", "\n"), header_units(F.col("text")))
    units = F.when(is_license_file, F.array_append(units, F.col("text"))).otherwise(units)
    notices = files.filter(F.col("text").rlike(NOTICE_WORDS)).select(
        "path", F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(units)).alias("text")
    )
    notices = written(notices.filter(F.col("text").rlike(NOTICE_WORDS)), "license-notices")
    known = written(template_similarity(notices.select("text"), templates).filter(F.col("cosine") >= min_cosine), "license-texts")
    own = notices.join(known, "text").groupBy("path", "text_hash").agg(F.max(F.struct("cosine", "license")).alias("own"))
    own = written(own, "license-files")

    licensed = own.filter(is_license_file).groupBy(directory_of(F.col("path")).alias("directory"))
    licensed = licensed.agg(F.max("own").getField("license").alias("license"))
    rows = files.select(
        packed(files, replaced), F.col("path").alias("_path"), F.xxhash64("text").alias("_hash"),
        directory_of(F.col("path")).alias("_directory"),
    )
    above = inherited(rows.select(F.col("_directory").alias("directory")).dropna().distinct(), licensed)
    own = own.select(F.col("path").alias("_own_path"), F.col("text_hash").alias("_own_hash"), "own")
    above = above.select(F.col("directory").alias("_above"), F.col("license").alias("_inherited"))
    same = F.col("_path").eqNullSafe(F.col("_own_path")) & (F.col("_hash") == F.col("_own_hash"))
    joined = rows.join(own, same, "left").join(above, F.col("_directory") == F.col("_above"), "left")
    return joined.select(
        *unpacked(files, replaced),
        F.coalesce("own.license", "_inherited").alias("license"),
        F.col("own.cosine").alias("cosine"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("_inherited").isNotNull(), "directory").alias("origin"),
    )
