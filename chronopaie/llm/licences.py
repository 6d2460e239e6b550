"""Licences of source files, from notices in them or licence files above them.

Every line that speaks of a licence, alone and with the lines around it, and
every licence file as a whole, is a notice. Notices and licence templates are
sparse TF-IDF vectors over their words, and a notice has the licence of the
template at the greatest cosine, or the one that it names by identifier. A file without a notice has the licence of the nearest directory above it that
holds a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
               "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_CC_KINDS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu(name: str, kind: str, version: str, date: str) -> list[tuple[str, str]]:
    """Notices of a GNU licence: short, in a file's header, and the title of its text."""
    licence, number = f"{name}-{version}", version.removesuffix(".0")
    return [(licence, f"This work is licensed under the GNU {kind} Public License, version {number}."),
            (licence, f"Licensed under the {name} version {number}."),
            (licence, _GNU_HEADER.format(kind, number)),
            (licence, f"GNU {kind} Public License Version {number}, {date}")]


def _creative_commons(kind: str, version: str) -> list[tuple[str, str]]:
    """Notices of a Creative Commons licence, short and long; without a version if that is empty."""
    licence = f"CC-{kind}-{version}".rstrip("-")
    return [(licence, f"Licensed under CC {kind} {version}."),
            (licence, f"This work is licensed under a Creative Commons {_CC_KINDS[kind]} {version} International License.")]


#: Notices by which licences are commonly declared, short and long. One with
#: numbers only fits notices with the same numbers, so versions aren't mixed up.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("ECL-2.0", "Licensed under the Educational Community License, Version 2.0 (the License); you may not use this file "
                "except in compliance with the License. You may obtain a copy of the License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *_gnu("GPL", "General", "1.0", "February 1989"),
    *_gnu("GPL", "General", "2.0", "June 1991"),
    *_gnu("GPL", "General", "3.0", "29 June 2007"),
    *_gnu("LGPL", "Library General", "2.0", "June 1991"),
    *_gnu("LGPL", "Lesser General", "2.1", "February 1999"),
    *_gnu("LGPL", "Lesser General", "3.0", "29 June 2007"),
    *_gnu("AGPL", "Affero General", "3.0", "19 November 2007"),
    ("GPL", "This work is licensed under the GNU General Public License."),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License."),
    ("AGPL", "This work is licensed under the GNU Affero General Public License."),
    *(notice for kind in _CC_KINDS for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0")
      for notice in _creative_commons(kind, version)),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following "
                     "acknowledgement"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may "
                "not use this file except in compliance with the License."),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License "
                 "(the License). You may not use this file except in compliance with the License."),
    *((f"EPL-{version}", notice.format(version)) for version in ("1.0", "2.0") for notice in (
        "Eclipse Public License - v {}", "This program and the accompanying materials are made available under the terms of "
        "the Eclipse Public License v{} which accompanies this distribution")),
)
NOTICE = (r"(?i)licen[sc]|permission is (hereby )?granted|permission to use|free software|free and unencumbered"
          r"|redistribution and use|neither the name|all advertising materials")
NUMBER = r"^\d"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
#: Lines before and after the first line of a notice that are compared with it as one block: titles, and headers
#: wrapped to short or long lines. Longer lines than these aren't wrapped and stand alone.
BLOCKS = ((0, 1), (1, 2), (0, 4), (0, 8))
WRAPPED = 200
#: A licence expression that names its licences by their identifiers.
IDENTIFIED = r"SPDX-License-Identifier:\s*(\(*[\w.+:-]+\)*(?: (?:AND|OR|WITH) \(*[\w.+:-]+\)*)*)"


def _blocks(before: int, after: int) -> Column:
    """Each notice in ``text`` with so many of the lines around it."""
    pattern = (rf"(?md)^(?:[^\n]{{0,{WRAPPED}}}\n){{0,{before}}}[^\n]{{0,{WRAPPED}}}?(?:{NOTICE})[^\n]{{0,{WRAPPED}}}"
               rf"(?:\n[^\n]{{0,{WRAPPED}}}$){{1,{after}}}")
    return F.regexp_extract_all("text", F.lit(pattern), F.lit(0))


def _terms(df: DataFrame, *keys: str) -> DataFrame:
    """How often each word occurs in each row's ``notice``; ``v2.0`` and ``version 2`` are the same words."""
    versions = F.regexp_replace(F.lower("notice"), r"(?<![\p{L}&&[^l]])v\.? ?(?=\d)", " version ")
    words = F.filter(F.split(F.regexp_replace(versions, r"(?<=\d)\.0(?!\.?\d)", ""), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda w: w != "")
    return df.select(*keys, F.explode(words).alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("times"))


def _weighted_templates(spark: SparkSession) -> DataFrame:
    """Weights ``(term, idf, entries)`` of the fixed templates' words; other words have the idf of no template."""
    rows = spark.createDataFrame([(i, name, notice) for i, (name, notice) in enumerate(TEMPLATES)],
                                 "template INT, licence STRING, notice STRING")
    terms = _terms(rows, "template", "licence")
    idf = terms.groupBy("term").agg(F.log(F.lit(1.0 + len(TEMPLATES)) / (1 + F.count("*"))).alias("idf") + 1)
    idf = idf.toDF("term", "idf")
    weighted = terms.join(idf, "term").withColumn("weight", F.col("times") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
                                             F.count_if(F.col("term").rlike(NUMBER)).alias("numbers"))
    return weighted.join(norms, "template").groupBy("term", "idf").agg(
        F.collect_list(F.struct("template", "licence", "numbers", (F.col("weight") / F.col("norm")).alias("weight"))).alias("entries"))


def notice_licences(notices: DataFrame, least_cosine: float = 0.6) -> DataFrame:
    """Licence and cosine of ``notice`` texts near a template, by their ``key``; ties go to the first name.

    A key stands for one text, which may be very long and has a row for each of its words.
    """
    # the templates are the constants above, a few hundred words, whatever the input
    templates = F.broadcast(_weighted_templates(notices.sparkSession))
    unseen = F.log(F.lit(1.0 + len(TEMPLATES))) + 1
    # whether later versions are allowed too is no part of the licence's name here
    identified = F.regexp_replace(F.regexp_extract("notice", IDENTIFIED, 1), r"-only\b|-or-later\b|\+", "")
    distinct = notices.select("key", "notice").dropDuplicates(["key"]).withColumn("identified", identified)
    terms = _terms(distinct, "key", "identified").join(templates, "term", "left").withColumn(
        "weight", F.col("times") * F.coalesce("idf", unseen))
    norms = F.sqrt(F.sum(F.col("weight") ** 2))
    parts = terms.groupBy("key", "identified").agg(norms.alias("norm"), F.flatten(F.collect_list(F.transform(
        "entries", lambda e: F.struct(e["template"].alias("template"), e["licence"].alias("licence"),
                                      e["numbers"].alias("numbers"), F.col("term").rlike(NUMBER).alias("is_number"),
                                      (e["weight"] * F.col("weight")).alias("part"))))).alias("parts"))
    named = F.col("identified") != ""
    return (
        parts.select("key", "identified", "norm", F.explode("parts").alias("p")).groupBy("key", "identified", "p.template", "p.licence")
        .agg((F.sum("p.part") / F.first("norm")).alias("cosine"),
             (F.count_if("p.is_number") == F.first("p.numbers")).alias("fits")).filter(F.col("fits") | named)
        .select("key", F.when(named, 1.0).otherwise(F.col("cosine")).alias("cosine"),
                F.when(named, F.col("identified")).otherwise(F.col("licence")).alias("licence"))
        .filter(F.col("cosine") >= least_cosine)
        .groupBy("key").agg(F.max(F.struct(F.round("cosine", 9).alias("cosine"), "licence")).alias("best"))
        .select("key", "best.licence", "best.cosine")
    )


def scan_licences(files: DataFrame, id_column: str = "file_id", *, least_cosine: float = 0.6) -> DataFrame:
    """The licence of every file, as ``licence``, ``cosine`` and ``found`` (``notice``, ``directory`` or ``none``).

    ``files`` has a row per file: an id, ``repository``, ``path`` (with ``/``)
    and ``text``. Of several notices in a file the one nearest a template
    counts, and of several licence files in a directory likewise. A null path
    is the root of its repository and a null repository is one of its own;
    null and empty texts have no notice. Files that repeat an id share the best
    notice of all. Returns a row per input row.
    """
    path = F.coalesce("path", F.lit(""))
    given = files.select(
        F.col(id_column).alias("id"), F.coalesce("repository", F.lit("")).alias("repository"),
        F.regexp_replace(path, r"/?[^/]*$", "").alias("directory"),
        F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENCE_FILE).alias("is_licence_file"), "text")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOTICE))
    notices = given.filter(F.col("is_licence_file") | F.col("text").rlike(NOTICE)).select(
        "id", "repository", "directory", "is_licence_file",
        F.explode(F.array_distinct(F.concat(lines, *(_blocks(*lines_around) for lines_around in BLOCKS), F.when(
            F.col("is_licence_file"), F.array("text")).otherwise(F.array().cast("array<string>"))))).alias("notice")).withColumn("key", F.sha2("notice", 256))
    nearest = F.max(F.struct("cosine", "licence"))
    # BSD licences begin alike, and the one with the most clauses is meant
    is_bsd = F.col("licence").startswith("BSD-")
    best = F.struct(nearest["cosine"].alias("cosine"), F.when(
        nearest["licence"].startswith("BSD-"), F.max(F.when(is_bsd, F.col("licence")))).otherwise(nearest["licence"]).alias("licence"))
    matched = notices.drop("notice").join(notice_licences(notices, least_cosine), "key")
    own = matched.groupBy("id").agg(best.alias("own"))
    declared = matched.filter("is_licence_file").groupBy("repository", F.col("directory").alias("above")).agg(
        best.alias("declared"))

    # each directory once, with all directories above it, the root last
    names = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    inherited = (
        given.select("repository", "directory").distinct()
        .select("repository", "directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(declared, ["repository", "above"])
        .groupBy("repository", "directory").agg(F.max_by("declared", F.length("above")).alias("inherited")))
    licence = F.coalesce("own", "inherited")
    return (
        given.select("id", "repository", "directory").join(own, "id", "left")
        .join(inherited, ["repository", "directory"], "left")
        .select(F.col("id").alias(id_column), licence["licence"].alias("licence"), licence["cosine"].alias("cosine"),
                F.when(F.col("own").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory")
                .otherwise("none").alias("found")))
