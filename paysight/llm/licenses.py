"""Find license notices in documents by MinHash bands over overlapping windows.

Everything is done by SQL functions. Runs of five words that no template has
cannot help to find one, so they are dropped where the text is read. What is left
falls into overlapping windows, for each class of template lengths with windows
of twice that length, so that every notice lies in one window as a whole. Windows
that share a minimum of any band with a template are compared with it exactly: the
share of the template's runs that the window contains must reach ``Rules.percent``.
Of licenses with much the same wording, such as two versions, the one that fits a
place best counts there; a short template never displaces a longer one. Templates that are shorter than a run are looked up whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Public license notices: name and wording.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("All rights reserved", "All rights reserved."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
_GNU = [("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",))]
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_NAMES = [
    ("MIT", "the MIT License"), ("MIT", "MIT License"), ("ISC", "the ISC License"), ("BSD", "the BSD License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"), ("Apache-2.0", "the Apache 2.0 License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"), ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("MPL-1.1", "the Mozilla Public License, version 1.1"), ("EPL-2.0", "the Eclipse Public License 2.0"),
    *((short, f"the GNU {name} Public License") for short, name, _ in _GNU),
]
for _short, _name, _versions in _GNU:
    for _version in _versions:
        _license = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        _NAMES += [(_license, f"the GNU {_name} Public License{x}{_version}") for x in (", version ", " v")]
        _NAMES += [(_license, f"the {_short}{x}{_version}") for x in (" version ", "v")]
        NOTICES.append((_license, f"under the terms of the GNU {_name} Public License as published by the Free Software Foundation; "
                                  f"either version {_version} of the License, or (at your option) any later version"))
for _short, _name in _CREATIVE.items():
    _NAMES += [(f"CC-{_short}-{v}", x) for v, kind in (("4.0", "International"), ("3.0", "Unported"))
               for x in (f"CC {_short} {v}", f"a Creative Commons {_name} {v} {kind} License")]
NOTICES += [(license, f"{way} {name}") for license, name in _NAMES
            for way in ("Licensed under", "Released under", "Distributed under", "Available under", "under the terms of")
            if (license, f"{way} {name}.") not in NOTICES]
NOTICES += [(x, f"SPDX-License-Identifier: {x}") for x in sorted({license for license, _ in _NAMES})]


@dataclass(frozen=True)
class Rules:
    """With 48 bands of one minimum, a window in which a template is a tenth of what is left is found with 0.994."""

    words: int = 5
    percent: int = 80
    bands: int = 48
    listed: int = 20_000


def _runs(text: Column, rules: Rules) -> tuple[Column, str]:
    """The words of a text, and an expression for the hash of the run that starts at word ``i``."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+", " ")), " ")
    return words, "xxhash64(" + ", ".join(f"words[i + {k}]" for k in range(rules.words)) + ")"


def _minima(rules: Rules) -> list[Column]:
    return [F.min(F.xxhash64("run", F.lit(k))).alias(f"m{k}") for k in range(rules.bands)]


def _short_notices(docs: DataFrame, templates: DataFrame, rules: Rules) -> DataFrame:
    """The templates with fewer than ``rules.words`` words, each found as one run of its own length."""
    run = lambda n: f"xxhash64({n}, " + ", ".join(f"words[i + {k}]" for k in range(n)) + ")"
    sizes = range(1, rules.words)
    words = lambda text: _runs(F.col(text), rules)[0]
    own = "case size(words) " + " ".join(f"when {n} then {run(n).replace('i + ', '')}" for n in sizes) + " end"
    known = (templates.select("license", F.col("text").alias("template")).distinct().withColumn("words", words("template"))
             .filter(f"size(words) < {rules.words} and words[0] <> ''").select("license", "template", F.expr("size(words)").alias("n"),
                                                                           F.expr(own).alias("run")))
    listed = known.select("n", "run").distinct().limit(rules.listed + 1).collect()
    every = []
    for n in sizes:
        some = [str(r.run) for r in listed if r.n == n]
        if some or len(listed) > rules.listed:
            inside = f"cast({run(n)} as string) in ({', '.join(map(repr, some))})" if len(listed) <= rules.listed else "true"
            places = f"if(size(words) >= {n}, sequence(0, size(words) - {n}), cast(array() as array<int>))"
            every.append(f"transform(filter({places}, i -> {inside}), i -> struct(i as place, {run(n)} as run))")
    every = f"concat({', '.join(every)})" if every else "cast(array() as array<struct<place: int, run: bigint>>)"
    hits = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), words("text").alias("words")).filter("doc_id is not null")
            .select("doc_id", F.explode(F.expr(every)).alias("x")).groupBy("doc_id", F.col("x.run").alias("run"))
            .agg(F.min("x.place").cast("long").alias("first_word")))
    return hits.join(known, "run").select("doc_id", "license", "template", F.lit(1.0).alias("containment"), "first_word")


def license_notices(docs: DataFrame, templates: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``(doc_id, license, template, containment, first_word)`` for ``docs(doc_id, text, ...)`` and ``templates(license, text)``.

    A row for each template that a document contains, with the best and then
    first window; ``first_word`` counts from 0. Case and punctuation don't
    matter. Where templates of two licenses overlap, one that is contained less, and
    has no more runs there, doesn't count. Null and empty texts contain nothing, templates without words are
    ignored, repeated rows count once, and other columns are ignored.
    """
    words, run = _runs(F.col("text"), rules)
    last = f"size(words) - {rules.words}"
    known = (templates.select("license", "text").distinct().withColumn("words", words).filter(f"{last} >= 0")
             .withColumn("template", F.xxhash64("license", "text"))
             .withColumn("width", F.pow(F.lit(2), F.ceil(F.log2(F.size("words")))).cast("long"))
             .withColumn("run", F.explode(F.array_distinct(F.expr(f"transform(sequence(0, {last}), i -> {run})"))))
             .select("license", "text", "template", "width", "run"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words")).filter(
        f"doc_id is not null and {last} >= 0")
    every = f"sequence(0, {last})"
    some = [r.run for r in known.select("run").distinct().limit(rules.listed + 1).collect()]
    if len(some) <= rules.listed:
        inside = f"{run} in ({', '.join(f'{x}L' if x != -2 ** 63 else 'bigint(-9223372036854775808)' for x in some) or 'null'})"
        every = f"filter({every}, i -> {inside})"
    hits = texts.select("doc_id", F.explode(F.expr(f"transform({every}, i -> struct(i as place, {run} as run))")).alias("x"))
    hits = hits.select("doc_id", "x.place", "x.run").join(known.select("run", "width").distinct(), "run")

    # A run at place p lies in the windows that start at the last two multiples of the width.
    windows = hits.withColumn("window", F.explode(F.expr("array(place div width, place div width - 1)")))
    key = ["doc_id", "width", "window"]
    bands = F.array(*(F.col(f"m{k}") for k in range(rules.bands)))
    sketch = lambda frame, by: frame.groupBy(*by).agg(*_minima(rules)).select(*by, F.posexplode(bands).alias("band", "least"))
    alike = (sketch(windows, key).join(sketch(known, ["template", "width"]), ["width", "band", "least"])
             .select(*key, "template").distinct())

    sizes = known.groupBy("template").agg(F.count(F.lit(1)).alias("size"), F.first("license").alias("license"),
                                          F.first("text").alias("text"))
    shared = (windows.join(alike, key).join(known.select("template", "run"), ["template", "run"])
              .groupBy(*key, "template").agg(F.count_distinct("run").alias("n"), F.min("place").alias("first_word"),
                                                  F.max("place").alias("last")))
    found = shared.join(sizes, "template").filter(F.col("n") * 100 >= F.col("size") * rules.percent)
    # Licenses compete for each place by themselves; notices that overlap share a stretch of some hundred words.
    place = F.struct("license", F.col("text").alias("template"), "n", (F.col("n") / F.col("size")).alias("containment"), "first_word", "last")
    stretches = found.select("doc_id", place.alias("x"), F.explode(F.expr("sequence(first_word div 512, last div 512)")).alias("stretch"))
    better = ("y.license <> x.license and y.first_word <= x.last and x.first_word <= y.last"
              " and y.containment > x.containment and y.n >= x.n")
    judged = stretches.groupBy("doc_id", "stretch").agg(F.collect_set("x").alias("xs")).select("doc_id", F.explode(F.expr(
        f"transform(xs, x -> struct(x, exists(xs, y -> {better}) as beaten))")).alias("j"))
    places = judged.groupBy("doc_id", "j.x").agg(F.max("j.beaten").alias("beaten")).filter("not beaten")
    rows = places.groupBy("doc_id", "x.license", "x.template").agg(
        F.max(F.struct("x.containment", (-F.col("x.first_word")).alias("back"))).alias("best"))
    return rows.select("doc_id", "license", "template", "best.containment", (-F.col("best.back")).cast("long").alias("first_word")).unionByName(
        _short_notices(docs, templates, rules))


def run_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Public license notices in all documents under ``folder``."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.createDataFrame(NOTICES, "license string, text string"))
