"""Licences of files: notices matched to templates, then inherited along the directory tree."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Usual notices and the opening words of licence texts, with their SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-2.0", "This program is free software licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the BSD License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    *((name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
             f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
             "(at your option) any later version.")
      for name, work, kind, version in (
          ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
          ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
          ("AGPL-3.0", "program", "Affero General", "3"))),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
)
# A line that names its licence by identifier, alone or in an expression such as "MIT OR Apache-2.0".
SPDX_LINE = (r"(?i)SPDX-License-Identifier:\s*(\(*[a-z0-9][a-z0-9.+-]*\)*"
             r"(?:\s+(?:OR|AND|WITH)\s+\(*[a-z0-9][a-z0-9.+-]*\)*)*)")
COMMENT_MARK = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)?[ \t\r]*"
# Longer paragraphs than this are no notice as a whole; their lines are still compared one by one.
NOTICE_CHARS = 2000
TRIGGER = r"(?i)licen[cs]e|permission|redistribution|public domain|spdx"
LICENSE_FILE = r"(?i)^(licen[cs]es?|copying|unlicense|notice)([.-].*)?$"
# A notice file says who holds the rights; unlike the others it need not hold a licence.
NOTICE_FILE = r"(?i)^notice([.-].*)?$"
# The text of the first licence is the beginning of the second, which counts if its further clause is there too.
LONGER_LICENSE = ("BSD-2-Clause", "BSD-3-Clause")
MIN_COSINE = 0.6


def _vectors() -> tuple[dict[str, float], list[tuple[str, dict[str, float]]]]:
    """Inverse document frequency of every template word, and each template as a unit vector."""
    words = [(name, Counter(re.findall(r"[a-z0-9]+", text.lower()))) for name, text in TEMPLATES]
    seen = Counter(w for _, count in words for w in count)
    idf = {w: math.log((1 + len(words)) / (1 + n)) + 1 for w, n in seen.items()}
    norm = [math.sqrt(sum((n * idf[w]) ** 2 for w, n in count.items())) for _, count in words]
    return idf, [(name, {w: n * idf[w] / size for w, n in count.items()}) for (name, count), size in zip(words, norm)]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _table(values: dict[str, Column]) -> Column:
    return F.create_map(*(x for word, value in values.items() for x in (F.lit(word), value)))


def _closest_template(line: Column) -> Column:
    """(cosine, license) of the template nearest to a line of text by TF-IDF."""
    idf, vectors = _vectors()
    squares = _table({w: F.lit(x * x) for w, x in idf.items()})
    unseen = (math.log(1 + len(vectors)) + 1) ** 2
    shares = _table({w: F.array(*(F.lit(v.get(w, 0.0) * x) for _, v in vectors)) for w, x in idf.items()})
    # Equal words stand together, so the n-th one adds 2n - 1 times the square of its weight to the squared length of the
    # vector; words of no template only lengthen it.
    start = F.struct(F.lit("").alias("word"), F.lit(0).alias("n"), F.lit(0.0).alias("square"), F.lit(0.0).alias("total"))
    def longer(state: Column, word: Column) -> Column:
        again = state["word"] == word
        return _bound(F.struct(word.alias("word"), F.when(again, state["n"] + 1).otherwise(1).alias("n"),
                               F.when(again, state["square"]).otherwise(F.coalesce(squares[word], F.lit(unseen))).alias("square")),
                      lambda now: F.struct(now["word"].alias("word"), now["n"].alias("n"), now["square"].alias("square"),
                                           (state["total"] + (2 * now["n"] - 1) * now["square"]).alias("total")))
    norm = lambda words: F.greatest(F.sqrt(F.aggregate(words, start, longer, lambda state: state["total"])), F.lit(1e-9))
    none = F.array(*(F.lit(0.0) for _ in vectors))
    dots = lambda words: F.aggregate(F.filter(F.transform(words, lambda w: shares[w]), lambda x: x.isNotNull()), none,
                                     lambda sums, more: F.zip_with(sums, more, lambda a, b: a + b))
    names = F.array(*(F.lit(name) for name, _ in vectors))
    words = F.array_sort(F.filter(F.split(F.lower(line), "[^a-z0-9]+"), lambda w: w != ""))
    return _bound(words, lambda words: _bound(norm(words), lambda size: F.array_max(F.zip_with(
        dots(words), names, lambda dot, name: F.struct((dot / size).alias("cosine"), name.alias("license"))))))


def _match(notice: Column) -> Column:
    """(cosine, license) of a notice: the identifier it states, else the closest template."""
    stated = F.regexp_extract(notice, SPDX_LINE, 1)
    return F.when(stated != "", F.struct(F.lit(1.0).alias("cosine"), stated.alias("license"))).otherwise(
        _closest_template(notice))


def _with_own_license(files: DataFrame) -> DataFrame:
    """``files`` with ``_own``, the (cosine, license) that a file states itself, and its folder ``_dir``."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(TRIGGER))
    # An item of a list is a paragraph of its own.
    paragraphs = F.filter(F.split(F.regexp_replace("text", COMMENT_MARK, ""), r"\n\n+|\n(?=\(?[0-9][.)] |[*-] |Neither )"), lambda part: (
        F.length(part) <= NOTICE_CHARS) & part.contains("\n") & part.rlike(TRIGGER))
    found = F.filter(F.transform("_notices", lambda notice: F.struct(_match(notice).alias("match"), F.length(notice).alias("size"))),
                     lambda notice: notice["match"]["cosine"] >= MIN_COSINE)
    shorter, longer = LONGER_LICENSE
    further = F.filter("_found", lambda notice: notice["match"]["license"] == longer)
    best = F.array_max("_found")
    best = F.when((best["match"]["license"] == shorter) & (F.size(further) > 0), F.array_max(further)).otherwise(best)
    return (files.withColumn("_notices", F.when(F.col("text").rlike(TRIGGER), F.concat(lines, paragraphs)))
            .withColumn("_found", found).withColumn("_own", best["match"])
            .withColumn("_dir", F.regexp_replace("path", "/?[^/]*$", "")).drop("_notices", "_found"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """(path, license, cosine, origin) for every row of ``files`` (path, text); other columns are passed on.

    Each line that speaks of licences, and each paragraph of several lines that does, without its comment marks, is
    compared with the templates by TF-IDF cosine; the nearest template of at least ``MIN_COSINE`` counts (``origin``
    'header').  An SPDX identifier counts as written.  A file named like a licence licenses its
    directory: files below it without a notice inherit from their nearest such ancestor (``origin`` 'inherited'),
    ties going to the higher cosine, then the name.  A licence file whose licence is unknown ends inheritance from above.
    Others, null and empty texts included, get nulls.  Null paths inherit nothing.
    """
    scored = _with_own_license(files)
    name = F.regexp_extract("path", "[^/]*$", 0)
    licensing = _with_own_license(files.select("path", "text").where(F.col("path").isNotNull() & name.rlike(LICENSE_FILE)))
    granted = (licensing.where(F.col("_own").isNotNull() | ~name.rlike(NOTICE_FILE))
               .groupBy(F.col("_dir").alias("_above")).agg(F.max("_own").alias("_grant")))

    folders = files.select(F.regexp_replace("path", "/?[^/]*$", "").alias("_dir")).where("_dir is not null").distinct()
    steps = F.split(F.col("_dir"), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("_above")))
    nearest = (folders.select("_dir", F.inline(above)).join(granted, "_above").groupBy("_dir")
               .agg(F.max_by("_grant", "depth").alias("_grant")))
    given = F.coalesce("_own", "_grant")
    return (scored.join(nearest, "_dir", "left")
            .withColumn("license", given["license"]).withColumn("cosine", F.round(given["cosine"], 6))
            .withColumn("origin", F.when(F.col("_own").isNotNull(), "header").when(given.isNotNull(), "inherited"))
            .drop("text", "_own", "_dir", "_grant"))
