"""License scans by MinHash bands over overlapping text windows, in Spark's own functions.

License templates are grouped by length.  For each group, texts are cut into
windows of twice the longest template that overlap by half, so every copy of a
template lies whole in a window.  A window keeps the shingles that occur in the
group's templates; others can't change how much of a template it holds.  Windows
and templates that share a MinHash band are compared exactly.  Notices that
differ in a version or a name only are told apart by the shingles with that word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.tables import read_table, saved

#: Percent of a template's shingles that a text must hold.
CONTAINMENT = 80
SHINGLE_WORDS = 5
#: One-row bands.  A window that holds a template and as many shingles of others
#: three times over is still missed with a probability below 1 in 10,000.
BANDS = 48

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

#: Notices that state the license of a text, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-1.0-or-later", _GNU_NOTICE.format("General Public License", "1")),
    ("GPL-2.0-or-later", _GNU_NOTICE.format("General Public License", "2")),
    ("GPL-3.0-or-later", _GNU_NOTICE.format("General Public License", "3")),
    ("LGPL-2.0-or-later", _GNU_NOTICE.format("Library General Public License", "2")),
    ("LGPL-2.1-or-later", _GNU_NOTICE.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", _GNU_NOTICE.format("Lesser General Public License", "3")),
    ("AGPL-3.0-or-later", _GNU_NOTICE.format("Affero General Public License", "3")),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. "
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software "
        "to the public domain worldwide. This software is distributed without any warranty.",
    ),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    ("MIT", "The MIT License (MIT)"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
]
_CC_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
TEMPLATES += [(f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for short, name in _CC_NAMES.items()]
_TAGGED = (
    "MIT ISC Zlib Unlicense Apache-2.0 BSD-2-Clause BSD-3-Clause MPL-1.1 MPL-2.0 EPL-1.0 EPL-2.0 BSL-1.0 CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 "
    "GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later AGPL-3.0-only AGPL-3.0-or-later"
).split()
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in _TAGGED]


def _words(text: Column) -> Column:
    """Runs of ASCII letters and digits in lower case; all else separates them."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")


def _shingles(words: Column, length: Column) -> Column:
    """(at, hash) of each run of ``length`` words."""
    last = F.size(words) - length
    each = F.transform(words, lambda _, i: F.struct(i.alias("at"), F.when(i <= last, F.xxhash64(F.slice(words, i + 1, length))).alias("hash")))
    return F.slice(each, 1, F.greatest(last + 1, F.lit(0)))


def _known_shingles(words: Column, length: int, hashes: list[int]) -> Column:
    return F.filter(_shingles(words, F.lit(length)), lambda s: s["hash"].isin(hashes))


def _bands(group: Column, hashes: Column) -> Column:
    """The smallest shingle under each of ``BANDS`` orders, as a key."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda b: F.xxhash64(group, b, F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, b)))))


def _telling(template: Row, known: list[Row]) -> list[list[int]]:
    """For each notice of another license that holds enough of ``template`` to match it: the shingles that it lacks."""
    own = set(template.hashes)
    others = [set(other.hashes) for other in known if other.license != template.license]
    return [sorted(own - other) for other in others if own - other and len(own & other) * 100 >= len(own) * CONTAINMENT]


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licenses stated in ``docs`` (doc_id, text): doc_id, license, n_shared, n_template, first_word.

    One row for each document and license, for the template that is held most
    completely; ``first_word`` is the place of its first matching word.  Where another
license's notice holds enough of a template, a text must also have more than half
of the shingles that only the template has.  A license
    whose notice is a part of another one's is reported beside it, as BSD-2-Clause is
    beside BSD-3-Clause.  A template of fewer than five words is a single shingle.  A NULL or empty text states none, rows with a NULL doc_id
    can't be reported, and repeated rows are reported once.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates or TEMPLATES)], "template int, license string, notice string")
    known = known.withColumn("words", _words(F.col("notice"))).filter("words[0] != ''").withColumn("length", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    known = known.withColumn("hashes", F.array_distinct(F.transform(_shingles(F.col("words"), F.col("length")), lambda s: s["hash"])))
    # Each group's templates are at most twice as long as its shortest possible one.
    known = known.withColumn("group", F.ceil(F.log2(F.size("hashes") + SHINGLE_WORDS - 1)).cast("int")).drop("notice", "words")
    rows = known.collect()
    groups: dict[int, set[int]] = {}
    lengths: dict[int, set[int]] = {}
    for row in rows:
        groups.setdefault(row.group, set()).update(row.hashes)
        lengths.setdefault(row.length, set()).update(row.hashes)
    known = spark.createDataFrame([(*row, _telling(row, rows)) for row in rows], f"{', '.join(f'`{name}` {kind}' for name, kind in known.dtypes)}, telling array<array<bigint>>")

    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    hits = F.concat(*[_known_shingles(F.col("words"), length, sorted(own)) for length, own in lengths.items()])
    hits = saved(docs.select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.*"), "license-words")

    inside = F.array(*[F.when(F.col("hash").isin(sorted(own)), F.lit(group)) for group, own in groups.items()])
    placed = hits.withColumn("group", F.explode(F.array_compact(inside))).withColumn("step", F.floor(F.col("at") / F.pow(F.lit(2.0), F.col("group"))))
    placed = placed.withColumn("window", F.explode(F.array(F.col("step"), F.col("step") - 1)))
    windows = placed.groupBy("doc_id", "group", "window").agg(F.collect_set("hash").alias("held"), F.min("at").alias("first_word"))
    banded = windows.withColumn("band", F.explode(_bands(F.col("group"), F.col("held"))))
    keys = known.select("template", "license", "hashes", "telling", F.explode(_bands(F.col("group"), F.col("hashes"))).alias("_band"))
    # The templates are a fixed list of a few notices.
    pairs = banded.join(F.broadcast(keys), F.col("band") == F.col("_band"))
    shared = F.size(F.array_intersect("held", "hashes")).cast("long")
    told = F.forall("telling", lambda own: F.size(F.array_intersect(own, F.col("held"))) * 2 > F.size(own))
    verified = pairs.filter(told).select("doc_id", "license", "template", shared.alias("n_shared"), F.size("hashes").cast("long").alias("n_template"), "first_word")
    verified = verified.filter(F.col("n_shared") * 100 >= F.col("n_template") * CONTAINMENT)
    best = F.max(F.struct(F.col("n_shared") / F.col("n_template"), "n_shared", (-F.col("first_word")).alias("earliness"), "n_template")).alias("best")
    return verified.groupBy("doc_id", "license").agg(best).select("doc_id", "license", "best.n_shared", "best.n_template", (-F.col("best.earliness")).alias("first_word"))


def licenses_table(spark: SparkSession, root: str) -> DataFrame:
    """Licenses stated in the whole ``documents`` table."""
    return license_notices(read_table(spark, root, "documents"))
