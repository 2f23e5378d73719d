import random
import re

from lossrun.llm.licenses import TEMPLATES, license_notices


def words_of(text):
    return re.sub("[^a-z0-9]+", " ", (text or "").lower()).split()


def shingles(text, length=5):
    words = words_of(text)
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def held(notice, text):
    """Whether ``text`` has 80% of the shingles of ``notice``, which are shorter if it has fewer than five words."""
    length = min(5, len(words_of(notice)))
    own = shingles(notice, length)
    return 100 * len(own & shingles(text, length)) >= 80 * len(own)


def told_apart(name, notice, text):
    """Whether ``text`` has most of what sets ``notice`` apart from each similar notice of another license."""
    own = shingles(notice)
    rivals = [shingles(other) for license, other in TEMPLATES if license != name]
    return all(2 * len((own - r) & shingles(text)) > len(own - r) for r in rivals if own - r and 100 * len(own & r) >= 80 * len(own))


def test_notices_match_a_comparison_with_all_templates(spark):
    rnd = random.Random(6)
    words = lambda n: " ".join(rnd.choice(["the", "license", "of", "software", "copy", "x", "é"]) for _ in range(n))
    rows = [(0, None), (1, ""), (2, "MIT License"), (None, TEMPLATES[0][1])]
    for i in range(3, 60):
        parts = [words(rnd.randint(0, 200))]
        for _ in range(rnd.choice([0, 1, 1, 3])):
            notice = rnd.choice(TEMPLATES)[1].split()
            if rnd.random() < 0.3:
                notice[rnd.randrange(len(notice))] = "other"
            parts += [" ".join(notice).upper(), words(rnd.randint(0, 60))]
        rows.append((i, "\n".join(parts)))
    rows.append(rows[-1])
    expected = {(i, name) for i, text in rows for name, notice in TEMPLATES if i is not None and held(notice, text) and told_apart(name, notice, text)}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, license string")
    found = license_notices(docs).collect()
    assert {(r.doc_id, r.license) for r in found} == expected and len(found) == len(expected) > 40
    assert license_notices(docs.limit(0)).count() == 0


def test_notices_of_the_gnu_licenses_are_told_apart(spark):
    notice = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; "
        "either version {} of the License, or (at your option) any later version."
    )
    cases = {
        "GPL-2.0-or-later": ("program", "General Public License", "2"),
        "GPL-3.0-or-later": ("program", "General Public License", "3"),
        "LGPL-2.1-or-later": ("library", "Lesser General Public License", "2.1"),
        "LGPL-3.0-or-later": ("library", "Lesser General Public License", "3"),
        "AGPL-3.0-or-later": ("program", "Affero General Public License", "3"),
    }
    docs = spark.createDataFrame([(i, notice.format(*case)) for i, case in enumerate(cases.values())], "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in license_notices(docs).collect()) == list(enumerate(cases))


def test_usual_notices_and_short_statements(spark):
    cases = {
        "MIT": "// SPDX-License-Identifier: MIT",
        "GPL-3.0-only": "# SPDX-License-Identifier: GPL-3.0-only",
        "BSD-3-Clause": "SPDX-License-Identifier: BSD-3-Clause",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Unlicense": dict(TEMPLATES[::-1])["Unlicense"],
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007",
    }
    docs = spark.createDataFrame(list(enumerate(cases.values())), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in license_notices(docs).collect()) == list(enumerate(cases))
