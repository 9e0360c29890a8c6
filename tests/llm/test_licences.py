"""Licence scan: known texts inside made-up prose, and bounds against an exhaustive comparison."""

from __future__ import annotations

from collections import Counter

from cardflow.llm.licence_texts import TEXTS, licence_templates
from cardflow.llm.licences import UNIT, Templates, bigrams, find_licences

PROSE = "The cat sat on the mat. It was one of the warmest days of the year.\n"


def dice(a, b):
    return 2 * (a & b).total() / max(a.total() + b.total(), 1)


def best_by_exhaustion(text, templates):
    """Best coefficient over all runs of units and all templates."""
    units = [Counter(bigrams(u)) for u in UNIT.findall(text)]
    known = [Counter(b for u in UNIT.findall(t) for b in bigrams(u)) for _, t in templates]
    return max(dice(sum(units[i:j], Counter()), t) for i in range(len(units)) for j in range(i + 1, len(units) + 1) for t in known)


def test_finds_every_template_inside_prose():
    templates = Templates(licence_templates())
    for licence, text in licence_templates():
        found = templates.find(PROSE + text.strip() + "\n" + PROSE)
        assert [(f[0], round(f[1], 6)) for f in found] == [(licence, 1.0)]


def test_spdx_tags_in_source_files():
    templates = Templates(licence_templates())
    for line, licence in [("# SPDX-License-Identifier: MIT", "MIT"), ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
                          ("// SPDX-License-Identifier: CC-BY-NC-SA-4.0", "CC-BY-NC-SA-4.0")]:
        assert [f[0] for f in templates.find(PROSE + line + "\nimport os\n" + PROSE)] == [licence]
    assert templates.find(PROSE + "SPDX-License-Identifier: Unheard-Of\n") == []


def test_pruning_keeps_the_best_match():
    templates = Templates(licence_templates())
    changed = TEXTS["ISC"].replace("THE AUTHOR", "JANE ROE AND OTHERS").replace("\n", "\n * ")
    for text in (PROSE + changed + PROSE, PROSE + "Released under MIT License.\n" + PROSE, PROSE * 3):
        found = templates.find(text)
        best = best_by_exhaustion(text, licence_templates())
        assert bool(found) == (best >= 0.8)
        assert not found or abs(max(f[1] for f in found) - best) < 1e-9


def test_odd_documents(spark):
    rows = [(1, PROSE + "Released under the MIT License.\nMore."), (2, None), (3, ""), (4, PROSE * 2000), (None, "Licensed under CC BY-NC 4.0."),
            (5, "Licensed under CC BY-NC 4.0.\nAnd.\nLicensed under the Apache License, Version 2.0.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS licence", "1 AS m")
    found = [(r.doc_id, r.licence, r.passage) for r in find_licences(docs).collect()]
    assert found == [(1, "MIT", "Released under the MIT License."), (None, "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
                     (5, "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), (5, "Apache-2.0", "Licensed under the Apache License, Version 2.0.")]
    assert find_licences(docs.limit(0)).count() == 0
