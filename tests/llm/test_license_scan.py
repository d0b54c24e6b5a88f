import random
from itertools import combinations

from lakeshore.llm.license_scan import NOTICES, NoticeFinder, align, license_notices, longest_rising


def test_longest_rising_run():
    rng = random.Random(4)
    for _ in range(200):
        values = rng.sample(range(20), rng.randint(0, 8))
        pairs = list(enumerate(values))
        best = max(n for n in range(len(values) + 1) for part in combinations(values, n) if list(part) == sorted(part))
        run = longest_rising(pairs)
        assert len(run) == best and run == sorted(run, key=lambda pair: pair[1])


def test_alignment_is_in_order_and_equal():
    assert align("a x b c d".split(), "a b y c d".split()) == [(0, 0), (2, 1), (3, 3), (4, 4)]
    assert align([], ["a"]) == []


def test_notices_in_their_place():
    finder = NoticeFinder()
    for name, notice in NOTICES:
        for text in (notice, f"Some words before.\n{notice}. And others after it", f"{notice}\n# {notice}"):
            assert {found[0] for found in finder.find(text)} == {name}, text
    assert len(finder.find(f"{NOTICES[0][1]}. {NOTICES[0][1]}.")) == 2
    changed = NOTICES[3][1].replace("hereby ", "").replace("software", "program")
    assert [found[0] for found in finder.find(changed)] == ["MIT"]
    assert finder.find("The public has a license to use the general version under the bridge") == []


def test_published_notices():
    finder = NoticeFinder()
    gnu = ("This {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {}General "
           "Public\n * License as published by the Free Software Foundation; either\n * version {} of the License, or "
           "(at your option) any later version.\n")
    for name, text in {
        "GPL-3.0": gnu.format("program", "", "3"), "GPL-2.0": gnu.format("program", "", "2"),
        "LGPL-2.1": gnu.format("library", "Lesser ", "2.1"), "LGPL-3.0": gnu.format("library", "Lesser ", "3"),
        "AGPL-3.0": gnu.format("program", "Affero ", "3"),
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
               "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "EPL-2.0": "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public "
                   "License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/",
    }.items():
        assert [found[0] for found in finder.find(f"/* {text} */")] == [name], text
    lesser = "Licensed under the GNU Lesser General Public License, version 3"
    assert [found[0] for found in finder.find(lesser)] == ["LGPL-3.0"]


def test_related_licences_are_told_apart():
    finder = NoticeFinder()
    conditions = next(text for name, text in NOTICES if name == "BSD-2-Clause")
    for text, name in {
        "Released under the BSD 3-Clause License": "BSD-3-Clause", "Released under the BSD 2-Clause License": "BSD-2-Clause",
        "Apache License, Version 1.1": None, "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        **{f"Licensed under the GNU General Public License, version {n}": f"GPL-{n}.0" for n in (1, 2, 3)},
        "Licensed under CC BY 3.0": "CC-BY-3.0", "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY 2.0": None,
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "The MIT License (MIT)\n\nCopyright (c) 2020": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "// SPDX-License-Identifier: MIT": "MIT",
        "Released under the Foo License": None, conditions: "BSD-2-Clause",
        f"{conditions} Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.": "BSD-3-Clause",
    }.items():
        assert [found[0] for found in finder.find(text)] == ([name] if name else []), text


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "Released under the MIT License."), (3, "Released under the MIT License.")]
    found = spark.createDataFrame(rows, "doc_id int, text string").select("doc_id", license_notices().alias("n")).collect()
    assert sorted((r.doc_id, len(r.n)) for r in found) == [(1, 0), (2, 0), (3, 1), (3, 1)]
