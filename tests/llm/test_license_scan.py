from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from regiostat.llm import license_scan as L
from tests.llm.conftest import prose

BSD_3 = """Copyright 2010 Pallets

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

1.  Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer.

2.  Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution.

3.  Neither the name of the copyright holder nor the names of its
    contributors may be used to endorse or promote products derived from
    this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
MIT = """Copyright (c) 2004 Holger Krekel and others

Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the "Software"), to deal in
the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do
so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
LESSER_HEADER = """/*
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */
int main() { return 0; }
"""


def test_full_texts_headers_and_spdx_lines(spark):
    clause = BSD_3.index("3.  Neither")
    bsd_2 = BSD_3[:clause] + BSD_3[BSD_3.index("THIS SOFTWARE IS"):]
    gpl = (L.TEXTS / "GPL-3.0.txt").read_text()
    own = {
        "b/LICENSE": (BSD_3, "BSD-3-Clause"), "b2/LICENSE.txt": (bsd_2, "BSD-2-Clause"), "m/LICENSE": (MIT, "MIT"),
        "g/COPYING": (gpl, "GPL-3.0"), "m/lesser.c": (LESSER_HEADER, "LGPL-2.1"),
        "b/header.py": ("".join(f"# {line}\n" for line in MIT.split("\n")) + prose(5, 3000), "MIT"),
        "b/spdx.rs": ("// SPDX-License-Identifier: MIT\n" + prose(6), "MIT"),
        "b/later.c": ("/* SPDX-License-Identifier: GPL-2.0-or-later */\n" + prose(7), "GPL-2.0"),
        "b/root.ts": ("// Copyright (c) Acme Corporation. Licensed under the MIT License. See LICENSE in the project root for "
                      "license information.\n" + prose(8), "MIT"),
        "c/LICENSE": ("Attribution-NonCommercial 4.0 International\n\nCreative Commons Attribution-NonCommercial 4.0 "
                      "International Public\nLicense\n", "CC-BY-NC-4.0")}
    inherited = {"b/x/y.py": "BSD-3-Clause", "b2/x.py": "BSD-2-Clause", "m/x.py": "MIT", "g/a/b/x.c": "GPL-3.0", "x.py": None,
                 "n/x.py": None}
    rows = [(p, t) for p, (t, _) in own.items()] + [(p, prose(i)) for i, p in enumerate(inherited)]
    unknown = ("n/unknown.py", "# SPDX-License-Identifier: Zlib\n")
    found = L.scan_licences(spark.createDataFrame([*rows, unknown], "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {p: v for p, (_, v) in own.items()} | inherited | {"n/unknown.py": None}


def test_own_notice_then_nearest_directory(spark):
    mit, apache, gpl = L.NOTICES["MIT"], L.NOTICES["Apache-2.0"], L.NOTICES["GPL-3.0"]
    files = {
        "a/LICENSE": (mit, "MIT", "own"), "a/x.py": (prose(1), "MIT", "inherited"), "a/b/c/y.py": (None, "MIT", "inherited"),
        "a/b2/COPYING.txt": (gpl, "GPL-3.0", "own"), "a/b2/z.py": ("", "GPL-3.0", "inherited"),
        "a/b2/own.py": (prose(2, 20_000) + "\n# " + apache + "\n", "Apache-2.0", "own"),
        "ab/x.py": ("A licence to kill", None, None), "top.txt": (prose(3), None, None), None: (prose(4), None, None)}
    table = spark.createDataFrame([(p, t, "x") for p, (t, _, _) in files.items()], "path string, text string, licence string")
    found = L.scan_licences(table)
    assert {r.path: (r.licence, r.basis) for r in found.collect()} == {p: v[1:] for p, v in files.items()}
    assert "Python" not in found._jdf.queryExecution().toString()
    assert L.scan_licences(table.limit(0)).count() == 0
    root = spark.createDataFrame([("LICENSE", mit), ("d/e.py", "x"), ("d/e.py", "x")], "path string, text string")
    assert sorted((r.path, r.licence) for r in L.scan_licences(root).collect()) == [("LICENSE", "MIT")] + [("d/e.py", "MIT")] * 2


def test_cosines_equal_a_plain_computation(spark):
    texts = {"LICENSE": MIT, "b/COPYING": BSD_3, "x.c": LESSER_HEADER, "y.py": "# Permission to dance\n# and sing\nx = 1\n"}
    units = [MIT, BSD_3, LESSER_HEADER[:LESSER_HEADER.index("int main")], "# Permission to dance\n# and sing\n"]
    words = lambda text: Counter(re.findall(L.TOKEN, text.lower()))
    df = Counter(w for unit in units for w in words(unit))
    vector = lambda text: {w: n * (math.log((len(units) + 1) / (df[w] + 1)) + 1) for w, n in words(text).items()}

    def cosine(a, b):
        size = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
        return sum(x * b.get(w, 0) for w, x in a.items()) / size

    files = spark.createDataFrame(list(texts.items()), "path string, text string")
    found = {r.path: (r.similarity, r.licence) for r in L.most_similar(L.long_passages(files), L.full_texts(), 0.0).collect()}
    for path, unit in zip(texts, units):
        best = max((cosine(vector(unit), vector(text)), licence) for licence, text in L.full_texts())
        assert found[path][0] == pytest.approx(best[0], rel=1e-9) and (best[0] == 0 or found[path][1] == best[1])
