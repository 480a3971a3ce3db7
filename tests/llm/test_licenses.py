import re

import pytest

from touchline.llm.licenses import NOTICES, SHINGLE, scan_licenses

from .rows import ODD, prose, table


def shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}


def test_notices_match_brute_force(spark):
    parts = [text for _, text in NOTICES]
    whole = [prose(i, 300) + f"\n{text}.\n" + prose(i + 50, 200) for i, text in enumerate(parts)]
    changed = [text.replace("License", "Recipe").replace("permitted", "fine") for text in parts]
    cut = [prose(i, 20) + " " + " ".join(text.split()[: len(text.split()) // 2]) for i, text in enumerate(parts)]
    texts = ODD + whole + changed + cut + ["\n".join(parts), parts[0] + " " + prose(3, 90) + " " + parts[3]]
    rows = {r.doc_id: {(f.license, f.notice) for f in r.found} for r in scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        held, want = shingles(text), {}
        for n, (name, notice) in enumerate(NOTICES):
            common = held & shingles(notice)
            if len(common) >= 0.8 * len(shingles(notice)):
                want[name, n] = (len(common) / len(shingles(notice)), len(common)), common
        explained = {a for a, (rank, own) in want.items() for other, more in want.values() if other > rank and own <= more}
        assert rows[i] == set(want) - explained, text


@pytest.mark.parametrize("name, text", [
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("LGPL-2.1", "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                 "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "modify it under the terms of the GNU Affero General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "This project is licensed under the MIT license."), ("MIT", "// SPDX-License-Identifier: MIT"),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
])
def test_similar_licenses_are_told_apart(spark, name, text):
    row = scan_licenses(table(spark, [prose(1, 80) + f"\n{text}\n" + prose(2, 80)])).first()
    assert {f.license for f in row.found} == {name}


def test_empty_table(spark):
    assert scan_licenses(table(spark, [])).count() == 0
