"""Personal data, licences, languages, toxicity and benchmark leaks on small invented tables."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from eventide.llm import decontamination, languages, licences, personal_data, toxicity

SCHEMA = "doc_id long, text string, lang string, scores int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)


def plain_spans(text):
    """The certain kinds by their full patterns, slow on long runs of one class."""
    digits = lambda s: [int(c) for c in s if c.isdigit()]
    luhn = lambda d: sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]


def test_personal_data(spark):
    # All numbers and addresses here are invented.
    rng = random.Random(6)
    parts = ["a", "é", "@", ".", "b.c", "x@y.de", "1", "27", "300", ".", " ", "-", "+", "+49 30 1234567", "4111 1111 1111 1111", "4111111111111112", "(", "_", "10.0.0.1", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(400)] + [None, "", "a" * 50_000 + "@", "1" * 50_000, "1." * 20_000]
    got = {r.doc_id: r for r in personal_data.personal_data_report(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text or "") if len(text or "") < 1000 else []
        if len(text or "") < 1000:
            assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
            assert got[i].n_email == sum(s.startswith("email") for s in spans)
    assert len(got) == len(texts)


def test_address_parts_with_many_zeros():
    assert [s[:3] for s in personal_data.find_spans("0" * 5000 + ".1.2.3")] == [("ip", 0, 5006)]


def test_checksums_and_context(spark):
    # Invented account and identity numbers.
    iban, wrong = "DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00"
    kinds = lambda t: [s[0] for s in personal_data.find_spans(t)]
    assert kinds(f"IBAN {iban}.") == ["iban"] and kinds(f"x {iban}.") == ["iban"] and "iban" not in kinds(f"x {wrong}.")
    assert kinds("ssn 123-45-6789") == ["national_id"] and kinds("part 123-45-6789") == []
    rows = personal_data.redact_documents(table(spark, ["mail a@b.org now", None])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["mail [EMAIL] now", None] and rows[0].scores == 1


@pytest.mark.parametrize("after", ["", " BIC GIBAATWWXXX", " 12 Euro", " 2024", " EUR", " REF1 2345 6789", " BE68 5390 0754 7034"])
def test_text_after_an_iban(after):
    # Example numbers of no real account.
    for iban in ("AT61 1904 3002 3457 3201", "BE68539007547034", "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"):
        text = f"Pay to REF1 {iban}{after}"
        found = [text[a:b] for kind, a, b, _ in personal_data.find_spans(text) if kind == "iban"]
        assert found == [iban] + [after[1:]] * after.startswith(" BE68")
        assert personal_data.redact(text).startswith("Pay to REF1 [IBAN]")


def test_licences(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:\n"
           "1. Redistributions of source code must retain the above copyright notice, this\nlist of conditions and the following disclaimer.\n"
           "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.")
    texts = ["Some title\nReleased under the MIT License.\nMore text", "Licensed under CC BY-NC 4.0.\nWords.", bsd, "No licence here.", None, "All rights reserved. Licensed under the Apache License, Version 2.0."]
    got = {r.doc_id: r.licences for r in licences.scan_licences(table(spark, texts)).collect()}
    assert got == {0: ["MIT"], 1: ["CC-BY-NC-4.0"], 2: ["BSD-2-Clause"], 5: ["proprietary", "Apache-2.0"]}


@pytest.mark.parametrize(("mark", "before_version", "version"), [(":", ",", 3), (";", ";", 2), (";", ",", 2), (",", ",", 3)])
def test_gpl_notices(mark, before_version, version):
    notice = (f" * This program is free software{mark} you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
              f" * the Free Software Foundation{before_version} either version {version} of the License, or\n * (at your option) any later version.\n *\n"
              " * This program is distributed in the hope that it will be useful,\n * but WITHOUT ANY WARRANTY; without even the implied warranty of\n"
              " * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the\n * GNU General Public License for more details.\n")
    assert licences.match_rules(licences.sentence_ids(notice)) == [f"GPL-{version}.0-or-later"]


@pytest.mark.parametrize(("text", "expected"), [
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("This project is licensed under the MIT License - see the LICENSE.md file for details", ["MIT"]),
    ("It is not licensed under the MIT License.", []),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
    ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
     "either version 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    ("Released under the GNU Affero General Public License v3.0 or later", ["AGPL-3.0-or-later"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
     "copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("Permission to use, copy, modify, and/or distribute this software\n".replace(" ", "\n") + "for any purpose with or without fee is hereby granted.", ["0BSD"]),
    ("." * 300_000 + "license", []),
])
def test_licence_wordings(text, expected):
    assert licences.match_rules(licences.sentence_ids(text)) == expected


@pytest.mark.parametrize("name", ["the copyright holder", "the University", "Example Inc."])
def test_bsd_clause_names_any_organisation(name):
    text = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
            "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
            "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
            "documentation and/or other materials provided with the distribution.\n"
            f"3. Neither the name of {name} nor the names of its contributors may be used to endorse or promote products derived from this software "
            "without specific prior written permission.")
    assert licences.match_rules(licences.sentence_ids(text)) == ["BSD-3-Clause"]


def test_languages_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = languages.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert got.where("lang_pred = lang").count() >= 0.95 * got.count() > 0
    odd = languages.identify_languages(table(spark, [None, "", "12 -- ½ ² Ⅷ", "the of and"]), languages.train_languages(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "en"] and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in languages.language_report(table(spark, ["a", "b"])).collect()} == {"und"}


def test_toxicity_held_out(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(60)]
    docs = []
    for i in range(400):
        toxic = i % 5 == 0
        docs.append((i, " ".join(rng.choices(words, k=30) + [f"nasty{rng.choice(words)}"] * toxic), None, toxic))
    labels = spark.createDataFrame([(d[0], int(d[3]), d[0] % 2) for d in docs[:300]] + [(1, 0, None)], "doc_id long, toxic int, quality int")
    rows = spark.createDataFrame([(*d[:3], 1) for d in docs] + [(None, None, None, None)], SCHEMA)
    found = {r.doc_id for r in toxicity.toxic_documents(rows, labels).where("doc_id >= 300").collect()}
    expected = {d[0] for d in docs[300:] if d[3]}
    assert len(found & expected) >= 0.9 * len(expected) and len(found - expected) <= 1
    kept = toxicity.without_toxic(rows, labels.limit(0))
    assert kept.columns == rows.columns and kept.count() == rows.count()


def test_toxicity_learns_from_20000_documents(spark):
    """A telling word is learned although only later ones of 20,000 labelled documents, in order of choice, hold it."""
    ids = [r.id for r in spark.range(20_000).orderBy(F.xxhash64("id")).collect()]
    toxic = set(ids[12_000:12_400])
    docs = spark.createDataFrame([(i, "nasty plain words" if i in toxic else "plain words") for i in ids], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in ids], "doc_id long, toxic int")
    model = toxicity.train_chain(docs, labels, {"toxic": F.col("toxic")})
    new = spark.createDataFrame([(1, "nasty words"), (2, "plain words")], "doc_id long, text string")
    assert [r.s.toxic > 0.5 for r in model.score(new, "s").orderBy("doc_id").collect()] == [True, False]


@pytest.mark.parametrize("n", [3, 30])
def test_leaks_match_a_direct_search(spark, n):
    """Planted items, whole or with a changed word, against all windows of the item's length."""
    rng = random.Random(n)
    words = ["".join(rng.choice("abcdef") for _ in range(3)) for _ in range(80)]
    prose = lambda k: rng.choices(words, k=k)
    items = [prose(rng.randint(n, n + 30)) for _ in range(12)]
    docs = []
    for _ in range(60):
        part = list(rng.choice(items)) if rng.random() < 0.7 else prose(20)
        for _ in range(rng.randint(0, 2)):
            part[rng.randrange(len(part))] = "new"
        docs.append(prose(rng.randint(0, 30)) + part + prose(rng.randint(0, 30)))

    def similarity(a, b, k):
        count = lambda w: [tuple(w[i: i + k]) for i in range(len(w) - k + 1)]
        a, b = count(a), count(b)
        shared = sum(min(a.count(s), b.count(s)) for s in set(a))
        return shared / (len(a) + len(b) - shared)

    expected = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items)
                if max(similarity(text[s: s + len(item)], item, min(5, len(item))) for s in range(max(1, len(text) - len(item) + 1)) if len(text) >= min(5, len(item))) >= 0.8}
    bench = spark.createDataFrame([(i, " ".join(x).upper()) for i, x in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    rows = table(spark, [", ".join(d) for d in docs] + [None, ""])
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(rows, bench).collect()}
    assert got == expected
    clean = decontamination.without_leaks(rows, bench)
    assert clean.columns == rows.columns and {r.doc_id for r in clean.select(F.col("doc_id")).collect()} == set(range(62)) - {d for d, _ in expected}


def test_leaks_are_judged_by_row(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 1)
    bench = spark.createDataFrame([(1, "one two three four five six seven"), (2, "red green blue black white grey pink")], "item_id long, text string")
    rows = [(None, "so one two three four five six seven"), (None, "clean"), (5, "red green blue black white grey pink"), (5, "another clean text"), (6, None)]
    docs = spark.createDataFrame([(*r, None, 1) for r in rows], SCHEMA)
    kept = {(r.doc_id, r.text) for r in decontamination.without_leaks(docs, bench).collect()}
    assert kept == {rows[1], rows[3], rows[4]}
