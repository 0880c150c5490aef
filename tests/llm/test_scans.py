"""Benchmark windows against brute force; planted license notices."""

import random
import re
from itertools import combinations

from orderlake.llm.decontamination import contamination_report, find_contamination, remove_passages
from orderlake.llm.license_scan import LicenseIndex, TEMPLATES, align, scan_licenses
from orderlake.llm.license_texts import full_texts

ITEM_SCHEMA = "item_id long, text string, doc_id int"


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def items_for(texts):
    """Made-up benchmark items: pieces of documents, odd and short ones."""
    cuts = [" ".join((texts[i] or "").split()[2:20]) for i in (5, 12, 20)]
    return [(1, cuts[0]), (2, cuts[1].upper()), (10, cuts[2]), (10, cuts[2]), (3, None), (4, ""), (5, "Green blue"), (6, "?!")]


def slow_hits(text, items, width):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        n = min(width, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == own[i : i + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(words), hit, found


def test_contamination(spark, docs, no_docs, texts):
    items = items_for(texts)
    benchmark = spark.createDataFrame([(*i, 0) for i in items], ITEM_SCHEMA)
    one_pass, many = find_contamination(docs, benchmark), find_contamination(docs, benchmark, words_per_pass=5)
    for found in (one_pass, many):
        rows = {r["doc_id"]: (r["n_words"], set(r["hits"]), set(r["items"])) for r in found.collect()}
        assert rows == {i: slow_hits(t, items, 10) for i, t in texts.items()}
    repeated = find_contamination(docs.union(docs), benchmark, words_per_pass=5)
    assert repeated.count() == 2 * len(texts)
    assert contamination_report(docs, benchmark).filter("contaminated").count() > 2
    assert contamination_report(no_docs, benchmark).count() == 0
    assert contamination_report(docs, benchmark.limit(0)).filter("contaminated").count() == 0


def test_removed_passages(spark):
    benchmark = spark.createDataFrame([(1, "one two three four", 0)], ITEM_SCHEMA)
    rows = [(1, "Été: One, two\nthree  FOUR! End", 7), (2, "one two three", 8), (3, None, 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, found int")
    for more in ([], [(2, "end", 0), (3, "été", 0)]):
        items = benchmark.union(spark.createDataFrame(more, ITEM_SCHEMA))
        cleaned = remove_passages(table, items, words_per_pass=4).orderBy("doc_id").collect()
        assert [tuple(r) for r in cleaned] == [(1, "Été: " if more else "Été: ! End", 7), rows[1], rows[2]]


def test_license_notices(spark, docs, no_docs):
    permission = (
        "Permission is hereby granted, free of charge, to any person getting a copy of this software and its associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so"
    )
    texts = [
        "Été.\nLicensed under CC BY-NC 4.0.\nMore text",
        "a b c Released under the\n * MIT License. Licensed under the Apache License, Version 2.0.",
        "x " * 5000 + permission + " y",
        "licensed under the stars, the license to walk",
        None,
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    notices = {r["doc_id"]: r["notices"] for r in found.collect()}
    assert [[n["license"] for n in notices[i]] for i in range(5)] == [["CC-BY-NC-4.0"], ["MIT", "Apache-2.0"], ["MIT"], [], []]
    assert texts[0][notices[0][0]["begin"] : notices[0][0]["end"]] == "Licensed under CC BY-NC 4.0"
    assert texts[2][notices[2][0]["begin"] : notices[2][0]["end"]] == permission
    assert 0.85 <= notices[2][0]["coverage"] < 1
    assert scan_licenses(docs).count() == docs.count() and scan_licenses(no_docs).count() == 0


def test_related_licenses_are_told_apart():
    index = LicenseIndex(TEMPLATES)
    names = lambda text: [found[0] for found in index.scan(text, 0.85)]
    notices = {
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.": "AGPL-3.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    assert {text: names(f"Some words before. {text} And after.") for text in notices} == {t: [n] for t, n in notices.items()}
    for name, text in full_texts():
        assert names(f"Copyright by nobody.\n{text}") == [name]


def most_in_order(template, words):
    """Every choice of template words, longest first, looked for in the same order."""
    for n in range(len(template), 0, -1):
        for chosen in combinations(template, n):
            rest = iter(words)
            if all(w in rest for w in chosen):
                return n
    return 0


def test_alignment_against_every_choice_of_words():
    rng = random.Random(11)
    for _ in range(300):
        template, words = (rng.choices(range(1, 5), k=rng.randint(0, 8)) for _ in range(2))
        found, first, last = align(template, words, 0)
        assert found == most_in_order(template, words)
        if found:
            assert most_in_order(template, words[first : last + 1]) == found
