"""Find license notices inside documents.

Word runs of the license templates are winnowed: of each few neighbours, the one
with the smallest hash goes into an inverted index. A document's runs that are in
the index name candidate templates and places; an alignment in a narrow band
around that place then measures how much of the template is there, and where.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import id_and_text, read_table
from orderlake.llm.decontamination import FOLD, fold_words
from orderlake.llm.license_texts import templates

#: Words per run, and neighbouring runs of which one is indexed: RUN + WINNOW - 1 equal words are always found.
RUN, WINNOW = 3, 2
#: Words that a notice may have more or less than its template up to any point; a hundredth of a long template's.
BAND = 8

#: Openings of texts that are often quoted without the rest.
EXCERPTS: list[tuple[str, str]] = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
]
TEMPLATES = EXCERPTS + templates()


def winnowed(ids: list[int]) -> set[int]:
    """Places of the runs to index: the smallest hash of every ``WINNOW`` neighbours, the last one on ties."""
    runs = [xxhash.xxh64_intdigest(np.array(ids[i : i + RUN], np.int64).tobytes()) for i in range(max(0, len(ids) - RUN + 1))]
    windows = range(max(1, len(runs) - WINNOW + 1)) if runs else ()
    return {min(range(w, min(w + WINNOW, len(runs))), key=lambda i: (runs[i], -i)) for w in windows}


def band(template: list[int]) -> int:
    return max(BAND, len(template) // 100)


def align(template: list[int], words: list[int], start: int) -> tuple[int, int, int]:
    """Most template words found in order near ``start``: their number, first and last place in ``words``.

    Template word i is looked for at most ``band(template)`` places around ``start + i``.
    """
    width = band(template)
    best: dict[int, tuple[int, int, int]] = {}  # by last place looked at: (found, first place, -last place)
    for i, wanted in enumerate(template):
        row, left = {}, (0, 0, 0)
        for j in range(max(0, start + i - width), min(len(words), start + i + width + 1)):
            here = max(left, best.get(j, (0, 0, 0)))
            if words[j] == wanted:
                found, first, _ = best.get(j - 1, (0, 0, 0))
                here = max(here, (found + 1, first if found else j, -j))
            row[j] = left = here
        best = row
    found, first, last = max(best.values(), default=(0, 0, 0))
    return found, first, -last


def run_keys(ids: np.ndarray) -> np.ndarray:
    """One number for each run of ``RUN`` word numbers, which have 21 bits each."""
    n = max(0, len(ids) - RUN + 1)
    return sum((ids[k : k + n] << (21 * k) for k in range(RUN)), np.zeros(n, np.int64))


class LicenseIndex:
    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.number: dict[bytes, int] = {}
        self.templates = [
            (name, [self.number.setdefault(w, len(self.number) + 1) for w in fold_words(text)]) for name, text in templates
        ]
        runs: dict[int, list[tuple[int, int]]] = {}
        self.indexed = []
        for t, (_, ids) in enumerate(self.templates):
            places, keys = sorted(winnowed(ids)), run_keys(np.array(ids, np.int64)).tolist()
            self.indexed.append(len(places))
            for place in places:
                runs.setdefault(keys[place], []).append((t, place))
        self.keys = np.array(sorted(runs), np.int64)
        self.places = [runs[k] for k in self.keys.tolist()]

    def candidates(self, ids: np.ndarray, coverage: float) -> Iterator[tuple[int, int]]:
        """Templates and the places where they may begin, one for all hits within half a band.

        A missing word spoils ``RUN`` runs at most and a further word one less, so a
        template that is covered has a least number of hits in its band.
        """
        keys = run_keys(ids)
        if not len(keys) or not len(self.keys):
            return
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        starts: dict[int, list[int]] = {}
        for i in np.flatnonzero(self.keys[at] == keys).tolist():
            for t, place in self.places[at[i]]:
                starts.setdefault(t, []).append(i - place)
        for t, found in sorted(starts.items()):
            template = self.templates[t][1]
            width = band(template)
            least = self.indexed[t] - RUN * (1 - coverage) * len(template) - (RUN - 1) * width
            if len(found) < least:
                continue
            found, last = np.sort(found), None
            near = np.searchsorted(found, found + width, "right") - np.searchsorted(found, found - width)
            for start in found[near >= least].tolist():
                if last is None or start > last + width // 2:
                    last = start
                    words = ids[max(0, start - width) : start + len(template) + width]
                    if np.isin(template, words).sum() >= coverage * len(template):
                        yield t, start

    def scan(self, text: str, coverage: float) -> list[tuple[str, float, int, int]]:
        """License, share of the template found, and its first and last character (exclusive), in order of place.

        Where matches overlap, the one stays that has the most words found, less those left over in template and text.
        """
        words = fold_words(text)
        ids = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        plain, matches = None, []
        for t, start in self.candidates(ids, coverage):
            plain = ids.tolist() if plain is None else plain
            name, template = self.templates[t]
            found, first, last = align(template, plain, start)
            if found >= coverage * len(template):
                over = len(template) - found + last + 1 - first - found
                matches.append((found - over, found / len(template), name, first, last))
        kept: list[tuple[int, int, str, float]] = []
        taken = np.zeros(len(words), bool) if matches else None
        for _, share, name, first, last in sorted(matches, key=lambda m: (-m[0], -m[1], m[3], m[2])):
            if not taken[first : last + 1].any():
                taken[first : last + 1] = True
                kept.append((first, last, name, share))
        if not kept:
            return []
        data = text.encode()
        spans = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(FOLD))]
        chars = lambda end: len(data[:end].decode())
        return [(name, share, chars(spans[a][0]), chars(spans[b][1])) for a, b, name, share in sorted(kept)]


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] | Mapping[str, str] = TEMPLATES, coverage: float = 0.85
) -> DataFrame:
    """License notices in each whole text.

    Returns one row per input row: ``doc_id`` and ``notices``, an array of
    ``license, coverage`` (share of the template's words found, at least
    ``coverage``), ``begin, end`` (characters). Null, empty and clean texts have
    an empty array. A template needs at least three words.
    """
    pairs = list(templates.items()) if isinstance(templates, Mapping) else list(templates)
    shared = docs.sparkSession.sparkContext.broadcast(LicenseIndex(pairs))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.scan(t, coverage) for t in batch["text"]]
            notices = [[dict(zip(("license", "coverage", "begin", "end"), n)) for n in f] for f in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "notices": notices})

    schema = "doc_id long, notices array<struct<license:string,coverage:double,begin:long,end:long>>"
    return id_and_text(docs).mapInPandas(scan, schema)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in every document, to honour their terms or leave the documents out."""
    found = scan_licenses(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.array_distinct("notices.license").alias("licenses"), "notices")
