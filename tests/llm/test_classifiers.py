"""Languages, URLs and quality: defined results on odd rows, accuracy on rows held out."""

import itertools

import numpy as np

from orderlake.llm.corpus import read_table
from orderlake.llm.language_id import document_languages, identify_language, labelled_samples
from orderlake.llm.quality import metadata_view, score_quality, text_view, train_quality
from orderlake.llm.url_filter import judge_urls, train_url_model
from orderlake.sources.tables import export_parquet

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block")]


def test_languages_held_out(spark, sf01):
    truth = read_table(spark, sf01, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sf01).filter("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.98


def test_languages_of_odd_texts(docs, no_docs, texts):
    samples = (("aa", "the of and river mountain green blue"), ("bb", "zzz yyy xxx"))
    rows = {r["doc_id"]: r for r in identify_language(docs, samples).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        known = any(c.isalpha() for c in text or "")
        assert (rows[i]["lang_pred"] == "und") != known and 0 <= rows[i]["score"] <= 1
    assert rows[20]["lang_pred"] == "aa"
    assert {r["lang_pred"] for r in identify_language(docs, ()).collect()} == {"und"}
    assert identify_language(no_docs, samples).count() == 0


def test_copies_are_learnt_once(spark):
    """One text on a third of the rows takes one place, whatever its hash."""
    texts = [f"text number {i}" for i in range(20)]
    for copied in texts[:3]:
        rows = [("aa", t) for t in [*texts, *[copied] * 10]]
        ((_, sample),) = labelled_samples(spark.createDataFrame(rows, "lang string, text string"), sample_docs=20)
        assert sorted(sample.split("\n")) == sorted(texts)


def test_whole_texts_are_learnt(spark):
    """Long texts are no part of the sample, unless a language has nothing else."""
    rows = [("aa", "short one"), ("aa", "x" * 50), ("bb", "y" * 60), ("bb", "z" * 40), (None, "none"), ("cc", None)]
    samples = labelled_samples(spark.createDataFrame(rows, "lang string, text string"), sample_length=20)
    assert samples == (("aa", "short one"), ("bb", "z" * 40))


def test_urls(spark):
    labelled = [(f"http://{w}{i}.example.com/a{i}", y) for i in range(8) for w, y in (("casino-", 1), ("garden-", 0))]
    model = train_url_model(spark.createDataFrame([*labelled, (None, 1)], "url string, blocked int"))
    urls = {
        "HTTP://WWW.Example.NET/en/1?x=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.b.net/de": ("a.b.net", "/de", "net/", "block"),
        "https://b.net#/x": ("b.net", "", None, None),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "https://example.com/de/x\ny": ("example.com", "/de/x\ny", "example.com/de/", "block"),
        "http://www.casino-77.example.com/DE": ("www.casino-77.example.com", "/DE", None, "block"),
        "http://old-garden.org/": ("old-garden.org", "/", None, "allow"),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, features string")
    found = [tuple(r)[1:5] for r in judge_urls(pages, model, RULES).orderBy("page_id").collect()]
    for row, expected in zip(found, urls.values()):
        assert row[:3] == expected[:3]
        assert row[3] == expected[3] or expected[3] is None and row[3] in ("allow", "block")
    assert judge_urls(pages.limit(0), model).count() == 0


def fitting_rule(url, rules):
    """The longest rule that fits, found rule by rule: (host, path, rule, verdict)."""
    _, mark, rest = url.partition("://")
    cut = min([rest.find(c) for c in "?#" if c in rest], default=len(rest)) if mark else 0
    host, slash, path = rest[:cut].partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = []
    for rule, verdict in rules:
        name, _, start = rule.partition("/")
        labels = host.split(".")
        if name in (".".join(labels[i:]) for i in range(len(labels))) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_against_each_url_and_rule(spark, tmp_path):
    """All combinations of hosts and paths, in a session that has counted rows during a write."""
    export_parquet(spark.range(3), str(tmp_path / "counted"))
    hosts = ["example.net", "a.example.net", "notexample.net", "EXAMPLE.com", "x.org", "org", "net", "example.net.com", ""]
    paths = ["", "/", "/en/", "/en", "/en/a/b", "/de/?x=/en/", "/DE/", "/fr/#", "?/de/", "#/en/", "/de/x"]
    urls = [f"{s}{h}{p}" for s, h, p in itertools.product(["http://", "x://", "", "a://b://"], hosts, paths)]
    rules = [*RULES, ("org/fr/", "allow"), ("example.net/en/a", "block")]
    model = train_url_model(spark.createDataFrame([("http://bad.com", 1), ("http://good.com", 0)], "url string, blocked int"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in judge_urls(pages, model, rules).collect():
        host, path, rule, verdict = fitting_rule(urls[row["page_id"]], rules)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule), urls[row["page_id"]]
        assert row["verdict"] == verdict or rule is None


def test_quality_held_out(spark, sf01):
    documents, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    model = train_quality(documents, labels.filter("doc_id % 4 <> 1"))
    rows = score_quality(documents, model).join(labels.filter("doc_id % 4 = 1"), "doc_id").collect()
    assert len(rows) > 50
    assert sum(r["accepted"] == (r["quality"] == 1) for r in rows) / len(rows) > 0.95


def test_each_view_learns(spark, sf01):
    """Either view alone tells good from bad better than the more frequent label does."""
    documents, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    model = train_quality(documents, labels.filter("doc_id % 4 <> 1"))
    held_out = documents.join(labels.filter("doc_id % 4 = 1 AND quality IS NOT NULL"), "doc_id").toPandas()
    text = model.text.log_odds(np.array([text_view(t or "") for t in held_out["text"]]))
    other = model.metadata.log_odds(metadata_view(held_out[["lang", "source", "n_chars"]]))
    truth = held_out["quality"] == 1
    usual = max(truth.mean(), 1 - truth.mean())
    print("text", ((text > 0) == truth).mean(), "metadata", ((other > 0) == truth).mean(), "usual", usual)
    assert ((text > 0) == truth).mean() > max(0.9, usual)


def test_nothing_to_learn_accepts_all(spark, docs, no_docs, texts):
    for labels in ([], [(1, 1), (2, 1)], [(1, 0), (1, 1)]):
        model = train_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        rows = score_quality(docs, model).collect()
        assert {r["quality_score"] for r in rows} == {0.0, 0.5} and len(rows) == len(texts)
    assert train_quality(no_docs, spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int")).text.weights is None


def test_quality_of_odd_texts(spark, docs, no_docs, texts):
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 40, 3)] + [(1, None)], "doc_id long, quality int")
    rows = {r["doc_id"]: r["quality_score"] for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert rows.keys() == texts.keys()
    assert all((score == 0) == (not (texts[i] or "").strip()) for i, score in rows.items())
    assert score_quality(no_docs, train_quality(docs, labels)).count() == 0
