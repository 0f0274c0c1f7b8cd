"""Personal data against plain regular expressions, and terms that disclose it. All names, addresses and numbers are made up."""

import random
import re

import pytest

from spoolkeeper.llm import personal

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), k, kind, m.end()) for k, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text or "") if valid(kind, m.group())]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    pieces = ["a@b.cc", "x@y", "%q@w-1.de", "@", ".", "..", "-", " ", "+", "+1 (555) 010-7788", "1.2.3.4", "256.1.1.1", "0.0.0.0", "00001.02.3.4", "4111 1111 1111 1111", "41111111111111112", "7", "77", "é", "😀", "\n", "%", "_", "5500-0000-0000-0004"]
    out = ["".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(400)]
    return out + [None, "", " \n", "1" * 50_000, "a." * 20_000 + "@", "a@" + "b." * 5_000 + "c", "mail me@x.yy or 10.0.0.1, " * 2_000]


def test_forms_match_plain_search(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: [tuple(s) for s in r["s"]] for r in docs.select("doc_id", personal.form_spans("text").alias("s")).collect()}
    for k, text in enumerate(texts):
        assert got[k] == plain_spans(text), text[:200]


def test_disclosing_terms_are_generalised_or_removed(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("bcdfgaeiou", k=4)) for _ in range(300)]

    def prose(n):
        return " ".join(draw.choices(words, k=n))

    near = [f"{prose(30)} Quellmark {prose(2)} q.mark@mail.example {prose(1)} Suite4711 {prose(30)}" for _ in range(6)]
    others = [f"{prose(60)} Quentin" for _ in range(60)]
    copied = [f"{prose(20)} Onlyhere z@mail.example {prose(20)}"] * 9  # One surrounding, however often it is copied.
    texts = near + others + copied + ["Ask Quellmark, not Quellmarks.", None, ""]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    terms = personal.disclosing_terms(docs)
    assert {r["term"]: r["replacement"] for r in terms.collect()} == {"Quellmark": "Q", "Suite4711": ""}
    got = {r["doc_id"]: r for r in personal.protect(docs, terms).collect()}
    last = len(texts) - 3
    assert [tuple(s) for s in got[last]["spans"]] == [(4, 4, "term", 13)] and got[last]["clean_text"] == "Ask Q, not Quellmarks."
    assert "[email]" in got[0]["clean_text"] and "Suite4711" not in got[0]["clean_text"]
    assert got[last + 1]["spans"] == got[last + 2]["spans"] == [] and got[last + 1]["clean_text"] == ""
    counts = personal.span_counts(personal.protect(docs, terms)).filter("doc_id = 0").first()
    assert counts["n_email"] == 1 and counts["spans"].count("term:") == 2
    assert personal.protect(docs.limit(0), personal.disclosing_terms(docs.limit(0))).count() == 0
