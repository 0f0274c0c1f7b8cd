"""Periodic runs against a version that looks at every start and period."""

import numpy as np
import pytest

from spoolkeeper.llm import runs


def plain_runs(words, least):
    """Runs by comparing all words that are one period apart."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end - at >= q and end - at + q >= least:
                found.setdefault((at, end - at + q), q)
            at = max(end, at) + 1
    return sorted((s, length, q) for (s, length), q in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 9])
def test_runs_of_random_sequences(letters):
    draw = np.random.default_rng(letters)
    docs = []
    for n in [0, 1, 3, 12, 13, 40, 90, 300]:
        seq = draw.integers(0, letters, n)
        if n > 30:
            p = int(draw.integers(1, 9))
            seq[10 : 10 + 4 * p] = np.resize(seq[10 : 10 + p], min(4 * p, n - 10))
        docs.append(seq)
    bounds = np.cumsum([0] + [len(d) for d in docs])
    for least in (2, 12):
        got = runs.find_runs(np.concatenate(docs), bounds, least)
        wanted = [(s + lo, length, q) for lo, d in zip(bounds, docs) for s, length, q in plain_runs(d.tolist(), least)]
        assert [tuple(r) for r in got.tolist()] == wanted


def test_common_prefixes():
    seq = np.resize([1, 2, 3, 1, 2], 400)
    seq[200] = 9
    ask = runs.CommonPrefix(seq)
    a, b = np.triu_indices(400, 1)
    got = ask(a, b)
    for i, j, n in list(zip(a, b, got))[::97]:
        same = seq[i : i + 400 - j] == seq[j:]
        assert n == (len(same) if same.all() else np.argmin(same))


def test_texts(spark):
    # Made up for the test: a text that repeats itself, odd texts, and one of a single word over and over.
    texts = ["so " + "a b  c\n" * 5 + "end", None, "", " \t\n", "A a " * 3, "x " * 50_000, "é ü " * 7 + "é"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(2)
    got = {r["doc_id"]: r for r in runs.mark_runs(docs).collect()}
    assert [[tuple(x) for x in got[i]["runs"]] for i in range(7)] == [[(1, 15, 3)], [], [], [], [], [(0, 50_000, 1)], [(0, 15, 2)]]
    assert [got[i]["collapsed"] for i in range(7)] == ["so a b c end", "", "", "", "A a A a A a", "x", "é ü"]
    digests = {r["doc_id"]: r for r in runs.run_digests(runs.mark_runs(docs)).collect()}
    assert [digests[0][k] for k in ("n_runs", "start", "length", "period", "exponent_milli")] == [1, 1, 15, 3, 5000]
    assert digests[1]["start"] is None and digests[1]["n_runs"] == 0
    assert runs.mark_runs(docs.limit(0)).count() == 0
