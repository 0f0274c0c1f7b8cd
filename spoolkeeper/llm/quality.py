"""Quality classifier: histogram gradient-boosted trees over document statistics.

The statistics are counts over the whole text, made for a block of documents
at a time. Trees are complete and stored level by level in flat arrays, so
that scoring walks all documents of a block through a tree at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from spoolkeeper.llm.textkit import Block, lines, prepare, repeats, sample_labelled, text_of, text_udf, windows, with_struct, words

BINS = 64
DEPTH = 4


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(chars.encode())] = 1
    return table


SYMBOLS = _bytes("#*$%&|<>@^~=_\\{}[]+/")
PUNCTUATION = _bytes(".,;:!?'\"()-")
DIGITS = _bytes("0123456789")
UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = np.maximum(_bytes("abcdefghijklmnopqrstuvwxyz"), UPPER)
LETTERS[128:] = 1


def statistics(block: Block) -> np.ndarray:
    """One row of statistics per document; shares have the count they refer to plus one below."""
    n = len(block)
    w, ln = words(block), lines(block)

    def per_doc(doc: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(doc, values, n).astype(float)

    size = np.diff(block.offsets).astype(float)
    n_words, n_lines = per_doc(w.doc), per_doc(ln.doc)
    kinds = [block.sums(t[block.data]) for t in (SYMBOLS, PUNCTUATION, DIGITS, UPPER, LETTERS)]
    length = (w.end - w.start).astype(float)
    same = np.zeros(len(w), bool)
    same[1:] = (w.hash[1:] == w.hash[:-1]) & (w.doc[1:] == w.doc[:-1])
    triples, at = windows(w.hash, w.doc, 3)
    plain = LETTERS[block.data[w.start]] == 0
    shouted = (UPPER[block.data[w.start]] == 1) & (UPPER[block.data[np.maximum(w.end - 1, w.start)]] == 1) & (length > 1) if len(w) else same
    mean = per_doc(w.doc, length) / (n_words + 1)
    columns = [
        np.log1p(n_words), *(k / (size + 1) for k in kinds), mean,
        np.sqrt(np.maximum(per_doc(w.doc, length**2) / (n_words + 1) - mean**2, 0)),
        per_doc(w.doc, same) / (n_words + 1),
        per_doc(w.doc, repeats(w.hash, w.doc) > 0) / (n_words + 1),
        per_doc(w.doc[at], repeats(triples, w.doc[at]) > 0) / (n_words + 1),
        per_doc(w.doc, plain) / (n_words + 1), per_doc(w.doc, shouted) / (n_words + 1),
        per_doc(ln.doc, repeats(ln.hash, ln.doc) > 0) / (n_lines + 1), n_words / (n_lines + 1),
    ]
    return np.stack(columns, axis=1)


def _pairs(bins: np.ndarray, node: np.ndarray, values: np.ndarray, nodes: int) -> np.ndarray:
    """Sums of ``values`` by node, statistic and bin."""
    wide = bins.shape[1] * BINS
    key = node[:, None] * wide + np.arange(bins.shape[1]) * BINS + bins
    return np.bincount(key.ravel(), np.repeat(values, bins.shape[1]), nodes * wide).reshape(nodes, bins.shape[1], BINS)


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, rate: float = 0.15, smooth: float = 2.0) -> dict[str, np.ndarray]:
    """Boost complete trees on the logistic loss; splits are bin edges taken from quantiles."""
    edges = np.stack([np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1]) for c in x.T])
    bins = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], axis=1)
    start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    total, inner = np.full(len(y), start), 2**DEPTH - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            width, first = 2**level, 2**level - 1
            gl, hl = (np.cumsum(_pairs(bins, node, v, width), axis=2) for v in (g, h))
            ga, ha = gl[:, :, -1:], hl[:, :, -1:]
            gain = gl**2 / (hl + smooth) + (ga - gl) ** 2 / (ha - hl + smooth) - ga**2 / (ha + smooth)
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            f, b = best // (BINS - 1), best % (BINS - 1)
            feature[t, first : first + width], threshold[t, first : first + width] = f, edges[f, b]
            node = node * 2 + (x[np.arange(len(y)), f[node]] > edges[f, b][node])
        value = np.bincount(node, g, inner + 1) / (np.bincount(node, h, inner + 1) + smooth)
        leaf[t] = rate * value
        total += leaf[t][node]
    return {"feature": feature, "threshold": threshold, "leaf": leaf, "start": np.array(start)}


def apply_trees(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    rows, total = np.arange(len(x)), np.full(len(x), float(model["start"]))
    for feature, threshold, leaf in zip(model["feature"], model["threshold"], model["leaf"]):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = node * 2 + 1 + (x[rows, feature[node]] > threshold[node])
        total += leaf[node - len(feature)]
    return 1 / (1 + np.exp(-total))


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", per_label: int = 4000) -> dict[str, np.ndarray]:
    """Fit on about ``per_label`` whole texts of each label (0 or 1). Without labelled rows every score is one half."""
    prepare(docs.sparkSession)
    stats = text_udf(lambda block: {"stats": [r.tobytes() for r in statistics(block)]}, "stats binary")
    sample = sample_labelled(docs, labels, label, per_label, text, key)
    got = with_struct(sample, stats("_text"), ["stats"]).select(key, label, "stats").collect()
    if not got:
        inner = 2**DEPTH - 1
        return {"feature": np.zeros((1, inner), np.int64), "threshold": np.zeros((1, inner)), "leaf": np.zeros((1, inner + 1)), "start": np.array(0.0)}
    got.sort(key=lambda r: (r[0] is None, r[0], r[2]))
    return fit_trees(np.stack([np.frombuffer(r[2]) for r in got]), np.array([float(r[1]) for r in got]))


def score_quality(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher: label 1 likelier) to every row, empty and null texts included.

    A column of that name is replaced."""
    prepare(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    score = text_udf(lambda block: {"quality_score": apply_trees(sent.value, statistics(block))}, "quality_score double")
    return with_struct(docs, score(text_of(text)), ["quality_score"])
