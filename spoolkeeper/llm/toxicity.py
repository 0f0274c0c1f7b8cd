"""Toxicity: FTRL-proximal logistic regression over hashed words, word pairs and skip-grams.

Features are presences in a table of 2**20 hashed slots: each word, its first
bytes (so that inflected forms share a feature), neighbouring pairs and pairs
with one word between. L1 leaves few weights, which are sent to all executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from spoolkeeper.llm.textkit import Block, mix, prepare, sample_labelled, text_of, text_udf, with_struct, words

SLOT_BITS = 20
STEMS = (4, 5)


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Document number and slot of every feature occurrence of a block."""
    w = words(block)
    kinds = [(w.hash, w.doc)] + [(w.prefix_hash(n) + np.uint64(n), w.doc) for n in STEMS]
    for gap in (1, 2):
        same = w.doc[:-gap] == w.doc[gap:]
        kinds.append((mix(w.hash[:-gap] * np.uint64(2 * gap + 1) + w.hash[gap:])[same], w.doc[:-gap][same]))
    slot = np.concatenate([h for h, _ in kinds]) >> np.uint64(64 - SLOT_BITS)
    return np.concatenate([d for _, d in kinds]), slot.astype(np.int64)


def present(doc: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's slots once."""
    key = np.unique(doc << SLOT_BITS | slot)
    return key >> SLOT_BITS, key & ((1 << SLOT_BITS) - 1)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int = 6, alpha: float = 0.5, beta: float = 1.0, l1: float = 3.0, l2: float = 0.5) -> tuple[np.ndarray, np.ndarray, float]:
    """Train on presence rows; returns the non-zero slots, their weights and the bias.

    Every slot has its own learning rate, which falls with its squared
    gradients; slots whose sum stays within ``l1`` keep weight zero."""
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    bias, bias_n = 0.0, 0.0
    order = np.random.default_rng(5)

    def weight(at: np.ndarray | slice) -> np.ndarray:
        zi = z[at]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weight(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - labels[i]
            rate = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - rate * w
            n[at] += g * g
            bias_n += g * g
            bias -= alpha * g / (beta + np.sqrt(bias_n))
    w = weight(slice(None))
    kept = np.flatnonzero(w)
    return kept, w[kept], float(bias)


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", per_label: int = 4000) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on about ``per_label`` whole texts of each label (0 or 1). Without both labels every score is the base rate."""
    prepare(docs.sparkSession)

    def slots(block: Block) -> dict:
        doc, slot = present(*features(block))
        ends = np.searchsorted(doc, np.arange(len(block) + 1))
        return {"slots": [slot[a:b].astype(np.int32).tobytes() for a, b in zip(ends[:-1], ends[1:])]}

    sample = sample_labelled(docs, labels, label, per_label, text, key)
    got = with_struct(sample, text_udf(slots, "slots binary")("_text"), ["slots"]).select(key, label, "slots").collect()
    got.sort(key=lambda r: (r[0] is None, r[0], r[2]))
    return fit_ftrl([np.frombuffer(r[2], np.int32) for r in got], np.array([float(r[1]) for r in got]))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1, from the whole text) to every row; a column of that name is replaced.

    Null and empty texts get the score of a text without any feature."""
    prepare(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    tables: dict[str, np.ndarray] = {}

    def score(block: Block) -> dict:
        slots, weights, bias = sent.value
        if not tables:
            tables["w"] = np.zeros(1 << SLOT_BITS, np.float32)
            tables["w"][slots] = weights
        doc, slot = features(block)
        hit = tables["w"][slot] != 0
        doc, slot = present(doc[hit], slot[hit])
        total = bias + np.bincount(doc, tables["w"][slot].astype(float), len(block))
        return {"toxicity": 1 / (1 + np.exp(-np.clip(total, -35, 35)))}

    return with_struct(docs, text_udf(score, "toxicity double")(text_of(text)), ["toxicity"])
