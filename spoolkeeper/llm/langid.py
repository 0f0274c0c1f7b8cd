"""Language identification with a string kernel.

Two texts are alike by the byte n-grams (two and three bytes, hashed) that
both contain, over the geometric mean of how many each has. A few texts per
language serve as landmarks: a text is described by its kernel values with
them (Nystroem), and one ridge regression per language scores it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolkeeper.llm.textkit import LOWER, Block, balanced_sample, prepare, text_of, text_udf, with_struct

SIZES = {2: 12, 3: 13}
WIDTH = sum(1 << b for b in SIZES.values())

# Digits, ASCII punctuation and white space say nothing about the language.
FOLD = LOWER.astype(np.uint32)
FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def presence(block: Block) -> np.ndarray:
    """One row per document, with 1 for each hashed n-gram that it contains, scaled to unit length."""
    x = np.zeros((len(block), WIDTH), np.float32)
    codes = FOLD[block.data]
    at = 0
    for n, bits in SIZES.items():
        gram = codes[: max(len(codes) - n + 1, 0)].copy()
        for k in range(1, n):
            gram = gram << np.uint32(8) | codes[k : len(gram) + k]
        slot = ((gram * np.uint32(2654435761)) >> np.uint32(32 - bits)).astype(np.int32) + at
        for i, (lo, hi) in enumerate(zip(block.offsets[:-1], block.offsets[1:] - n + 1)):
            if hi > lo:
                x[i, slot[lo:hi]] = 1
        at += 1 << bits
    return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))


def fit_ridge(x: np.ndarray, labels: list, landmarks_per_label: int = 24, ridge: float = 1e-2) -> dict:
    """Nystroem landmarks spread over the labels, then one regression per label against the rest."""
    names = sorted(set(labels))
    y = np.array([names.index(v) for v in labels])
    marks = np.concatenate([np.flatnonzero(y == k)[:landmarks_per_label] for k in range(len(names))])
    values, vectors = np.linalg.eigh((x[marks] @ x[marks].T).astype(float))
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-6)))
    mapped = (x @ x[marks].T) @ root
    mapped = np.concatenate([mapped, np.ones((len(x), 1))], axis=1)
    target = np.where(y[:, None] == np.arange(len(names)), 1.0, -1.0)
    weight = 1 / np.sqrt(np.bincount(y))[y][:, None]
    solved = np.linalg.solve((mapped * weight**2).T @ mapped + ridge * np.eye(mapped.shape[1]), (mapped * weight**2).T @ target)
    return {"names": names, "marks": x[marks], "weights": (root @ solved[:-1]).astype(np.float32), "bias": solved[-1].astype(np.float32)}


def learn(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", per_label: int = 250) -> dict | None:
    """Fit on about ``per_label`` whole texts of each label; rows without a label are left out. None without any."""
    prepare(labelled.sparkSession)
    bits = text_udf(lambda block: {"bits": [r.tobytes() for r in np.packbits(presence(block) > 0, axis=1)]}, "bits binary")
    sample = balanced_sample(labelled.select(key, text, label).filter(text_of(text).rlike(r"\p{L}")), label, per_label, F.col(key))
    got = with_struct(sample.withColumn("_t", text_of(text)).drop(text), bits("_t"), ["bits"]).select(key, label, "bits").collect()
    if not got:
        return None
    got.sort(key=lambda r: (r[0] is None, r[0], r[2]))
    x = np.unpackbits(np.frombuffer(b"".join(r[2] for r in got), np.uint8).reshape(len(got), -1), axis=1).astype(np.float32)
    return fit_ridge(x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1)), [r[1] for r in got])


def predict_language(docs: DataFrame, model: dict | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row from its whole text; such columns are replaced.

    Texts that are null or have no letter, and all texts without a model, get ``und`` and 0."""
    prepare(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(block: Block) -> dict:
        m = sent.value
        if m is None:
            return {"lang_pred": pa.array(["und"] * len(block)), "lang_score": np.zeros(len(block))}
        picks, scores = [], []
        for lo in range(0, len(block), 512):
            offsets = block.offsets[lo : lo + 513]
            part = Block(block.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            margin = (presence(part) @ m["marks"].T) @ m["weights"] + m["bias"]
            picks.append(margin.argmax(axis=1))
            scores.append(np.clip((margin.max(axis=1).astype(float) + 1) / 2, 0, 1))
        return {"lang_pred": pa.array(m["names"]).take(pa.array(np.concatenate(picks))), "lang_score": np.concatenate(scores)}

    out = with_struct(docs, text_udf(predict, "lang_pred string, lang_score double")(text_of(text)), ["lang_pred", "lang_score"])
    known = text_of(text).rlike(r"\p{L}")
    return out.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise("und"), "lang_score": F.when(known, F.col("lang_score")).otherwise(0.0)})
