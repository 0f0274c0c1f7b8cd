"""Language-model scores from a log-bilinear model trained with noise-contrastive estimation.

The model predicts the class of the next word from the word before it:
``score = r[previous] . q[next] + b[next]``. Frequent words are classes of
their own; the others share classes by their ending, and within a class go by
their counts. How often classes follow each other is counted over all training
texts. These counts are all that the model needs, so training takes every
pair into account, and the noise enters by its expectation, not by samples.
Matrix products then give normalised log-probabilities for all class pairs.

Word counts cover the whole corpus too. The most frequent words are sent to
all executors, up to a fixed number; the rest meet their counts in a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolkeeper.llm.textkit import Block, map_blocks, prepare, scratch_table, text_of, text_udf, with_struct, words

ENDINGS = 512
HEAD = 512
CLASSES = HEAD + ENDINGS
END = np.int64(ENDINGS)


@dataclass
class Vocabulary:
    """Frequent words with their counts, classes, and totals over all words."""

    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int
    inside: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each key among the frequent words, and whether it is there."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


def token_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A key per token and the document ends: words by content, with their ending's class in the low bits, then one end."""
    w = words(block)
    keys = (w.hash & ~np.uint64(ENDINGS - 1) | w.suffix_hash(3) >> np.uint64(55)).view(np.int64)
    ends = np.searchsorted(w.doc, np.arange(1, len(block) + 1))
    return np.insert(keys, ends, END), ends + np.arange(1, len(block) + 1)


def count_words(texts: DataFrame) -> DataFrame:
    """Rows of word and n over all texts; each partition adds up its own first."""

    def count(parts: Iterator[Block]) -> Iterator[dict]:
        held, size = [], 0
        for block in parts:
            word, n = np.unique(token_keys(block)[0], return_counts=True)
            held.append((word, n))
            size += len(word)
            if size > 2_000_000:
                yield add(held)
                held, size = [], 0
        if held:
            yield add(held)

    def add(held: list) -> dict:
        word, at = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return {"word": word, "n": np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)}

    return map_blocks(texts, count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = 150_000) -> Vocabulary | None:
    """The end and the most frequent words, about ``most``: a histogram of counts tells from which count on they fit."""
    step = F.floor(F.log2("n") * 8)
    steps = sorted(((r[0], r[1]) for r in counts.groupBy(step.alias("s")).count().collect()), reverse=True)
    if not steps:
        return None
    room, least = most, steps[0][0] + 1
    for s, n in steps:
        if n > room:
            break
        room, least = room - n, s
    top = counts.filter((step >= least) | (F.col("word") == int(END))).toArrow()
    keys, n = top["word"].to_numpy(), top["n"].to_numpy()
    by_count = np.lexsort((keys, -n))
    by_count = np.concatenate([by_count[keys[by_count] == END], by_count[keys[by_count] != END]])[:HEAD]
    head = np.full(len(keys), -1)
    head[by_count] = np.arange(len(by_count))
    ending = F.pmod("word", F.lit(ENDINGS)).alias("e")
    inside = np.zeros((2, ENDINGS))
    total = np.zeros(2, np.int64)
    for e, t, v in counts.groupBy(ending).agg(F.sum("n"), F.count("n")).collect():
        inside[:, e] = t, v
        total += t, v
    mask = head >= 0
    np.subtract.at(inside[0], keys[mask] & (ENDINGS - 1), n[mask])
    np.subtract.at(inside[1], keys[mask] & (ENDINGS - 1), 1)
    classes = np.where(mask, head, HEAD + (keys & (ENDINGS - 1)))
    order = np.argsort(keys)
    return Vocabulary(keys[order], n[order], classes[order], int(total[0]), int(total[1]), np.log10(inside[0] + 0.5 * (inside[1] + 1)))


def class_steps(keys: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class before and class of each token (texts start after an end), and where the frequent words are."""
    at, found = vocabulary.find(keys)
    now = np.where(found, vocabulary.classes[at], HEAD + (keys & (ENDINGS - 1)))
    before = np.concatenate([[0], now[:-1]]) if len(now) else now
    before[np.concatenate([[0], ends[:-1]])] = 0
    return before, now, at, found


def count_class_pairs(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class follows each other one, over all texts: a table of fixed size."""
    sent = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(parts: Iterator[Block]) -> Iterator[dict]:
        table = np.zeros(CLASSES * CLASSES, np.int64)
        for block in parts:
            before, now, _, _ = class_steps(*token_keys(block), sent.value)
            table += np.bincount(before * CLASSES + now, minlength=len(table))
        if table.any():
            rows = table.reshape(-1, CLASSES * 16)
            yield {"part": np.arange(len(rows)), "n": [zlib.compress(r.astype("<u4" if r.max() < 2**32 else "<u8").tobytes(), 1) for r in rows]}

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * 16, np.int64)
        for batch in batches:
            for packed in batch.column("n").to_pylist():
                raw = zlib.decompress(packed)
                total += np.frombuffer(raw, "<u4" if len(raw) == 4 * len(total) else "<u8").astype(np.int64)
        yield pa.RecordBatch.from_pydict({"part": [key[0].as_py()], "n": [zlib.compress(total.tobytes(), 1)]})

    table = np.zeros((CLASSES // 16, CLASSES * 16), np.int64)
    for part, packed in map_blocks(texts, count, "part long, n binary").groupBy("part").applyInArrow(add, "part long, n binary").collect():
        table[part] = np.frombuffer(zlib.decompress(packed), np.int64)
    return table.reshape(CLASSES, CLASSES)


def fit_nce(pairs: np.ndarray, width: int = 32, noise: float = 8.0, steps: int = 160, rate: float = 0.05) -> np.ndarray:
    """Train on class pairs and return log10 probabilities, one row per previous class, each summing to one.

    The noise follows the class frequencies, ``noise`` draws per pair; its
    expected share of the gradient is used, so runs agree."""
    seen = pairs.sum(axis=1, keepdims=True).astype(np.float32)
    share = ((pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * len(pairs))).astype(np.float32)
    scale = 1 / np.sqrt(seen + 1)
    data, fake = pairs.astype(np.float32) * scale, noise * seen * share * scale
    draw = np.random.default_rng(3)
    start = [draw.normal(0, 0.1, (len(pairs), width)), draw.normal(0, 0.1, (len(pairs), width)), np.log(share)[None]]
    values = [v.astype(np.float32) for v in start]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        r, q, b = values
        true = 1 / (1 + np.exp(np.clip(np.log(noise * share) - r @ q.T - b, -30, 30)))
        gap = data * (1 - true) - fake * true
        gap /= np.abs(gap).mean() * len(gap) + 1e-9
        for k, g in enumerate((gap @ q, gap.T @ r, gap.sum(axis=0, keepdims=True))):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            values[k] = values[k] + rate * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    r, q, b = (v.astype(float) for v in values)
    s = r @ q.T + b
    s -= s.max(axis=1, keepdims=True)
    return ((s - np.log(np.exp(s).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", training_text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to every row of ``docs``; the text is left out.

    Both scores are log10 probabilities of the whole text with A-Z lowered and
    one end after its words: ``base_score`` by smoothed word counts alone,
    ``score`` by the model. Null texts count as empty: they only have an end.
    ``n_known`` counts tokens that occur in ``training``. Without training
    texts all words are unknown. Columns with these names are replaced.
    """
    spark = docs.sparkSession
    prepare(spark)
    texts = training.select(text_of(training_text).alias("text"))
    counts = scratch_table(count_words(texts), "word-counts")
    vocabulary = frequent_words(counts)
    if vocabulary is None:
        vocabulary = Vocabulary(np.array([END]), np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0, np.full(ENDINGS, np.log10(0.5)))
        model = fit_nce(np.zeros((CLASSES, CLASSES), np.int64), steps=1)
    else:
        model = fit_nce(count_class_pairs(texts, vocabulary))
    sent = spark.sparkContext.broadcast((vocabulary, model))

    def score(block: Block) -> dict:
        v, log_p = sent.value
        keys, ends = token_keys(block)
        before, now, at, found = class_steps(keys, ends, v)
        weight = np.where(found, np.log10(v.counts[at] + 0.5), 0.0)
        shared = now >= HEAD
        chance = log_p[before, now] + np.where(shared, weight - v.inside[now - HEAD], 0.0)

        def per_doc(x: np.ndarray) -> np.ndarray:
            return np.add.reduceat(x.astype(float), np.concatenate([[0], ends[:-1]]))

        rare = per_doc(~found).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)
        return {
            "n_tokens": np.diff(ends, prepend=0), "known": per_doc(found & (v.counts[at] > 0)).astype(np.int64),
            "base": per_doc(weight), "model": per_doc(chance), "rare": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[~found])),
        }

    made = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = "n_tokens long, known long, base double, model double, rare array<long>"
    parts = text_udf(score, schema)(text_of(text))
    scored = docs.withColumn("_part", parts).drop(text, *made).withColumn("_row", F.monotonically_increasing_id())
    scored = scratch_table(scored, "lm-parts")
    # Words outside the frequent ones bring their counts by a join; unseen ones count 0.
    rare = scored.select("_row", F.explode("_part.rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("_row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_weight"), F.count("n").alias("_known"))
    out = scored.join(rare, "_row", "left").fillna({"_weight": 0.0, "_known": 0})
    unit = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    return out.withColumns({
        "n_tokens": F.col("_part.n_tokens"), "n_known": F.col("_part.known") + F.col("_known"),
        "train_tokens": F.lit(vocabulary.tokens).cast("long"),
        "base_score": F.col("_part.base") + F.col("_weight") - F.col("_part.n_tokens") * unit,
        "score": F.col("_part.model") + F.col("_weight"),
    }).drop("_row", "_part", "_weight", "_known")
