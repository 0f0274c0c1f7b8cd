"""Quality rules from tokeniser fertility.

A public vocabulary fits ordinary text: a token covers several characters,
few characters fall back to bytes, and the tokens vary. How well it fits
depends on the language, so the limits are bands around the middle of each
language, measured over all its documents. Simple rules on words, lines and
repeated passages come first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolkeeper.llm.textkit import Block, lines, prepare, repeats, scratch_table, text_of, text_udf, tokenizer_path, windows, with_struct, words

MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
SYMBOL = np.zeros(256, np.int64)
SYMBOL[list(b"#*$%&|<>")] = 1


class Pieces:
    """Token ids of the words that this process has met, in one flat array, within a bound of words."""

    def __init__(self, path: str, max_words: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor

        self.model, self.max_words = SentencePieceProcessor(model_file=path), max_words
        self.is_byte = np.array([self.model.IsByte(i) for i in range(self.model.GetPieceSize())])
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.start, self.ids, self.used = np.zeros(1, np.int64), np.zeros(1 << 20, np.uint16), 0

    def rows(self, hashes: np.ndarray, text_at) -> np.ndarray:
        """The row of each distinct word; new ones are encoded from ``text_at(k)``."""
        keys = hashes.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        if len(self.known) + len(new) > self.max_words and self.known:
            self.clear()
            new = range(len(keys))
        for lo in range(0, len(new), 20_000):
            part = new[lo : lo + 20_000]
            ids = self.model.encode([text_at(k) for k in part], num_threads=1)
            flat = np.array([i for x in ids for i in x], np.uint16)
            while self.used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used : self.used + len(flat)] = flat
            self.start = np.concatenate([self.start, self.used + np.cumsum([len(x) for x in ids])])
            self.used += len(flat)
            first = len(self.known)
            self.known.update({keys[k]: first + i for i, k in enumerate(part)})
        return np.array([self.known[h] for h in keys], np.int64)


def measure_block(block: Block, pieces: Pieces) -> dict[str, np.ndarray]:
    """Word, line and token measures of each document."""
    n, w, ln = len(block), words(block, fold_case=False), lines(block)

    def per_doc(doc: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(doc, values, n)

    # Continuation bytes of UTF-8 don't start a character; white space outside ASCII counts as part of words.
    starts = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    chars = starts[w.end] - starts[w.start]
    worded = np.searchsorted(w.start, ln.end) > np.searchsorted(w.start, ln.start)
    line_doc, line_hash = ln.doc[worded], ln.hash[worded]

    grams, at = windows(w.hash, w.doc, 5)
    gram_doc = w.doc[at]
    again = repeats(grams, gram_doc) > 0
    both = np.zeros(len(w) + 5, np.int64)
    if again.any():
        keyed = grams ^ (gram_doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        hit = at[np.isin(keyed, np.unique(keyed[again]))]
        both[hit] += 1
        both[hit + 5] -= 1
    covered = np.cumsum(both)[: len(w)] > 0

    distinct, first, which = np.unique(w.hash, return_index=True, return_inverse=True)
    row = pieces.rows(distinct, lambda k: block.text(w.start[first[k]], w.end[first[k]]))[which] if len(w) else np.zeros(0, np.int64)
    length = pieces.start[row + 1] - pieces.start[row] if len(w) else row
    ends = np.cumsum(length)
    flat = pieces.ids[np.repeat(pieces.start[row] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)].astype(np.int64) if len(w) else row
    token_doc = np.repeat(w.doc, length)
    tokens = per_doc(token_doc).astype(float)
    key = np.sort(token_doc << 16 | flat)
    edge = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else key
    counts = np.diff(np.append(edge, len(key)))
    spread = np.bincount(key[edge] >> 16, counts * np.log2(counts), n) if len(key) else np.zeros(n)
    some = np.maximum(tokens, 1)
    word_chars = per_doc(w.doc, chars)
    return {
        "n_words": per_doc(w.doc), "word_chars": word_chars.astype(np.int64),
        "n_symbols": block.sums(SYMBOL[block.data]),
        "n_dup_lines": per_doc(line_doc, repeats(line_hash, line_doc) > 0).astype(np.int64),
        "n_repeat_words": per_doc(w.doc, covered).astype(np.int64),
        "n_tokens": tokens.astype(np.int64),
        "chars_per_token": word_chars / some,
        "fallback_share": per_doc(token_doc, pieces.is_byte[flat]) / some,
        "token_entropy": np.where(tokens > 0, np.log2(some) - spread / some, 0.0),
    }


COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, fallback_share double, token_entropy double"
_loaded: dict[str, Pieces] = {}


def measure_fertility(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Add the measures in ``COLUMNS`` to every row, over its whole text; null texts count as empty.

    ``vocabulary`` is a SentencePiece model with byte fallback (by default
    piece_bpe_32k.model in TOKENIZER_DIR) that every executor must see."""
    prepare(docs.sparkSession)
    path = vocabulary or tokenizer_path(None, "piece_bpe_32k.model")

    def measure(block: Block) -> dict:
        if path not in _loaded:
            _loaded[path] = Pieces(path)
        return measure_block(block, _loaded[path])

    return with_struct(docs, text_udf(measure, COLUMNS)(text_of(text)), [c.split()[0] for c in COLUMNS.split(", ")])


def apply_rules(docs: DataFrame, text: str = "text", group: str = "lang", min_words: int = 10, max_repeat_percent: int = 20, width: float = 6.0, width_below: float = 2.5) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every row; the text itself is left out.

    A document fails the base rules with fewer than ``min_words`` words or over
    ``max_repeat_percent`` of its words in repeated passages. The others also
    fail when a measure lies too far from the median of their ``group`` (null
    is a group), counted in distances between the quartiles: characters per
    token more than ``width_below`` under it, as in texts full of symbols, or
    ``width`` above; entropy more than ``width`` to either side; byte fallback
    more than ``width`` above. Texts under 400 tokens vary more and get wider
    bands. Entropy is compared relative to that of as many different tokens,
    since it grows with length.
    """
    measured = scratch_table(measure_fertility(docs, text).drop(text), "fertility")
    relative = F.col("token_entropy") / F.log2(F.greatest(F.col("n_tokens"), F.lit(2)))
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = measured.withColumns({"_relative": relative, "base_failed": base})
    judged = ("chars_per_token", "fallback_share", "_relative")
    bands = measured.filter(~F.col("base_failed")).groupBy(F.col(group).alias("_group")).agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"_q_{c}") for c in judged])
    banded = measured.join(bands, F.col(group).eqNullSafe(F.col("_group")), "left")
    looser = F.greatest(F.lit(1.0), F.sqrt(400 / F.greatest("n_tokens", F.lit(1))))

    def beyond(c: str, sign: int, times: float, least: Column):
        q = F.col(f"_q_{c}")
        return sign * (F.col(c) - q[1]) > F.greatest((q[2] - q[0]) * times, least) * looser

    # Where most texts of a group are copies, the quartiles coincide: a hundredth of the median then counts as their distance.
    least = F.col("_q_chars_per_token")[1] / 100
    odd = beyond("chars_per_token", -1, width_below, least * width_below) | beyond("chars_per_token", 1, width, least * width)
    odd = odd | beyond("fallback_share", 1, width, F.lit(0.1)) | beyond("_relative", 1, width, F.lit(0.1)) | beyond("_relative", -1, width, F.lit(0.1))
    return banded.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).drop("_group", "_relative", *[f"_q_{c}" for c in judged])
