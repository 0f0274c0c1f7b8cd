"""Shared helpers: numpy views of Arrow text columns, Arrow UDFs, scratch tables, samples.

Text columns reach Python as Arrow arrays. The functions here read their
buffers directly, so words and lines are located and hashed for a whole block
of documents at once, without a Python string per word. Blocks hold whole
documents; memory follows the block size or the longest single document.
"""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolkeeper.session import ensure_settings, new_run_dir

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def prepare(spark: SparkSession) -> None:
    """Session settings that the operators need; also ships this package to the executors."""
    ensure_settings(spark)


def scratch_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back: cuts lineage, survives lost executors."""
    path = new_run_dir(df.sparkSession, f"llm-{job}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(folder: str | None, name: str) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR setting."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_of(col: str) -> Column:
    """The text column with nulls as empty texts."""
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def crc_remainder(col: str, mod: int) -> Column:
    """crc32 of the value written as text, modulo ``mod``: a stable split of rows (null ids fall into 0)."""
    return F.coalesce(F.crc32(F.col(col).cast("string").cast("binary")) % mod, F.lit(0))


def text_udf(fn: Callable[["Block"], dict[str, np.ndarray | pa.Array]], schema: str):
    """An Arrow UDF from text to a struct. ``fn`` maps one block of documents to a column per field."""
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    struct = StructType.fromDDL(schema)
    kind = to_arrow_type(struct)

    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for block in blocks(texts):
            out = fn(block)
            arrays = [a if isinstance(a := out[f.name], pa.Array) else pa.array(a) for f in kind]
            parts.append(pa.StructArray.from_arrays([a.cast(f.type) for a, f in zip(arrays, kind)], fields=list(kind)))
        give_back()
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, struct)


def map_blocks(texts: DataFrame, fn: Callable[[Iterator["Block"]], Iterator[dict[str, np.ndarray]]], schema: str) -> DataFrame:
    """Turn the blocks of each partition of a one-column table of texts into rows, given as columns of numpy arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in fn(block for batch in batches for block in blocks(batch.column(0))):
            yield pa.RecordBatch.from_pydict(out)
        give_back()

    return texts.mapInArrow(run, schema)


def with_struct(df: DataFrame, value: Column, names: list[str]) -> DataFrame:
    """Add the struct's fields as columns; columns of ``df`` with these names are replaced."""
    kept = [c for c in df.columns if c.lower() not in {n.lower() for n in names}]
    inner = df.select(*[F.col(f"`{c}`") for c in kept], value.alias("_struct_value"))
    return inner.select(*[F.col(f"`{c}`") for c in kept], *[F.col("_struct_value")[n].alias(n) for n in names])


def give_back() -> None:
    """Return freed memory to the machine. Idle workers would otherwise keep what their largest batch took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


class Block:
    """Whole documents as bytes: ``data`` and ``offsets`` (one more than documents)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, lo: int, hi: int) -> str:
        return self.data[lo:hi].tobytes().decode("utf-8", "replace")

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per document the sum of a value per byte."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split an Arrow text column into blocks of about ``size`` bytes, never inside a document."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield Block(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) <= n:
        for key, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n + 1, BLOCK_BYTES + 1), base)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class Spans:
    """Words or lines of a block: byte ranges, document numbers and content hashes."""

    def __init__(self, block: Block, inside: np.ndarray, fold_case: bool):
        # A span ends where the mask turns false and at every document's end.
        data, n = (LOWER[block.data] if fold_case else block.data), len(block.data)
        edge = np.zeros(n + 1, bool)
        edge[block.offsets] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        self.start = np.flatnonzero(after & (~before | edge))
        self.end = np.flatnonzero(before & (~after | edge))
        self.doc = np.searchsorted(block.offsets, self.start, "right") - 1
        up, self._down = _power(n)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * up[:n], dtype=np.uint64)])
        self.hash = self._hash(self.end)

    def _hash(self, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[self.start]) * self._down[self.start] + (end - self.start).astype(np.uint64))

    def prefix_hash(self, length: int) -> np.ndarray:
        """Hash of each span's first ``length`` bytes (of all of it when shorter)."""
        return self._hash(np.minimum(self.start + length, self.end))

    def suffix_hash(self, length: int) -> np.ndarray:
        """Hash of each span's last ``length`` bytes."""
        lo = np.maximum(self.end - length, self.start)
        return mix((self._sums[self.end] - self._sums[lo]) * self._down[lo] + np.uint64(length))

    def __len__(self) -> int:
        return len(self.start)


def words(block: Block, fold_case: bool = True) -> Spans:
    """Runs of anything but ASCII white space; A-Z count as a-z when ``fold_case``."""
    return Spans(block, ~SPACE[block.data], fold_case)


def lines(block: Block) -> Spans:
    """Non-empty runs between line feeds."""
    return Spans(block, block.data != 10, False)


def windows(hashes: np.ndarray, doc: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` neighbours within one document, and the position of each window's first member."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = mix(out + hashes[k : n + k] * np.uint64(2 * k + 1))
    at = np.flatnonzero(doc[:n] == doc[width - 1 :])
    return out[at], at


def repeats(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each entry: how many entries of its document before it (in order) have its hash: 0 for the first."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    key = mix(hashes + mix(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
    rank = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key))))
    out = np.empty(len(key), np.int64)
    out[order] = rank
    return out


def balanced_sample(df: DataFrame, label: str, per_label: int, key: Column) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key`` over all rows; rare labels stay whole.

    The shares come from one count per label, so a frequent label is thinned
    in the scan and nothing is sorted or gathered by label. Labels are few:
    their shares are sent with the plan."""
    counts = {r[0]: r[1] for r in df.filter(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return df.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    drawn = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.filter(F.col(label).isNotNull() & (drawn < share[F.col(label)]))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, per_label: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Rows of key, label and text for about ``per_label`` documents of each label.

    The sample is drawn from the labels alone, so its size is known and it can
    be sent to the documents; no text is shuffled. A document labelled twice
    comes twice."""
    chosen = balanced_sample(labels.select(key, label), label, per_label, F.col(key))
    return docs.select(F.col(key), text_of(text).alias("_text")).join(F.broadcast(chosen), key).select(key, label, "_text")
