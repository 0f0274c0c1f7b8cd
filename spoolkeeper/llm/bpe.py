"""BPE encoding and decoding with reuse of content-defined chunks.

A rolling hash over the last bytes cuts every text into chunks; equal passages
get equal cuts wherever they stand, so a chunk that many documents share is
encoded once per executor process. A cut may fall inside a word, where the
tokens of the halves are not those of the whole. The broken word at each join
is therefore encoded again in one piece, over as many chunks as it spans; from
white space on, the tokens agree exactly with those of the whole text.
New chunks are put together from words seen before, where there is memory to
keep these; otherwise they are encoded whole.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spoolkeeper.llm.textkit import SPACE, Block, prepare, text_of, text_udf, tokenizer_path, with_struct

CHUNK_BITS = 8
GEAR = np.random.default_rng(77).integers(0, 2**32, 256, dtype=np.uint32)
# What an entry of a dictionary takes besides the bytes of its key and value.
ENTRY_BYTES = 170


def cuts(data: np.ndarray) -> np.ndarray:
    """Positions after which a chunk ends: where the hash of the last 32 bytes has ``CHUNK_BITS`` zero bits on top."""
    h = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        h[width:] = h[width:] + (h[:-width] << np.uint32(width))
    return np.flatnonzero(h >> np.uint32(32 - CHUNK_BITS) == 0) + 1


class Recent:
    """Values by key, of which those used least lately go once all take more than a number of bytes."""

    def __init__(self, max_bytes: int):
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        self.size, self.half = 0, max_bytes // 2

    def get(self, key: bytes) -> bytes | None:
        value = self.young.get(key)
        if value is None and (value := self.old.get(key)) is not None:
            self.put(key, value)
        return value

    def put(self, key: bytes, value: bytes) -> None:
        self.size += len(key) + len(value) + ENTRY_BYTES
        if self.size > self.half:
            self.young, self.old, self.size = {}, self.young, 0
        self.young[key] = value


class Reuse:
    """The vocabulary, and token ids of words and chunks that this process has met."""

    def __init__(self, path: str, word_bytes: int, chunk_bytes: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokens = [(self.tokenizer.id_to_token(k) or "").encode() for k in range(self.tokenizer.get_vocab_size())]
        self.words, self.chunks = Recent(word_bytes) if word_bytes else None, Recent(chunk_bytes)

    def _tokenize(self, texts: list[bytes], per_call: int) -> Iterator[tuple[bytes, bytes]]:
        """Each text with its token ids."""
        for lo in range(0, len(texts), per_call):
            some = texts[lo : lo + per_call]
            for text, e in zip(some, self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in some], add_special_tokens=False)):
                yield text, np.array(e.ids, "<u4").tobytes()

    def encode(self, parts: list[bytes]) -> dict[bytes, bytes]:
        """Token ids of each part; parts end at white space."""
        if self.words is None:
            found = dict(self._tokenize(parts, 500))
        else:
            split = {part: part.split() for part in parts}
            ids = {w: self.words.get(w) for some in split.values() for w in some}
            for w, new in self._tokenize([w for w, known in ids.items() if known is None], 5_000):
                ids[w] = new
                self.words.put(w, new)
            found = {part: b"".join([ids[w] for w in some]) for part, some in split.items()}
        for part, some in found.items():
            self.chunks.put(part, some)
        return found

    def decode(self, ids: bytes) -> bytes:
        """Tokens joined by spaces."""
        return b" ".join([self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def encode_block(block: Block, reuse: Reuse) -> tuple[list[bytes], list[bytes]]:
    """Ids (little-endian unsigned 32-bit) and decoded text of each document."""
    data, blank = block.data.tobytes(), np.flatnonzero(SPACE[block.data])
    documents, found = [], {}
    for lo, hi in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        at = cuts(block.data[lo:hi]) + lo
        # A broken word reaches from the last white space before a cut to the first one after it.
        place = np.searchsorted(blank, at)
        left = np.where(place > 0, blank[np.maximum(place - 1, 0)] if len(blank) else lo, lo)
        right = np.where(place < len(blank), blank[np.minimum(place, len(blank) - 1)] if len(blank) else hi, hi)
        parts, done = [], lo
        for a, b in zip(np.maximum(left, lo).tolist(), np.minimum(right, hi).tolist()):
            if a >= done:
                parts += (data[done:a], data[a:b])
                done = b
        parts.append(data[done:hi])
        documents.append(parts)
        for part in parts:
            if part not in found:
                found[part] = reuse.chunks.get(part)
    found |= reuse.encode([part for part, ids in found.items() if ids is None])
    ids = [b"".join([found[p] for p in parts]) for parts in documents]
    return ids, [reuse.decode(i) for i in ids]


_loaded: dict[tuple[str, int, int], Reuse] = {}


def encode_decode(docs: DataFrame, text: str = "text", vocabulary: str | None = None, digests: tuple[str, ...] = (),
                  word_bytes: int = 96 << 20, chunk_bytes: int = 24 << 20) -> DataFrame:
    """Encode every whole text, and decode the ids again.

    Adds ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``. Those of the two that ``digests`` names are replaced by their
    hex SHA-256 sums, ``ids_sha256`` and ``decoded_sha256``, so that only these
    leave the worker. Such columns of ``docs`` are replaced. Null and empty texts have no
    tokens. ``vocabulary`` is a tokenizer file whose words never cross white
    space and whose decoding joins tokens by spaces (by default
    word_bpe_49k.json in TOKENIZER_DIR); every executor must see it.

    ``word_bytes`` and ``chunk_bytes`` bound what each Python worker keeps of words
    and chunks. Where many workers share a machine's memory, no words (0) and few
    chunks save some 80 MB each, for about a third more time. The results are the same.
    """
    prepare(docs.sparkSession)
    path = vocabulary or tokenizer_path(None, "word_bpe_49k.json")
    kinds = {"ids": "binary", "decoded": "string"}
    fields = {f"{k}_sha256" if k in digests else k: "string" if k in digests else kind for k, kind in kinds.items()}

    def encode(block: Block) -> dict:
        kept = (path, word_bytes, chunk_bytes)
        if kept not in _loaded:
            _loaded[kept] = Reuse(*kept)
        made = encode_block(block, _loaded[kept])
        out = {"n_tokens": np.array([len(i) // 4 for i in made[0]], np.int64)}
        for (name, kind), source, values in zip(fields.items(), kinds, made):
            if source in digests:
                values = [hashlib.sha256(v).hexdigest() for v in values]
            elif kind == "string":
                values = [v.decode() for v in values]
            out[name] = pa.array(values, pa.string() if kind == "string" else pa.binary())
        return out

    schema = ", ".join(["n_tokens long", *[f"{name} {kind}" for name, kind in fields.items()]])
    return with_struct(docs, text_udf(encode, schema)(text_of(text)), ["n_tokens", *fields])
