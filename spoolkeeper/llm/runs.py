"""Periodic runs of words: where a text repeats itself back to back.

A run with period q is a stretch of at least 2q words in which words q apart are
equal. On the grid 0, q, 2q, ... it covers two neighbouring points, so for each
period only these pairs are looked at: n / q of them, n log n for all periods.
From a pair of equal words, the run reaches as far as the text after both
points, and before both, agrees.

How far two places agree is answered in constant time. Only suffixes that start
at positions of a difference cover are sorted: within a few words, any two places
reach such positions together. These few words are compared. The rest is a
minimum over what neighbours among the sorted suffixes have in common, from a
sparse table. Most pairs differ within the few words, so texts without
long repeats need no sorting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolkeeper.llm.textkit import Block, mix, prepare, text_of, text_udf, with_struct, words

# The differences of these numbers are all numbers modulo 21.
MODULUS = 21
COVER = np.array([0, 1, 4, 14, 16])
# For each difference of two positions: a cover member so that the other position falls on one as well.
PARTNER = np.array([next(c for c in COVER if (c + d) % MODULUS in COVER) for d in range(MODULUS)])
QUERIES = 1 << 20


class CommonPrefix:
    """Length of the common prefix of any two suffixes of a sequence of numbers."""

    def __init__(self, seq: np.ndarray):
        self.n = len(seq)
        # Past the end stand numbers that differ from each other and from all others.
        self.seq = np.concatenate([seq.astype(np.int64), -1 - np.arange(3 * MODULUS)])
        self.rank, self.table = None, []

    def _sort_suffixes(self) -> None:
        """Rank the suffixes from the cover's positions, in steps of MODULUS words, and tabulate what neighbours share."""
        end = self.n + MODULUS
        at = np.arange(end)
        at = at[np.isin(at % MODULUS, COVER)]
        place = np.full(end + 1, -1)
        place[at] = np.arange(len(at))
        name = np.zeros(len(at), np.uint64)
        for k in range(MODULUS):
            name = mix(name + self.seq[at + k].view(np.uint64))
        # Names of one step; then of twice as many, and so on until all differ.
        names = [np.unique(name, return_inverse=True)[1]]
        while names[-1].max() + 1 < len(at):
            after = place[np.minimum(at + (MODULUS << (len(names) - 1)), end)]
            after = np.where(after >= 0, names[-1][after] + 1, 0)
            names.append(np.unique(names[-1] * (len(at) + 1) + after, return_inverse=True)[1])
        order = np.argsort(names[-1])
        self.rank = np.full(end, -1)
        self.rank[at[order]] = np.arange(len(at))
        a, b = at[order][:-1], at[order][1:]
        common = np.zeros(len(a), np.int64)
        for level in range(len(names) - 1, -1, -1):
            x, y = place[np.minimum(a + common, end)], place[np.minimum(b + common, end)]
            common += np.where((x >= 0) & (y >= 0) & (names[level][x] == names[level][y]), MODULUS << level, 0)
        self.table = [common]
        while 2 << (len(self.table) - 1) <= len(common):
            half = 1 << (len(self.table) - 1)
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common prefix by looking at up to ``most`` words."""
        length = np.zeros(len(a), np.int64)
        some = np.arange(len(a))
        for k in range(int(most.max(initial=0))):
            some = some[most[some] > k]
            some = some[self.seq[a[some] + k] == self.seq[b[some] + k]]
            if not len(some):
                break
            length[some] += 1
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For positions ``a`` < ``b``, element by element."""
        # Both reach the cover after ``step`` words.
        step = (PARTNER[(b - a) % MODULUS] - a) % MODULUS
        length = self._compare(a, b, step)
        far = np.flatnonzero((length == step) & (b + step < self.n))
        far = far[self.seq[a[far] + step[far]] == self.seq[b[far] + step[far]]]
        if len(far):
            if self.rank is None:
                self._sort_suffixes()
            a, b = a[far] + step[far], b[far] + step[far]
            lo, hi = np.sort([self.rank[a], self.rank[b]], axis=0)
            level = np.frexp(hi - lo)[1] - 1
            shared = np.zeros(len(far), np.int64)
            for k in np.unique(level):
                some = np.flatnonzero(level == k)
                shared[some] = np.minimum(self.table[k][lo[some]], self.table[k][hi[some] - (1 << k)])
            # The last words are fewer than a step.
            length[far] += shared + self._compare(a + shared, b + shared, np.full(len(far), MODULUS))
        return length


def grid_pairs(seq: np.ndarray, doc_end: np.ndarray, longest: int):
    """Neighbours ``a``, ``a + q`` on the grids of all periods ``q`` with equal words in one document, in portions."""
    n, q = len(seq), 1
    while q <= longest // 2:
        # As many periods at once as give about QUERIES pairs.
        last = min(longest // 2, q + max(0, QUERIES * q // max(n, 1)))
        periods = np.arange(q, last + 1)
        counts = np.maximum((n - 1) // periods, 0)
        period = np.repeat(periods, counts)
        a = (np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)) * period
        some = np.flatnonzero(seq[a] == seq[a + period])
        some = some[doc_end[a[some]] > a[some] + period[some]]
        yield a[some], period[some]
        q = last + 1


def find_runs(seq: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """Rows of start, length and smallest period of all runs with at least ``least`` words.

    ``seq`` holds the word numbers of all documents, ``bounds`` where each
    starts, and the end. Ordered by start, then period."""
    lengths = np.diff(bounds)
    # A number of its own after each document keeps runs inside it.
    doc = np.repeat(np.arange(len(lengths)), lengths)
    apart = np.full(len(seq) + len(lengths), -1, np.int64)
    apart[np.arange(len(seq)) + doc] = np.unique(seq, return_inverse=True)[1]
    ends = bounds[1:] + np.arange(len(lengths))
    apart[ends] = len(seq) + np.arange(len(lengths))
    doc_end = np.repeat(ends, lengths + 1)
    ahead = behind = None
    found = [np.zeros((0, 3), np.int64)]
    for a, q in grid_pairs(apart, doc_end, int(lengths.max(initial=0))):
        if not len(a):
            continue
        if ahead is None:
            ahead, behind = CommonPrefix(apart), CommonPrefix(apart[::-1])
        b = a + q
        after = ahead(a, b)
        before = behind(len(apart) - b, len(apart) - a)
        long = (after + before >= q) & (after + before + q >= least)
        found.append(np.unique(np.stack([a - before, after + before + q, q], axis=1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # The same stretch also has every multiple of its period.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 0] -= np.searchsorted(ends, runs[:, 0], "left")
    return runs


def _runs_of_block(block: Block, least: int) -> dict:
    w = words(block, fold_case=False)
    bounds = np.searchsorted(w.doc, np.arange(len(block) + 1))
    runs = find_runs(w.hash.view(np.int64), bounds, least)
    owner = np.searchsorted(bounds, runs[:, 0], "right") - 1
    # Words after the first period of a run go.
    change = np.zeros(len(w) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(change[:-1]) == 0
    data, collapsed = block.data.tobytes(), []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        some = np.flatnonzero(keep[lo:hi]) + lo
        collapsed.append(b" ".join([data[s:e] for s, e in zip(w.start[some].tolist(), w.end[some].tolist())]).decode("utf-8", "replace"))
    entries = pa.StructArray.from_arrays([pa.array(runs[:, 0] - bounds[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32)
    return {"runs": pa.ListArray.from_arrays(pa.array(offsets), entries), "collapsed": pa.array(collapsed)}


def mark_runs(docs: DataFrame, text: str = "text", least: int = 12) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    ``runs`` lists start (word number, from 0), length and smallest period, in
    words, of every stretch of at least ``least`` words and two periods that
    can't be extended; by start, then period. ``collapsed`` holds the words,
    joined by single spaces, without those that only repeat: all of a run after
    its first period. Words are runs of anything but ASCII white space, and
    equal only as written. Null and empty texts have no runs and collapse to an
    empty text. Columns with the two names are replaced.
    """
    prepare(docs.sparkSession)
    made = text_udf(lambda block: _runs_of_block(block, least), "runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return with_struct(docs, made(text_of(text)), ["runs", "collapsed"])


def run_digests(marked: DataFrame) -> DataFrame:
    """Replace ``runs`` and ``collapsed`` by the number of runs, the longest one and SHA-256 sums of both.

    Of runs with equal length the first counts, then the one with the smaller period."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    length, start, period = longest["length"], -longest["col2"], -longest["col3"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")
    return marked.withColumns({
        "n_runs": F.size("runs").cast("long"),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": F.floor(F.lit(1000) * length / period).cast("long"),
        "runs_sha256": F.sha2(listed.cast("binary"), 256),
        "collapsed_sha256": F.sha2(F.col("collapsed").cast("binary"), 256),
    }).drop("runs", "collapsed")
