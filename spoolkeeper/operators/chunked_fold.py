"""Exact packing of hot keys in parallel.

The packing fold is sequential within a KEY. A KEY with more rows than one
task should hold is split into chunks by range partitioning on
(KEY, arrival, path). Then:

1. Every chunk is folded speculatively, as if a fresh bundle opened at its
   first row.
2. Each chunk is re-folded from its true incoming state (the state at the
   end of the previous chunk) only until the true run opens a bundle at the
   same row, with the same bundle time, as the speculative run. From there
   the runs agree, so the rest of the speculative result is kept. The
   incoming state of a chunk is known once the previous chunk converged;
   rounds repeat only for chains of chunks that never converge (a bundle
   longer than a chunk), so most inputs finish in one round.
3. Bundle numbers come from prefix sums of the bundles opened per chunk, and
   each bundle's seal reason from the row that opens the next bundle.

The per-row work runs in Pandas over one chunk at a time. The per-chunk
bookkeeping is one row per chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoolkeeper.operators.common import bounded_broadcast, materialize

KEY = ["node", "experiment", "datatype", "date"]
CHUNK = KEY + ["pid"]

_ROW_OUT = (
    "node string, experiment string, datatype string, date date, pid int, i long, path string, "
    "ts_us long, length long, line_size long, accepted boolean, "
    "opened boolean, reason string, cnt long, bts long, ord long, run long, "
    "open_t long, size long, pos long"
)


def _fold_rows(ts, length, line, accepted, size_max, age, use_size, use_age, state, spec=None):
    """Fold rows from ``state`` = (is_open, open_t, size, pos, bts_prev or None).

    With ``spec`` (the speculative arrays), stop at the first row where both
    runs open a bundle with the same bundle time; returns the index of that
    row (or None) along with the per-row results up to and including it."""
    is_open, open_t, size, pos, prev = state
    n = len(ts)
    opened = np.zeros(n, bool)
    reason = np.empty(n, dtype=object)
    cnt = np.zeros(n, np.int64)
    bts = np.zeros(n, np.int64)
    ordv = np.zeros(n, np.int64)
    run = np.zeros(n, np.int64)
    st_open = np.zeros(n, np.int64)
    st_size = np.zeros(n, np.int64)
    st_pos = np.zeros(n, np.int64)
    k = 0
    cur = prev
    meet = None
    for i in range(n):
        t = int(ts[i])
        why = None
        if is_open and use_age and t >= open_t + age:
            why, is_open = "age", False
        if is_open and use_size and size + int(length[i]) > size_max:
            why, is_open = "size", False
        if not is_open:
            k += 1
            open_t, size, pos = t, 0, 0
            cur = t if cur is None else max(t, cur + 1)
            is_open = True
            opened[i] = True
            reason[i] = why
        if accepted[i]:
            size += int(line[i])
            pos += 1
            ordv[i] = pos
            run[i] = size
        cnt[i], bts[i] = k, cur
        st_open[i], st_size[i], st_pos[i] = open_t, size, pos
        if spec is not None and opened[i] and spec["opened"][i] and spec["bts"][i] == cur:
            meet = i
            break
    end = (meet + 1) if meet is not None else n
    out = dict(opened=opened[:end], reason=reason[:end], cnt=cnt[:end], bts=bts[:end], ord=ordv[:end],
               run=run[:end], open_t=st_open[:end], size=st_size[:end], pos=st_pos[:end])
    final = (is_open, open_t, size, pos, cur)
    return out, meet, final


def _whole_partition(batches):
    """All batches of one partition: a partition holds whole chunks, each
    bounded by the chunk size."""
    parts = [b for b in batches if not b.empty]
    return [pd.concat(parts, ignore_index=True)] if parts else []


def _spec_fn(use_size: bool, use_age: bool):
    def run(batches):
        for pdf in _whole_partition(batches):
            pdf = pdf.sort_values(CHUNK + ["ts_us", "path"], kind="mergesort")
            outs = []
            for _, g in pdf.groupby(CHUNK, sort=False, dropna=False):
                g = g.reset_index(drop=True)
                res, _, _ = _fold_rows(
                    g["ts_us"].to_numpy(), g["length"].to_numpy(), g["line_size"].fillna(0).to_numpy(),
                    g["accepted"].to_numpy(bool), int(g["size_max"].iloc[0]), int(g["age_us"].iloc[0]),
                    use_size, use_age, (False, 0, 0, 0, None),
                )
                o = g[CHUNK + ["path", "ts_us", "length", "line_size", "accepted"]].copy()
                o["i"] = np.arange(len(g), dtype=np.int64)
                for c in ("opened", "reason", "cnt", "bts", "ord", "run", "open_t", "size", "pos"):
                    o[c] = res[c]
                outs.append(o)
            yield pd.concat(outs, ignore_index=True)

    return run


_FIX_OUT = (
    "node string, experiment string, datatype string, date date, pid int, i long, kind string, "
    "opened boolean, reason string, cnt long, bts long, ord long, run long, "
    "open_t long, size long, pos long, meet long, f_open boolean, f_open_t long, f_size long, f_pos long, f_bts long"
)


def _fix_fn(use_size: bool, use_age: bool, size_max_col="size_max"):
    def run(batches):
        for pdf in _whole_partition(batches):
            pdf = pdf.sort_values(CHUNK + ["i"], kind="mergesort")
            outs = []
            for key, g in pdf.groupby(CHUNK, sort=False, dropna=False):
                g = g.reset_index(drop=True)
                prev = g["in_bts"].iloc[0]
                state = (
                    bool(g["in_open"].iloc[0]) if not pd.isna(g["in_open"].iloc[0]) else False,
                    int(g["in_open_t"].iloc[0]) if not pd.isna(g["in_open_t"].iloc[0]) else 0,
                    int(g["in_size"].iloc[0]) if not pd.isna(g["in_size"].iloc[0]) else 0,
                    int(g["in_pos"].iloc[0]) if not pd.isna(g["in_pos"].iloc[0]) else 0,
                    None if pd.isna(prev) else int(prev),
                )
                spec = {"opened": g["opened"].to_numpy(bool), "bts": g["bts"].to_numpy(np.int64)}
                res, meet, final = _fold_rows(
                    g["ts_us"].to_numpy(), g["length"].to_numpy(), g["line_size"].fillna(0).to_numpy(),
                    g["accepted"].to_numpy(bool), int(g[size_max_col].iloc[0]), int(g["age_us"].iloc[0]),
                    use_size, use_age, state, spec,
                )
                m = len(res["cnt"])
                rows = pd.DataFrame({c: list(key)[j] for j, c in enumerate(CHUNK)}, index=range(m))
                rows["i"] = np.arange(m, dtype=np.int64)
                rows["kind"] = "row"
                for c in ("opened", "reason", "cnt", "bts", "ord", "run", "open_t", "size", "pos"):
                    rows[c] = res[c]
                summary = {c: list(key)[j] for j, c in enumerate(CHUNK)}
                summary.update(
                    kind="chunk", meet=-1 if meet is None else meet, f_open=final[0], f_open_t=final[1],
                    f_size=final[2], f_pos=final[3], f_bts=final[4],
                )
                outs.append(rows)
                outs.append(pd.DataFrame([summary]))
            out = pd.concat(outs, ignore_index=True)
            for c in _FIX_OUT.split(", "):
                name = c.split()[0]
                if name not in out.columns:
                    out[name] = None
            yield out[[c.split()[0] for c in _FIX_OUT.split(", ")]]

    return run


def pack_hot(rows: DataFrame, chunk_rows: int, use_size: bool = True, use_age: bool = True) -> DataFrame:
    """Fold rows of hot keys in chunks; same output columns as the per-key fold
    (KEY, path, ts_us, length, line_size, accepted, bundle_seq, bundle_ts_us,
    seal_reason, ordinal, running_size).

    ``rows`` holds the fold input (see packing.FOLD_INPUT)."""
    spark = rows.sparkSession
    n = rows.count()
    parts = max(1, -(-n // chunk_rows))
    ranged = rows.repartitionByRange(parts, *KEY, "ts_us", "path").withColumn("pid", F.spark_partition_id())
    limits = ranged.select(*KEY, "size_max", "age_us", "floor_us").dropDuplicates(KEY)
    spec = materialize(
        ranged.select(*CHUNK, "path", "ts_us", "length", "line_size", "accepted", "size_max", "age_us")
        .mapInPandas(_spec_fn(use_size, use_age), _ROW_OUT)
    )
    # Per-chunk speculative end state and order of chunks within a KEY.
    last = spec.groupBy(*CHUNK).agg(
        F.max_by(F.struct("open_t", "size", "pos", "bts", "cnt"), "i").alias("s_end"),
        F.count("*").alias("n_rows"),
    )
    w = Window.partitionBy(*KEY).orderBy("pid")
    chunks = materialize(last.withColumn("c", F.row_number().over(w)).join(limits, KEY))
    # Incoming state guesses: fresh (with the KEY's floor) for the first chunk,
    # the previous chunk's speculative end state otherwise.
    prev = chunks.select(
        *KEY, (F.col("c") + 1).alias("c"),
        F.lit(True).alias("in_open"), F.col("s_end.open_t").alias("in_open_t"),
        F.col("s_end.size").alias("in_size"), F.col("s_end.pos").alias("in_pos"), F.col("s_end.bts").alias("in_bts"),
    )
    incoming = chunks.select(*CHUNK, "c", "floor_us").join(prev, KEY + ["c"], "left").select(
        *CHUNK,
        "c",
        F.coalesce("in_open", F.lit(False)).alias("in_open"),
        "in_open_t",
        "in_size",
        "in_pos",
        F.when(F.col("c") == 1, F.col("floor_us")).otherwise(F.col("in_bts")).alias("in_bts"),
    )
    def run_fix(todo: DataFrame, kind: str):
        n_todo = todo.count()
        inp = (
            spec.join(bounded_broadcast(todo), CHUNK)
            .join(F.broadcast(limits.select(*KEY, F.col("size_max").alias("smax2"), "age_us")), KEY)
            .repartition(max(n_todo, 1), *CHUNK)
        )
        res = materialize(inp.mapInPandas(_fix_fn(use_size, use_age, "smax2"), _FIX_OUT))
        rws = res.filter(F.col("kind") == "row").select(*CHUNK, "i", "opened", "reason", "cnt", "bts", "ord", "run")
        chs = (
            res.filter(F.col("kind") == "chunk")
            .select(*CHUNK, "meet", "f_open", "f_open_t", "f_size", "f_pos", "f_bts")
            .join(todo.select(*CHUNK, "c"), CHUNK)
            .withColumn("kind", F.lit(kind))
        )
        return rws, chs

    # Round one: every chunk from its guessed incoming state. The first chunk
    # of a KEY starts from the true (fresh) state.
    fixed_rows, fixed_chunks = run_fix(incoming, "guess")
    fixed_chunks = fixed_chunks.withColumn("kind", F.when(F.col("c") == 1, F.lit("true")).otherwise(F.col("kind")))
    fixed_rows, fixed_chunks = materialize(fixed_rows), materialize(fixed_chunks)
    order = Window.partitionBy(*KEY).orderBy("c")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    for _ in range(parts + 1):
        # A result is final when its incoming state was: a guess is right when
        # the previous chunk converged; a re-run always starts from a final state.
        ok = (F.col("kind") == "true") | (F.lag("meet").over(order) >= 0)
        marked = fixed_chunks.withColumn("_ok", ok.cast("int")).withColumn("_final", F.min("_ok").over(upto))
        marked = marked.withColumn("_prev_final", F.lag("_final", 1, 1).over(order))
        for c_ in ("f_open", "f_open_t", "f_size", "f_pos", "f_bts"):
            marked = marked.withColumn("_p_" + c_, F.lag(c_).over(order))
        first_bad = marked.filter((F.col("_final") == 0) & (F.col("_prev_final") == 1)).select(
            *CHUNK, "c", F.col("_p_f_open").alias("in_open"), F.col("_p_f_open_t").alias("in_open_t"),
            F.col("_p_f_size").alias("in_size"), F.col("_p_f_pos").alias("in_pos"), F.col("_p_f_bts").alias("in_bts"),
        )
        first_bad = materialize(first_bad)
        if first_bad.isEmpty():
            break
        rws, chs = run_fix(first_bad, "true")
        fixed_rows = materialize(fixed_rows.join(chs.select(*CHUNK), CHUNK, "left_anti").unionByName(rws))
        fixed_chunks = materialize(
            fixed_chunks.join(chs.select(*CHUNK), CHUNK, "left_anti").unionByName(chs.select(*fixed_chunks.columns))
        )
    # Assemble: corrected rows up to the meeting row, speculative rows after it.
    meet = fixed_chunks.select(*CHUNK, "meet")
    spec_at_meet = spec.join(meet, CHUNK).filter(F.col("i") == F.col("meet")).select(*CHUNK, F.col("cnt").alias("s_meet_cnt"))
    fix_at_meet = fixed_rows.join(meet, CHUNK).filter(F.col("i") == F.col("meet")).select(*CHUNK, F.col("cnt").alias("f_meet_cnt"))
    j = (
        spec.join(meet, CHUNK)
        .join(spec_at_meet, CHUNK, "left")
        .join(fix_at_meet, CHUNK, "left")
        .join(
            fixed_rows.select(
                *CHUNK, "i", *[F.col(c).alias("f_" + c) for c in ("opened", "reason", "cnt", "bts", "ord", "run")]
            ),
            CHUNK + ["i"],
            "left",
        )
    )
    use_fix = F.col("f_cnt").isNotNull()
    local = F.when(use_fix, F.col("f_cnt")).otherwise(F.col("f_meet_cnt") + F.col("cnt") - F.col("s_meet_cnt"))
    rowv = j.select(
        *CHUNK,
        "i",
        "path", "ts_us", "length", "line_size", "accepted",
        local.alias("local_cnt"),
        F.when(use_fix, F.col("f_opened")).otherwise(F.col("opened")).alias("opened"),
        F.when(use_fix, F.col("f_reason")).otherwise(F.col("reason")).alias("reason"),
        F.when(use_fix, F.col("f_bts")).otherwise(F.col("bts")).alias("bundle_ts_us"),
        F.when(use_fix, F.col("f_ord")).otherwise(F.col("ord")).alias("ord"),
        F.when(use_fix, F.col("f_run")).otherwise(F.col("run")).alias("run"),
    )
    rowv = materialize(rowv)
    totals = rowv.groupBy(*CHUNK).agg(F.max("local_cnt").alias("opens"))
    wc = Window.partitionBy(*KEY).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("before", F.coalesce(F.sum("opens").over(wc), F.lit(0)))
    rowv = rowv.join(offsets.select(*CHUNK, "before"), CHUNK).withColumn(
        "bundle_seq", (F.col("before") + F.col("local_cnt")).cast("int")
    )
    seals = rowv.filter("opened").select(*KEY, (F.col("bundle_seq") - 1).alias("bundle_seq"), F.col("reason").alias("seal_reason"))
    out = rowv.join(seals, KEY + ["bundle_seq"], "left").withColumn(
        "seal_reason", F.coalesce(F.col("seal_reason"), F.lit("end"))
    )
    acc = F.col("accepted")
    return out.select(
        *KEY, "path", "ts_us", "length", F.col("line_size").cast("long"), "accepted", "bundle_seq", "bundle_ts_us",
        "seal_reason", F.when(acc, F.col("ord")).cast("int").alias("ordinal"),
        F.when(acc, F.col("run")).cast("long").alias("running_size"),
    )
