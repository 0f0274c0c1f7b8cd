"""Bundle assignment: the sequential packing fold of each KEY.

A KEY is (node, experiment, datatype, date). Within a KEY files go in
(modification_ts, path) order, and each bundle boundary depends on the one
before it, so the fold cannot be written as a window expression. It runs as
a grouped Pandas function over narrow columns only (path, times, sizes and
status, about 100 bytes per file); payloads never enter Python here.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolkeeper.functions import names

KEY = ["node", "experiment", "datatype", "date"]

FOLD_INPUT = KEY + ["path", "ts_us", "length", "line_size", "accepted", "size_max", "age_us", "floor_us"]
FOLD_SCHEMA = (
    "node string, experiment string, datatype string, date date, path string, "
    "ts_us long, length long, line_size long, accepted boolean, "
    "bundle_seq int, bundle_ts_us long, seal_reason string, ordinal int, running_size long"
)


def _fold(use_size: bool, use_age: bool):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts_us", "path"], kind="mergesort").reset_index(drop=True)
        n = len(pdf)
        ts = pdf["ts_us"].to_numpy(np.int64)
        length = pdf["length"].to_numpy(np.int64)
        line = pdf["line_size"].fillna(0).to_numpy(np.int64)
        accepted = pdf["accepted"].to_numpy(bool)
        size_max = int(pdf["size_max"].iloc[0])
        age = int(pdf["age_us"].iloc[0])
        floor = pdf["floor_us"].iloc[0]
        prev_bts = None if pd.isna(floor) else int(floor)

        seq = np.zeros(n, np.int32)
        bts = np.zeros(n, np.int64)
        ordinal = np.zeros(n, np.int64)
        running = np.zeros(n, np.int64)
        pos = 0
        reasons: list[str] = []
        is_open = False
        open_t = size = cur_bts = 0
        k = 0
        for i in range(n):
            t = ts[i]
            if is_open and use_age and t >= open_t + age:
                reasons.append("age")
                is_open = False
            if is_open and use_size and size + length[i] > size_max:
                reasons.append("size")
                is_open = False
            if not is_open:
                k += 1
                open_t = t
                size = 0
                cur_bts = t if prev_bts is None else max(t, prev_bts + 1)
                prev_bts = cur_bts
                is_open = True
                pos = 0
            if accepted[i]:
                size += line[i]
                pos += 1
                ordinal[i] = pos
                running[i] = size
            seq[i] = k
            bts[i] = cur_bts
        if n:
            reasons.append("end")
        seal = np.array(reasons, dtype=object)[seq - 1] if n else np.array([], dtype=object)
        out = pdf[KEY + ["path", "ts_us", "length", "line_size", "accepted"]].copy()
        out["bundle_seq"] = seq
        out["bundle_ts_us"] = bts
        out["seal_reason"] = seal
        out["ordinal"] = pd.array(np.where(accepted, ordinal, 0), dtype="Int32")
        out.loc[~accepted, "ordinal"] = pd.NA
        out["running_size"] = pd.array(running, dtype="Int64")
        out.loc[~accepted, "running_size"] = pd.NA
        out["line_size"] = pd.array(pdf["line_size"], dtype="Int64")
        return out

    return fold


def fold_input(assignable: DataFrame) -> DataFrame:
    """Narrow fold rows, without the open times to stay after."""
    return assignable.select(
        *KEY,
        "path",
        F.unix_micros("modification_ts").alias("ts_us"),
        "length",
        "line_size",
        (F.col("status") == "accepted").alias("accepted"),
        "size_max",
        (F.col("age_max_s") * 1_000_000).alias("age_us"),
    )


def with_floors(df: DataFrame, floors: DataFrame | None) -> DataFrame:
    """Fold rows with the open time that their KEY has to stay after, if ``floors`` has one."""
    if floors is None:
        return df.withColumn("floor_us", F.lit(None).cast("long"))
    return df.join(floors.select(*KEY, F.unix_micros("floor_ts").alias("floor_us")), KEY, "left")


# A KEY with more files than this is folded in parallel chunks (see
# chunked_fold); smaller KEYs are folded whole, one KEY per call.
HOT_KEY_ROWS = 1_000_000


def pack(
    assignable: DataFrame,
    use_size: bool = True,
    use_age: bool = True,
    floors: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run the fold; returns one row per file with bundle_seq, bundle_ts and seal_reason."""
    from spoolkeeper.operators.chunked_fold import pack_hot
    from spoolkeeper.operators.common import bounded_broadcast, spread

    rows = fold_input(assignable)

    def folded(files: DataFrame) -> DataFrame:
        # Spread before the join: after it, Spark would take the join's own partitions, sized by their few bytes.
        spread_rows = with_floors(spread(files, *KEY), floors).select(*FOLD_INPUT)
        return spread_rows.groupBy(*KEY).applyInPandas(_fold(use_size, use_age), FOLD_SCHEMA)

    sizes = rows.groupBy(*KEY).agg(F.count("*").alias("_n"))
    hot = sizes.filter(F.col("_n") > hot_key_rows).select(*KEY)
    if hot.isEmpty():
        out = folded(rows)
    else:
        hot = bounded_broadcast(hot)
        cold = folded(rows.join(hot, KEY, "left_anti"))
        warm_rows = with_floors(rows.join(hot, KEY, "left_semi"), floors).select(*FOLD_INPUT)
        warm = pack_hot(warm_rows, hot_key_rows, use_size, use_age)
        out = cold.unionByName(warm.select(*cold.columns))
    bundle_ts = F.timestamp_micros("bundle_ts_us")
    return (
        out.withColumn("bundle_ts", bundle_ts)
        .withColumn("modification_ts", F.timestamp_micros("ts_us"))
        .withColumn("status", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("bad")))
        .withColumn(
            "bundle_id",
            F.concat(names.date_dirs(F.col("date")), F.lit("/"), names.bundle_ts_text(F.col("bundle_ts"))),
        )
        .drop("bundle_ts_us", "ts_us", "accepted")
    )
