"""Chat formatting: conversations as one marked-up training text each, with a loss mask.

Template: a run of turns by one role becomes
``<turn ROLE>first text<next/>second text</turn>`` and a line feed. ROLE is
percent-encoded. In texts a backslash is doubled, and a backslash follows the
``<`` of anything that reads like a marker, so every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOSE, NEXT = "</turn>\n", "<next/>"


def escape(text: Column) -> Column:
    """Make markers inside a text harmless, reversibly."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"<(?=turn |next/>|/turn>)", r"<\\")


def unescape(text: Column) -> Column:
    """The exact text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and its ``segments``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``segments`` is an array of (text, loss) that joins to ``formatted``; loss
    marks the texts of ``trained_role``, without any marker. Turns go by
    ``turn``, nulls first; ties by role, then text. Null texts and roles count
    as empty, rows that repeat stay, and rows without a conv_id form one
    conversation. No rows give no rows. A conversation becomes one value, so
    its text has to fit into a row; markers are made per turn and joined once,
    which keeps the work in proportion to the text.
    """
    packed = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        ).alias("t"),
    )
    convs = packed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    size = F.size("turns")
    at = F.sequence(F.lit(0), size - 1)
    starts = F.filter(at, lambda i: (i == 0) | (F.col("turns")[i]["role"] != F.col("turns")[F.greatest(i - 1, F.lit(0))]["role"]))
    convs = convs.withColumn("starts", starts)

    def merged(start: Column, k: Column) -> Column:
        stop = F.coalesce(F.get("starts", k + 1), size)
        return F.struct(
            F.col("turns")[start]["role"].alias("role"),
            F.transform(F.slice("turns", start + 1, stop - start), lambda t: escape(t["text"])).alias("texts"),
        )

    convs = convs.select("conv_id", F.transform("starts", merged).alias("runs"))

    def pieces(run: Column) -> Column:
        def piece(text: Column, k: Column) -> Column:
            mark = F.when(k == 0, F.concat(F.lit("<turn "), F.url_encode(run["role"]), F.lit(">"))).otherwise(F.lit(NEXT))
            return F.array(
                F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                F.struct(text.alias("text"), (run["role"] == trained_role).alias("loss")),
            )

        end = F.array(F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")))
        return F.concat(F.flatten(F.transform(run["texts"], piece)), end)

    segments = F.flatten(F.transform("runs", pieces))
    out = convs.select("conv_id", segments.alias("segments"))
    return out.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text) in order."""
    runs = F.filter(F.split(formatted, CLOSE), lambda r: r != "")

    def turns(run: Column) -> Column:
        role = F.url_decode(F.regexp_extract(run, r"^<turn ([^>]*)>", 1))
        body = F.regexp_replace(run, r"^<turn [^>]*>", "")
        return F.transform(F.split(body, NEXT), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(runs, turns))


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests read back from formatted conversations, to compare them with their source."""
    turns = formatted.select("conv_id", "formatted", "segments", read_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.array_join(masked, "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id", "n_turns", "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
