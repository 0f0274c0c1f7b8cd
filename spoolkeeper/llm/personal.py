"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers have a form of their own
and are found by patterns. Removing them is not enough where the words around
them tell as much. So the corpus itself is asked: how often does a term stand
close to a protected value, out of all its occurrences? That gives the share of
the value's information which the term discloses (pointwise mutual information
over information content). Terms above a threshold are protected too: a more
general form takes their place if it discloses little, else nothing does.

All of this is built from SQL functions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolkeeper.llm.textkit import prepare, scratch_table, text_of

# Each pattern matches what a plain left-to-right search for the form finds, but
# never starts inside a run of characters that was already tried, so that long
# runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
IP_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))(?:\.|$)){4}$"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

TERM_GAP = r"[^\p{L}\p{N}]+"
SHORTEST_TERM = 3
BLOCK = 256


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column) -> Column:
    """Sums of each number and all before it. Works in blocks, as appending copies an array."""

    def append(sums: Column, n: Column) -> Column:
        return F.array_append(sums, F.element_at(sums, -1) + n)

    zero = F.array(F.lit(0).cast("long"))
    starts = F.when(F.size(numbers) > 0, F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda at: F.aggregate(F.slice(numbers, at, BLOCK), zero, append))

    def shift(blocks: Column) -> Column:
        totals = F.aggregate(blocks, zero, lambda sums, b: append(sums, F.element_at(b, -1)))
        return bind(totals, lambda t: F.flatten(F.transform(blocks, lambda b, i: F.transform(F.slice(b, 2, BLOCK), lambda n: n + t[i]))))

    return bind(blocks, shift)


def luhn_valid(digits: Column) -> Column:
    """Whether the last digit is the check digit of those before."""
    doubled = F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    values = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("."), F.lit(0)), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(doubled[d.cast("int")]))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


# Kinds in the order in which spans with the same start are listed: pattern, a
# character that every match has, and what makes a match valid.
KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (EMAIL, "@", lambda m: F.lit(True)),
    "ip": (IP, ".", lambda m: m.rlike(IP_PARTS)),
    "card": (CARD, "", lambda m: luhn_valid(F.translate(m, " -", ""))),
    "phone": (PHONE, "+", lambda m: F.length(F.translate(m, "+ ().-", "")).between(10, 15)),
}


def matches(text: Column, pattern: Column, valid: Callable[[Column], Column]) -> Column:
    """Valid matches of a pattern: value, start and end in code points, and the text between it and the next match on either side."""

    def place(gaps: Column) -> Column:
        def put(found: Column) -> Column:
            lengths = F.transform(found, lambda m, i: (F.length(m) + F.length(gaps[i])).cast("long"))
            entries = bind(lengths, lambda n: bind(running_sums(n), lambda ends: F.transform(found, lambda m, i: F.struct(
                (ends[i] - F.length(m)).alias("start"), ends[i].alias("end"), m.alias("value"), gaps[i].alias("before"), gaps[i + 1].alias("after")))))
            return F.filter(entries, lambda e: valid(e["value"]))

        return bind(F.regexp_extract_all(text, pattern, F.lit(0)), put)

    return bind(F.split(text, pattern, -1), place)


def _none() -> Column:
    return F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>")


def _found(text: Column, kind: str) -> Column:
    pattern, sign, valid = KINDS[kind]
    return F.when(F.contains(text, F.lit(sign)) & F.rlike(text, F.lit(pattern)), matches(text, F.lit(pattern), valid)).otherwise(_none())


def _spans(found: Column, order: int, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def form_spans(text: str = "text") -> Column:
    """Spans (start, order, kind, end) of all values found by their form, by start, then kind; null texts have none."""
    body = text_of(text)
    return F.array_sort(F.concat(*[_spans(_found(body, kind), k, kind) for k, kind in enumerate(KINDS)]))


def terms_of(text: Column) -> Column:
    """Runs of letters and digits that are long enough to tell something."""
    return F.filter(F.split(text, TERM_GAP), lambda t: F.length(t) >= SHORTEST_TERM)


def general_form(term: Column) -> Column:
    """A number without its digits, or a word's first letter."""
    masked = F.translate(term, "0123456789", "0000000000")
    return F.when(masked != term, masked).otherwise(F.substring(term, 1, 1))


def disclosing_terms(docs: DataFrame, text: str = "text", reach: int = 8, threshold: float = 0.9, least_contexts: int = 3) -> DataFrame:
    """Terms that disclose at least ``threshold`` of a protected value's information: term, disclosure, replacement.

    A term counts as close to a value if it is among the ``reach`` words before
    or after it. It has to be so in ``least_contexts`` different surroundings;
    copies of a passage are one. ``replacement`` is the general form where that
    discloses less than the threshold, else empty.
    """
    prepare(docs.sparkSession)
    body = text_of(text)
    near = F.concat(*[F.transform(_found(body, kind), lambda m: F.struct(
        F.lower(m["value"]).alias("value"),
        F.concat_ws(" ", F.substring_index(F.translate(m["before"], "\t\n\r", "   "), " ", -reach - 1), F.substring_index(F.translate(m["after"], "\t\n\r", "   "), " ", reach + 1)).alias("context"),
    )) for kind in KINDS])
    contexts = docs.select(F.explode(near).alias("m")).groupBy("m.value", "m.context").agg(F.count(F.lit(1)).alias("n"))
    contexts = scratch_table(contexts.select("value", "n", terms_of(F.col("context")).alias("terms")), "contexts")
    values = contexts.groupBy("value").agg(F.sum(F.size("terms") * F.col("n")).alias("covered"))
    close = contexts.select("value", "n", F.explode(F.array_distinct("terms")).alias("term"))
    joint = close.groupBy("value", "term").agg(F.sum("n").alias("joint"), F.count(F.lit(1)).alias("contexts")).filter(F.col("contexts") >= least_contexts)
    joint = scratch_table(joint.join(values, "value"), "near-terms")

    # One pass over all words counts the terms in question, all words of each general form, and all words.
    asked = joint.select("term").distinct().withColumn("asked", F.lit(True))
    words = docs.select(F.explode(terms_of(body)).alias("term"))
    counts = words.join(scratch_table(asked, "asked-terms"), "term", "left").groupBy(general_form(F.col("term")).alias("form"), F.when(F.col("asked"), F.col("term")).alias("term"))
    counts = scratch_table(counts.agg(F.count(F.lit(1)).alias("count")), "term-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0

    def disclosed(joint: Column, count: Column) -> Column:
        return 1 + F.log2(F.least(joint / count, F.lit(1.0))) / F.log2(F.greatest(F.lit(float(total)) / F.col("covered"), F.lit(2.0)))

    single = joint.join(counts.filter("term is not null").select("term", "count"), "term").withColumn("form", general_form(F.col("term")))
    single = single.withColumn("disclosure", disclosed(F.col("joint"), F.col("count"))).filter(F.col("disclosure") >= threshold)
    by_form = close.groupBy("value", general_form(F.col("term")).alias("form")).agg(F.sum("n").alias("form_joint"))
    by_form = by_form.join(counts.groupBy("form").agg(F.sum("count").alias("form_count")), "form")
    both = single.join(by_form, ["value", "form"]).withColumn("form_disclosure", disclosed(F.col("form_joint"), F.col("form_count")))
    found = both.groupBy("term", "form").agg(F.max("disclosure").alias("disclosure"), F.max("form_disclosure").alias("_general"))
    return scratch_table(found.select("term", "disclosure", F.when(F.col("_general") < threshold, F.col("form")).otherwise("").alias("replacement")), "disclosing-terms")


def _replace(text: Column, pattern: Column, by: Callable[[Column], Column]) -> Column:
    """The text with each match replaced by a function of it."""
    def put(found: Column) -> Column:
        parts = F.transform(F.split(text, pattern, -1), lambda gap, i: F.concat(gap, F.coalesce(by(F.get(found, i)), F.lit(""))))
        return F.array_join(parts, "")

    return F.when(F.rlike(text, pattern), bind(F.regexp_extract_all(text, pattern, F.lit(0)), put)).otherwise(text)


def protect(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` and ``clean_text`` to every row.

    ``spans`` lists start, order, kind and end, in code points, of everything to
    protect: values found by their form (email, ip, card, phone), then the
    ``terms`` given (kind term), by start and kind. In ``clean_text`` a value is
    replaced by its kind in brackets, a term by its replacement. Null texts
    count as empty, rows with equal text get equal results, and columns with the
    two names are replaced. An empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    docs = docs.drop("spans", "clean_text")
    # Texts that contain terms are known by their digest; each has at most as many terms as words.
    words = docs.select(F.md5(text_of(text).cast("binary")).alias("_text_md5"), F.explode(terms_of(text_of(text))).alias("term"))
    hits = words.join(terms.select("term", "replacement"), "term").groupBy("_text_md5").agg(F.collect_set(F.struct("term", "replacement")).alias("_terms"))
    docs = docs.withColumn("_text_md5", F.md5(text_of(text).cast("binary"))).join(scratch_table(hits, "texts-with-terms"), "_text_md5", "left")

    # Terms consist of letters and digits, so they need no quoting.
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(F.col("_terms.term"), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    extra = F.when(F.col("_terms").isNotNull(), matches(text_of(text), pattern, lambda m: F.lit(True))).otherwise(_none())
    clean = text_of(text)
    for kind, (form, _, valid) in KINDS.items():
        clean = bind(clean, lambda t: _replace(t, F.lit(form), lambda m: F.when(valid(m), F.lit(f"[{kind}]")).otherwise(m)))
    general = F.map_from_entries("_terms")
    clean = F.when(F.col("_terms").isNull(), clean).otherwise(bind(clean, lambda t: _replace(t, pattern, lambda m: general[m])))
    spans = F.array_sort(F.concat(form_spans(text), _spans(extra, len(KINDS), "term")))
    return docs.withColumns({"spans": spans, "clean_text": clean}).drop("_text_md5", "_terms")


def span_counts(protected: DataFrame) -> DataFrame:
    """Replace ``spans`` by one count per form, a digest of the spans found by form, and the list of all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_form = F.filter("spans", lambda s: s["kind"] != "term")
    counts = {f"n_{kind}": F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long") for kind in KINDS}
    return protected.withColumns(counts | {"base_sha256": F.sha2(listed(by_form).cast("binary"), 256), "_listed": listed(F.col("spans"))}).drop("spans").withColumnRenamed("_listed", "spans")
