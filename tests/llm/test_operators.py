"""Training-data operators on small rows, with nulls, empty texts, ties, repeated rows and empty tables."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from spoolkeeper.llm import bpe, chat, exactdedup, fertility, langid, lm, mixing, neardup, quality, toxicity
from spoolkeeper.llm.textkit import tokenizer_path

DOCS = "doc_id long, text string, source string, kept string"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose: thirty texts, one near copy, exact copies, and odd rows."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeéßñ", k=draw.randint(2, 7))) for _ in range(400)]
    out = [" ".join(draw.choices(vocabulary, k=draw.randint(40, 90))) + ".\n" for _ in range(30)]
    near = out[0].split(" ")
    near[5] = "changed"
    return out + [" ".join(near), out[1], out[1], None, "", " \n\t", "one", "!!! <|endoftext|> ☃ x" + "y" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, [None, "a", "b"][i % 3], "old") for i, t in enumerate(texts)], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_chat_reads_back(spark):
    # Made up for the test: texts full of markers and escapes.
    hard = "\\<turn user></turn>\n<next/>\\\\ $1"
    rows = [(1, 0, "user", "a"), (1, 1, "user", hard), (1, 2, "assistant", hard), (1, 2, "assistant", None), (2, None, None, "x"), (None, 1, "a>b", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(turns)
    got = {r[0]: [tuple(t) for t in r[1]] for r in out.select("conv_id", chat.read_turns(F.col("formatted"))).collect()}
    assert got == {1: [("user", "a"), ("user", hard), ("assistant", ""), ("assistant", hard)], 2: [("", "x")], None: [("a>b", "y")]}
    assert out.filter("conv_id = 1").first()["formatted"].count("<turn ") == 2
    digest = chat.turn_digests(out).filter("conv_id = 1").first()
    assert digest["loss_sha256"] == hashlib.sha256(hard.encode()).hexdigest() and digest["n_turns"] == 4
    assert chat.turn_digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_exact_copies(docs, texts, none):
    got = {r["doc_id"]: r for r in exactdedup.mark_copies(docs).collect()}
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
    assert exactdedup.drop_copies(docs).columns == docs.columns
    assert exactdedup.mark_copies(none).count() == 0


def test_near_copies_match_brute_force(docs, texts, none):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = neardup.near_duplicates(docs, width=2).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in got} == {i: (g, len(sets[i])) for i, g in enumerate(group)}
    assert group[30] == 0
    assert neardup.near_duplicates(none).count() == 0


def test_near_copies_are_found_behind_a_common_passage(spark):
    # Made-up words: each of four passages is shared by 12,000 texts, and only two of these have so little else that they are near copies.
    own = F.expr("transform(sequence(1, if(id < 8, 10, 30)), k -> hex(xxhash64(k, id)))")
    passage = F.expr("transform(sequence(1, 100), k -> concat('w', k, '-', id % 4))")
    docs = spark.range(48_000).repartition(8).select(F.col("id").alias("doc_id"), F.concat_ws(" ", passage, own).alias("text"))
    got = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(docs, width=2).filter("not kept").collect()}
    assert got == {4: 0, 5: 1, 6: 2, 7: 3}


def test_only_sets_that_may_have_near_copies_are_stored(spark):
    # Made-up words that no other text has, except that the last text is a near copy of the first.
    text = F.expr("array_join(transform(sequence(1, 2000), k -> hex(xxhash64(k, id % 200))), ' ')")
    docs = spark.range(201).select(F.col("id").alias("doc_id"), F.concat_ws(" ", text, F.hex("id")).alias("text"))
    root = Path(spark.conf.get("spoolkeeper.work.root"))
    before = set(root.rglob("*.parquet"))
    got = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(docs).filter("not kept").collect()}
    assert got == {200: 0}
    # A full set takes 8,000 bytes.
    assert sum(f.stat().st_size for f in set(root.rglob("*.parquet")) - before) < 200 * 4_000


@pytest.mark.parametrize("memory", [{}, {"word_bytes": 0, "chunk_bytes": 4_000}])
def test_encoding_agrees_with_the_library(docs, texts, none, memory):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path(None, "word_bpe_49k.json"))
    for r in bpe.encode_decode(docs, **memory).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_decode(none).count() == 0


def test_mix_reaches_targets(docs, none):
    rows = mixing.mix_sources(docs).collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.take_mix(none).count() == 0


def test_scores_and_rules_on_odd_rows(docs, texts, none):
    scored = {r["doc_id"]: r for r in lm.score_texts(docs, docs).collect()}
    tokens = [t for x in texts for t in [*(x or "").translate({c: c + 32 for c in range(65, 91)}).split(), None]]
    unit = np.log10(len(tokens) + 0.5 * (len(set(tokens)) + 1))
    for i, t in enumerate(texts[:5] + texts[-5:-3]):
        i = i if i < 5 else len(texts) - 10 + i
        words = [*(texts[i] or "").split(), None]
        assert scored[i]["base_score"] == pytest.approx(sum(np.log10(tokens.count(w) + 0.5) - unit for w in words), abs=1e-6)
    assert lm.score_texts(docs, none).filter("n_known = 0").count() == len(texts)
    ruled = {r["doc_id"]: r for r in fertility.apply_rules(docs.withColumn("lang", F.lit(None).cast("string"))).collect()}
    assert ruled[0]["kept"] and not ruled[33]["kept"] and ruled[33]["n_words"] == 0 and len(ruled) == len(texts)


def test_bands_reject_symbols_between_words(spark):
    # Made up for the test: random prose, with a symbol after every fifth word of the first five texts.
    draw = random.Random(4)
    vocabulary = "the river runs past old houses and a small garden where children read long books about winter storms while their mother writes letters to friends in another country".split()
    texts = [[w + " |" * (i < 5 and k % 5 == 0) for k, w in enumerate(draw.choices(vocabulary, k=400))] for i in range(30)]
    docs = spark.createDataFrame([(i, " ".join(t), "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    ruled = fertility.apply_rules(docs).filter("not base_failed").collect()
    assert len(ruled) == 30 and {r["doc_id"] for r in ruled if not r["kept"]} == set(range(5))


def test_classifiers(spark, docs, none):
    # Made up for the test: one invented insult marks the toxic texts, symbols the poor ones.
    plain = docs.filter("doc_id < 30").select("doc_id", "text")
    rows = plain.crossJoin(spark.range(6).withColumnRenamed("id", "k")).select((F.col("doc_id") * 6 + F.col("k")).alias("doc_id"), "k", "text")
    bad = (F.col("k") % 2 == 0).cast("long")
    rows = rows.withColumn("text", F.when(bad == 1, F.concat(F.lit("zorgle $$$$$$$$$$ "), "text")).otherwise(F.col("text"))).withColumns({"toxic": bad, "quality": 1 - bad, "lang": bad.cast("string")}).cache()
    labels, asked = rows.select("doc_id", "toxic", "quality"), rows.select("doc_id", "text", "toxic")
    out = toxicity.score_toxicity(asked, toxicity.learn(rows, labels))
    assert out.filter((F.col("toxicity") >= 0.5).cast("long") != F.col("toxic")).count() == 0
    out = quality.score_quality(asked, quality.learn(rows, labels))
    assert out.filter((F.col("quality_score") < 0.5).cast("long") != F.col("toxic")).count() == 0
    got = langid.predict_language(docs, langid.learn(rows)).filter("doc_id in (33, 34, 35)")
    assert {r["lang_pred"] for r in got.collect()} == {"und"}
    assert langid.predict_language(docs, None).filter("lang_pred <> 'und'").count() == 0
    assert toxicity.score_toxicity(none, toxicity.learn(none, labels.limit(0))).count() == 0
    assert quality.score_quality(docs, quality.learn(none, labels.limit(0))).filter("quality_score <> 0.5").count() == 0


def test_copies_with_null_and_repeated_ids(spark, texts):
    # Two texts share an id; one is a near copy of another text, which itself comes twice without an id.
    rows = [(1, texts[30]), (1, texts[2]), (None, texts[0]), (None, texts[0]), (5, texts[3]), (5, texts[3]), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = exactdedup.drop_copies(docs)
    assert sorted(once.collect(), key=str) == sorted({r: None for r in docs.collect()}, key=str)
    left = neardup.drop_near_duplicates(once, width=2).collect()
    assert len(left) == 4 and sum(r["text"] in (texts[0], texts[30]) for r in left) == 1 and texts[2] in {r["text"] for r in left}


def test_mix_repeats_rows_up_to_the_limit(spark):
    rows = [("a", " ".join("x" * 500)), ("b", "one two"), *[("b", None)] * 40, ("c", "three")]
    docs = spark.createDataFrame([(k, s, t, "own") for k, (s, t) in enumerate(rows)], "doc_id long, source string, text string, full string")
    mixed = {r["doc_id"]: r for r in mixing.mix_sources(docs).collect()}
    taken = mixing.take_mix(docs).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in taken} == {k: r["copies"] for k, r in mixed.items() if r["copies"]}
    assert max(r["copies"] for r in mixed.values()) == 3 and mixed[0]["full"] == "own"


def test_one_long_text_of_rare_words(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(160_000))), (2, "w1 w2")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in lm.score_texts(docs, docs.filter("doc_id = 1")).collect()}
    assert got[2]["n_known"] == 3 and got[1]["score"] < got[2]["score"] < 0
