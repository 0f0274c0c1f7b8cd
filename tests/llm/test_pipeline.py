"""The corpus pipeline from documents to token ids, on small tables with planted copies and toxic texts."""

import hashlib
import random

from corpus_pipeline import run
from spoolkeeper.llm.textkit import tokenizer_path


def test_only_unwanted_documents_go(spark, tmp_dir):
    from tokenizers import Tokenizer

    # Made up for the test: random words; one invented insult marks the toxic texts.
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdeéßñ", k=draw.randint(2, 7))) for _ in range(400)]
    texts = {i: " ".join(draw.choices(vocabulary, k=draw.randint(60, 90))) for i in range(140)}
    toxic = set(range(120, 140))
    texts |= {i: "zorgle zorgle " + texts[i] + " you zorgle" for i in toxic}
    texts |= {140 + i: texts[i] for i in range(10)}
    texts |= {150 + i: texts[10 + i] + " changed" for i in range(10)}
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_dir}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{tmp_dir}/labels.parquet")

    got = run(spark, tmp_dir).collect()
    # Of equal texts the highest id stays, of near copies the lowest; a single source is taken whole.
    assert sorted(r["doc_id"] for r in got) == [*range(10, 120), *range(140, 150)]
    library = Tokenizer.from_file(tokenizer_path(None, "word_bpe_49k.json"))
    for r in got:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert bytes(r["ids"]) == b"".join(i.to_bytes(4, "little") for i in ids) and r["n_tokens"] == len(ids)
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
