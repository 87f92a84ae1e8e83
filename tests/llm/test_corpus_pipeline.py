import os
import random

import numpy as np

import corpus_pipeline
from flightrisk.llm import tokens


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices(["the", "ing", "and", "er", "th"], k=4)) for _ in range(n))
    item, base, passage = prose(30), prose(200), prose(20)
    texts = {1: base, 2: base + " end", 3: prose(100) + " " + passage, 4: prose(100) + " " + passage, 5: prose(50) + " " + item,
             6: "12345", 7: None, 8: prose(2000)}
    rows = [(i, t, "en", "made up", len(t or ""), "kept") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, note string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids.append({r.doc_id for r in docs.collect()})
    assert ids == [{1, 2, 3, 4, 5, 8}, {1, 3, 4, 5, 8}, {1, 3, 4, 5, 8}, {1, 3, 4, 8}]
    left = {r.doc_id: r.text for r in docs.collect()}
    assert passage in left[3] and passage not in left[4] and left[4] in texts[4]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == ids[-1]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS_FILE), "rb") as file:
        encoder = tokens.encoder(file.read())
    whole = {i: [] for i in left}
    for r in sorted(packed, key=lambda r: r.piece):
        whole[r.doc_id] += np.frombuffer(r.tokens, "<u2").tolist()
    assert whole == {i: [*encoder.encode(t), encoder.end] for i, t in left.items()}
