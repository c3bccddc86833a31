"""The pipeline on a few documents made up for the test."""

import corpus_pipeline
import numpy as np


def test_stages_keep_clean_documents_and_act_on_the_others(spark, tmp_path):
    prose = lambda seed, n=120: " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, 3000, n))
    junk = lambda k: " ".join(w.upper() + "!!" for w in prose(k).split())
    texts = [junk(k) if k % 6 == 0 else "note = a1b2 " * (k % 10 == 3) + prose(k) for k in range(300)]
    texts += [texts[1], texts[2] + " more", prose(901) + " " + prose(900, 40), "token = 5f4dcc3b5aa765d61d8327deb882cf99 " + prose(902)]
    rows = [(k, t, "en", f"s{k % 3}", len(t)) for k, t in enumerate(texts)] + [(5, texts[5], "en", "s2", len(texts[5]))]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write(rows, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(k, int(k % 6 > 0), 0) for k in range(300)], "doc_id long, quality int, toxic int", "labels")
    write([(1, prose(900, 40))], "item_id long, text string", "benchmark")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = [{k for k in range(300) if k % 6 == 0}, {300, 301}, {302}, set()]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, gone):
        before, docs = {r.doc_id for r in docs.collect()}, stage(spark, docs, str(tmp_path)).checkpoint()
        rest = [r.doc_id for r in docs.collect()]
        assert before - set(rest) == expected and sorted(docs.columns) == ["doc_id", "lang", "n_chars", "source", "text"]
    assert len(rest) == len(set(rest))
    text = docs.where("doc_id = 303").first()
    assert text.text.startswith("token = [secret] w") and text.n_chars == len(text.text)
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert final.where("taken > 2 * size").count() == 0 and {r.doc_id for r in final.collect()} <= set(rest)
