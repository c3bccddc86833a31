"""Texts are shuffled once at most, and not at all where small tables are joined to them."""

import corpus_pipeline
from prizeflow.llm import near_duplicates as N
from prizeflow.llm.mixing import measured, mix_sources


def documents(spark):
    rows = [(k, " ".join(f"w{k // 2}_{j}" for j in range(60)), f"s{k % 3}") for k in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_near_duplicates_reads_only_the_texts_it_compares(spark, monkeypatch, capsys):
    plans, stored = {}, N.stored

    def noted(df, label):
        plans[label] = plan(df, capsys)
        return stored(df, label)

    monkeypatch.setattr(N, "stored", noted)
    docs = documents(spark)
    docs = docs.selectExpr("doc_id", "if(doc_id % 2 = 1, concat(text, ' end'), text) AS text")
    assert N.near_duplicates(docs).where("kept").count() == 20
    assert "SortMergeJoin" not in plans["sets"]


def test_the_mix_joins_its_plan_to_the_documents(spark, capsys):
    assert "SortMergeJoin" not in plan(mix_sources(measured(documents(spark))), capsys)


def test_documents_with_benchmark_texts_are_left_out(spark, tmp_path, capsys):
    docs = documents(spark)
    docs.where("doc_id = 4").selectExpr("doc_id AS item_id", "text").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert "SortMergeJoin" not in plan(found, capsys)
    assert sorted(r.doc_id for r in found.collect()) == [k for k in range(40) if k not in (4, 5)]


def test_copies_are_removed_with_one_shuffle_of_the_texts(spark, capsys):
    docs = documents(spark)
    docs = docs.union(docs.where("doc_id IN (6, 7)")).union(docs.where("doc_id = 8").selectExpr("CAST(NULL AS LONG)", "text", "source")).checkpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ids than can be broadcast
    try:
        found = corpus_pipeline.one_of_each(spark, docs, "")
        assert plan(found, capsys).count("Exchange hashpartitioning") == 2  # the documents, and the ids of copies
        assert sorted(r.doc_id for r in found.where("doc_id IS NOT NULL").collect()) == list(range(0, 40, 2))
        assert found.where("doc_id IS NULL").count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
