"""Vector, address and mixing operators against plain versions on rows made up for the tests."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from prizeflow.llm.elias_fano import EliasFano, PairTrie, restored
from prizeflow.llm.mixing import measured, mix_sources
from prizeflow.llm.url_filter import Rule, canonical, judge_urls
from prizeflow.llm.vector_neighbours import vector_neighbours


def test_neighbours_reach_nine_tenths_of_the_exact_ones(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 16))
    rows = [(k, (centres[k % 20] + rng.normal(size=16)).tolist()) for k in range(1500)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [1.0, None]), (2005, [1.0, 2.0]), (None, [1.0] * 16), rows[3]]
    found = vector_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 20).collect()
    table, hits = np.array([v for _, v in rows]), 0
    for query in range(0, 1500, 20):
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        scores = table @ table[query]
        assert [r for r, _, _ in mine] == list(range(1, 21)) and query not in {v for _, v, _ in mine}
        assert [s for _, _, s in mine] == pytest.approx([scores[v] for _, v, _ in mine])
        scores[query] = -np.inf
        hits += len({v for _, v, _ in mine} & set(np.argsort(-scores)[:20].tolist()))
    assert hits / (75 * 20) >= 0.9 and {r.query_id for r in found} == set(range(0, 1500, 20))


def test_vectors_of_any_length_are_found(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 32))
    vectors[7] *= 1e4
    vectors[8] *= 1e-200
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_neighbours(rows, F.col("vec_id") % 40 == 0, 20).toPandas().groupby("query_id")["vec_id"].agg(set)
    scores = vectors[::40] @ vectors.T
    scores[np.arange(100), np.arange(0, 4000, 40)] = -np.inf
    nearest = np.argsort(-scores, 1)[:, :20].tolist()
    assert sum(len(found[40 * k] & set(near)) for k, near in enumerate(nearest)) / 2000 >= 0.95


def test_compact_levels_give_back_their_values():
    rng = np.random.default_rng(3)
    for n, top in ((0, 5), (1, 1), (1000, 1500), (5000, 1 << 60)):
        values = np.unique(rng.integers(0, top, n, dtype=np.uint64))
        coded = EliasFano(values)
        assert len(values) == 0 or (coded[np.arange(len(values))] == values).all()
        asked = np.concatenate([values, rng.integers(0, top, 99, dtype=np.uint64)])
        assert [v in set(values.tolist()) for v in asked.tolist()] == (coded.find(asked) >= 0).tolist()
    keys = np.unique(rng.integers(0, 1 << 34, 9000, dtype=np.uint64))
    counts = rng.integers(1, 1 << rng.integers(1, 40, len(keys)))
    assert (abs(restored(PairTrie(keys, counts).lookup(keys)) / counts - 1) < 0.0004).all()


def test_the_longest_rule_decides_then_the_list(spark):
    urls = [None, "no scheme", "http://a.net", "http://A.b.NET/x", "https://www.example.net/en/1?q#f", "http://example.network/en/", "http://bad.com/p/?utm_source=z", "http://bad.com/q", "http://x.com?a=b://c/d"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    listed = spark.createDataFrame([("https://www.bad.com/p",), (None,), ("https://www.bad.com/p",)], "url string")
    rules = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed, rules).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.net", "", None, "allow"), 3: ("a.b.net", "/x", "net/", "block"),
        4: ("www.example.net", "/en/1", "example.net/en/", "allow"), 5: ("example.network", "/en/", None, "allow"),
        6: ("bad.com", "/p/", None, "block"), 7: ("bad.com", "/q", None, "allow"), 8: ("x.com", "", None, "allow"),
    }
    assert judge_urls(pages, listed.limit(0), ()).where("verdict = 'allow'").count() == len(urls)
    assert spark.range(1).select(canonical(F.lit("http://WWW.a.com:80/b/?b=2&utm_x=1&a=1#c"))).first()[0] == "a.com/b?a=1&b=2"


def test_mix_meets_the_targets(spark):
    rows = [(k, " ".join(["word"] * (k % 90)), s) for k in range(900) for s in [[None, "a", "b", "c"][min(3, k % 7)]]]
    rows += [(1000, None, "a"), (1000, None, "a"), (1001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mix_sources(measured(docs)).collect()
    assert len(first) == len(rows) and sorted(map(str, first)) == sorted(map(str, mix_sources(measured(docs)).collect()))
    sizes, taken, target = {}, {}, {}
    for r in first:
        sizes[r.source], taken[r.source], target[r.source] = sizes.get(r.source, 0) + r.size, taken.get(r.source, 0) + r.taken, r.target
        assert 0 <= r.taken <= 2 * r.size
    left, weights, expected = 1.5 * sum(sizes.values()), dict(zip(["a", "b", "c", "empty", None], [5, 2, 1, 5, 2])), {}
    while True:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        over = [s for s in share if share[s] > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            expected[s] = 2 * sizes[s]
            left -= expected[s]
            del weights[s]
    assert target == pytest.approx(expected | share) and all(abs(taken[s] - target[s]) <= 1 for s in taken)
    assert mix_sources(measured(docs.limit(0))).count() == 0


def test_many_pairs_are_looked_up_in_little_memory():
    keys = np.unique(np.random.default_rng(4).integers(0, 1 << 63, 300_000, dtype=np.uint64))
    counts = np.arange(1, len(keys) + 1)
    tracemalloc.start()
    try:
        found = PairTrie(keys[::2], counts[::2]).lookup(keys)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (found[1::2] == 0).all() and (abs(restored(found[::2]) / counts[::2] - 1) < 0.0004).all()
    assert peak < 60 * len(keys)
