import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from prizeflow.llm import collocations as C
from prizeflow.llm.collocations import collocations, sorted_phrases
from prizeflow.llm.exchange import packed

SCHEMA = "doc_id long, text string, lang string"


def by_hand(rows, least, most):
    """The same phrases by counting all of them."""
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        some, n = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, sizes[lang]
        inner = {p[i:j] for p in some for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and some[p] >= f[p[i:j]]}
        found = []
        for p, a in some.items():
            if p not in inner:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, x, y, n, -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:most])]
    return sorted(out)


def made_up(seed):
    """Invented texts with repeated phrases, marks, odd blanks and long runs of one word."""
    rng = np.random.default_rng(seed)
    words = ["of", "The", "the", "Été", "b c", "x1", "-", "new", "york", "city", "hall", "\x1fq"]
    rows = []
    for k in range(120):
        some = [words[i] for i in np.minimum(rng.geometric(0.25, rng.integers(0, 60)) - 1, len(words) - 1)]
        for i in range(0, len(some), 9):
            some[i : i + 1] = ["new", "york", "city", "hall"][: rng.integers(1, 5)]
        gaps = rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "!?"], len(some))
        rows.append((k, "".join(a + b for a, b in zip(some, gaps)), [None, "en", "und", "fr"][k % 4]))
    return rows + [(None, None, "en"), (500, "", None), (501, "a " * 3000, "en"), (501, "a " * 3000, "en"), (502, "new york " * 50, "xx")]


@pytest.mark.parametrize("crowded", [1_000_000, 20])
def test_collocations_equal_a_count_of_all_phrases(spark, crowded):
    rows = made_up(5)
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), 6, 40, crowded)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 6, 40)


def test_no_documents_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], SCHEMA), 2, 10).collect() == []


def test_quicksort_counts_every_phrase_that_begins_a_suffix():
    rng = np.random.default_rng(1)
    suffixes = rng.integers(1, 4, (500, 5)).astype(np.uint64)
    suffixes[::3, 4] = 0
    counts = rng.integers(1, 5, 500)
    expected = Counter()
    for row, n in zip(suffixes.tolist(), counts.tolist()):
        for k in range(2, 6):
            if row[k - 1]:
                expected[tuple(row[:k])] += n
    found = {tuple(p): n for phrases, total in sorted_phrases(suffixes, counts, 12, 2) for p, n in zip(phrases.tolist(), total.tolist())}
    assert found == {p: n for p, n in expected.items() if n >= 12}


def test_a_large_part_is_counted_in_little_memory():
    rng = np.random.default_rng(3)
    suffixes = rng.integers(1, 40, (400_000, 5)).astype(np.uint64)
    blocks = np.split(suffixes, 8)
    rows = pd.DataFrame({"part": 0, "suffixes": [packed(x.ravel()) for x in blocks], "counts": [packed(np.ones(len(x), np.uint32)) for x in blocks]})
    tracemalloc.start()
    try:
        found = C._counted(10)(rows)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    phrases, counts = np.unique(suffixes[:, :3], axis=0, return_counts=True)
    expected = {tuple(p): n for p, n in zip(phrases.tolist(), counts.tolist()) if n >= 10}
    assert {tuple(p): n for p, n in zip(found["words"], found["count"]) if len(p) == 3} == expected
    assert peak < 2.5 * suffixes.nbytes
