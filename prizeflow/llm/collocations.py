"""Phrases whose words stand together more often than chance, in each language of a corpus.

Counts of single words and of pairs are summed over the corpus first, and a phrase is followed
no further than its pairs are frequent. What is left are suffixes: up to five words from a place in a
text. They are sent to tasks by their leading words, so that a task has all places at which a phrase
begins. There a three-way quicksort on one word after the other orders pointers to them: those
equal to the pivot go on to their next word, their number is the phrase's count, and parts that are too small are dropped.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .exchange import answers, packed, packed_keys, slices, totals, unpacked
from .stored import stored
from .words import hashed_words, mix, text_buffer

BATCH_BYTES = 1 << 20
LONGEST = 5
CROWDED = 1_000_000  # suffixes with the same leading words, from which on they are spread by all of their words
TOKENS_IN_PART = 4_000_000
SORTED = 100_000  # about how many suffixes are sorted at once, as that takes many arrays of their length
_FIRST = np.uint64(1 << 63)  # marks a count in the first batch that has the key
_MARKS = np.arange(256, dtype=np.uint8)
_MARKS[list(b".,;:!?\n\v\f\r")] = 10  # end a piece of text
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _language(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _chained(words: list[np.ndarray]) -> np.ndarray:
    """A key for each row of words; of one word the word itself."""
    key = words[0]
    for word in words[1:]:
        key = mix(key * np.uint64(0xA0761D6478BD642F) + word)
    return key


def _cut(texts: np.ndarray, begin: np.ndarray, size: np.ndarray) -> pa.Array:
    """Pieces of a buffer as strings."""
    ends = np.cumsum(size)
    places = np.arange(int(size.sum())) + np.repeat(begin - (ends - size), size)
    data = _LOWER[texts[places]]
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _batches(docs: DataFrame) -> DataFrame:
    """The words of about BATCH_BYTES of text a row: as numbers into its distinct words, and where pieces end."""

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in rows:
            for part in slices(batch, "text", BATCH_BYTES):
                data, starts = text_buffer(part.column("text"))
                marked = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(_MARKS[data]))
                words, at, begin, end = hashed_words(marked, positions=True)
                sizes = np.diff(at)
                shift = np.repeat(starts[:-1], sizes)
                begin, end = begin + shift, end + shift
                langs = part.column("lang").to_pylist()
                words = mix(words + np.repeat(np.array([_language(x) for x in langs], np.uint64), sizes))
                marks = np.concatenate([[0], np.cumsum(_MARKS[data] == 10)])
                last = np.ones(len(words), bool)
                last[:-1] = marks[begin[1:]] > marks[end[:-1]]
                last[at[1:][at[1:] > 0] - 1] = True
                keys, first, codes = np.unique(words, return_index=True, return_inverse=True)
                in_lang = np.array(langs, object)[np.searchsorted(at, first, "right") - 1] if len(first) else np.zeros(0, object)
                one = lambda x, kind=pa.binary(): pa.array([x], kind)
                yield pa.RecordBatch.from_pydict({
                    "batch": one(number, pa.int64()),
                    "codes": one(zlib.compress(packed(codes.astype(np.uint32)), 1)),
                    "last": one(np.packbits(last).tobytes()),
                    "texts": one(zlib.compress("\n".join(_cut(data, begin[first], (end - begin)[first]).to_pylist()).encode(), 1)),
                    "langs": one(zlib.compress("\n".join(x.encode().hex() for x in in_lang).encode(), 1)),
                    "size": one(len(words), pa.int64()),
                })
                number += 1

    return docs.mapInArrow(read, "batch long, codes binary, last binary, texts binary, langs binary, size long")


def _named(texts: bytes, langs: bytes) -> tuple[list[str], list[str]]:
    """The text and language of a batch's distinct words."""
    texts, langs = (zlib.decompress(x).decode() for x in (texts, langs))
    return (texts.split("\n"), [bytes.fromhex(x).decode() for x in langs.split("\n")]) if texts else ([], [])


def _opened(texts: bytes, langs: bytes, codes: bytes, last: bytes) -> tuple[np.ndarray, ...]:
    """A batch's distinct words as keys, all of its words in order, and the places of those that another follows.

    Keys are computed again from the words, as they take more room than these.
    """
    texts, langs = _named(texts, langs)
    known = {x: _language(x) for x in set(langs)}
    keys = mix(hashed_words(pa.array(texts, pa.large_string()))[0] + np.array([known[x] for x in langs], np.uint64))
    codes = unpacked(zlib.decompress(codes), np.uint32)
    ends = np.unpackbits(np.frombuffer(last, np.uint8), count=len(codes)).astype(bool)
    return keys, keys[codes], np.flatnonzero(~ends[:-1])


def _requests(batches: DataFrame) -> DataFrame:
    """How often each batch has its words and pairs of words."""

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for number, *packs in zip(*(batch.column(c) for c in ("batch", "texts", "langs", "codes", "last"))):
                keys, words, places = _opened(*(x.as_py() for x in packs))
                pairs, counts = np.unique(_chained([words[places], words[places + 1]]), return_counts=True)
                every, given = totals([keys, pairs], [np.bincount(np.searchsorted(keys, words), minlength=len(keys)), counts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number.as_py()], pa.int64()), pa.array([packed_keys(every)], pa.binary()), pa.array([packed(given.astype(np.uint32))], pa.binary())], ["batch", "keys", "given"]
                )

    return batches.select("batch", "texts", "langs", "codes", "last").mapInArrow(read, "batch long, keys binary, given binary")


def _sums(keys: list[np.ndarray], given: list[np.ndarray]) -> list[np.ndarray]:
    every, counts = totals(keys, given)
    new, out = np.ones(len(every), bool), []
    for part in keys:
        at = np.searchsorted(every, part)
        out.append(counts[at].astype(np.uint64) | np.where(new[at], _FIRST, np.uint64(0)))
        new[at] = False
    return out


_FOUND = "part int, lang string, text string, words array<long>, count long, suffixes binary, counts binary"


def _followed(least: int, crowded: int, parts: int):
    """From one batch: its words, frequent pairs that it is the first to have, and suffixes of frequent pairs."""

    def follow(batch: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = batch.iloc[0]
        keys, words, places = _opened(row["texts"], row["langs"], row["codes"], row["last"])
        texts, langs = _named(row["texts"], row["langs"])
        pairs = _chained([words[places], words[places + 1]])
        every = np.unique(np.concatenate([keys, pairs]))
        answer = np.concatenate([unpacked(x, np.uint64) for x in found.sort_values("part")["answer"]]) if len(found) else np.zeros(0, np.uint64)
        count = (answer & ~_FIRST).astype(np.int64)
        at = np.searchsorted(every, keys)
        own = np.flatnonzero((answer[at] >= _FIRST) & (count[at] >= least)) if len(at) else at
        out = [pd.DataFrame({"lang": np.array(langs, object)[own], "text": np.array(texts, object)[own], "words": [[x] for x in keys[own].view(np.int64)], "count": count[at][own]})]

        pair = np.zeros(len(words) + LONGEST, np.int64)
        where = np.searchsorted(every, pairs)
        pair[places] = count[where]
        first = np.zeros(len(every), bool)
        first[where] = (answer[where] >= _FIRST) & (count[where] >= least)
        firsts = np.unique(where[first[where]], return_index=True)[1]
        heads = places[first[where]][firsts]
        out.append(pd.DataFrame({"words": [list(x) for x in np.stack([words[heads], words[heads + 1]], 1).view(np.int64)], "count": pair[heads]}))

        frequent = pair >= least
        starts = np.flatnonzero(frequent[:-1] & frequent[1:])
        rows, go = np.zeros((len(starts), LONGEST), np.uint64), np.ones(len(starts), bool)
        for k in range(LONGEST):
            go &= frequent[starts + k - 1] if k else True
            rows[go, k] = words[starts[go] + k]
        which, counts = np.unique(_chained(list(rows.T)), return_index=True, return_counts=True)[1:]
        rows, starts = rows[which], starts[which]
        hot = np.minimum(pair[starts], pair[starts + 1]) > crowded
        lead = np.where(hot, _chained(list(rows.T)), _chained(list(rows[:, :3].T)))
        part = (lead % np.uint64(parts)).astype(np.int64) * 2 + hot
        order = np.argsort(part, kind="stable")
        named, begin = np.unique(part[order], return_index=True)
        groups = np.split(order, begin[1:]) if len(order) else []
        out.append(pd.DataFrame({
            "part": named, "suffixes": [packed(rows[g].ravel()) for g in groups], "counts": [packed(counts[g].astype(np.uint32)) for g in groups],
        }))
        columns = [x.split()[0] for x in _FOUND.split(", ")]
        table = pd.concat([x.reindex(columns=columns).astype(object) for x in out], ignore_index=True)
        return table.where(table.notna(), None)

    return follow


def sorted_phrases(suffixes: np.ndarray, counts: np.ndarray, least: int, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases that begin ``suffixes`` (a row of words each, 0 after the last), and how often, from ``least`` on.

    Yields arrays of phrases of one length each, from ``shortest`` words on. All parts are split at once: those before, at
    and after a part's pivot follow each other, and the pointers at the pivot turn to their next word.
    """
    pointers, begin, depth = np.arange(len(suffixes)), np.zeros(min(1, len(suffixes)), np.int64), np.zeros(1, np.int64)
    while len(pointers):
        sizes = np.diff(np.append(begin, len(pointers)))
        part = np.repeat(np.arange(len(begin)), sizes)
        pivot = suffixes[pointers[begin + sizes // 2], depth[: len(begin)]]
        word = suffixes[pointers, depth[part]]
        side = (word >= pivot[part]).astype(np.int64) + (word > pivot[part])
        key = part * 3 + side
        order = np.argsort(key, kind="stable")
        pointers, key = pointers[order], key[order]
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        total = np.add.reduceat(counts[pointers], new)
        equal, deeper = key[new] % 3 == 1, depth[key[new] // 3]
        ended = equal & (pivot[key[new] // 3] == 0)
        deeper = deeper + equal
        keep = (total >= least) & ~ended
        for length in range(shortest, suffixes.shape[1] + 1):
            some = keep & equal & (deeper == length)
            if some.any():
                yield suffixes[pointers[new[some]], :length], total[some]
        keep &= deeper < suffixes.shape[1]
        sizes = np.diff(np.append(new, len(pointers)))
        pointers = pointers[np.repeat(keep, sizes)]
        sizes, depth = sizes[keep], deeper[keep]
        begin = np.cumsum(sizes) - sizes


def _counted(least: int):
    """Counts the phrases of three words or more in one part; crowded parts have a share of the places only."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        suffixes, at = np.empty((sum(map(len, rows["suffixes"])) // (8 * LONGEST), LONGEST), np.uint64), 0
        for block in rows["suffixes"]:
            block = unpacked(block, np.uint64).reshape(-1, LONGEST)
            suffixes[at : at + len(block)] = block
            at += len(block)
        counts = np.concatenate([unpacked(x, np.uint32) for x in rows["counts"]]).astype(np.int64)
        # those that begin with the same three words are sorted together, and only some of the part at once
        shares = -(-len(suffixes) // SORTED)
        share = (_chained(list(suffixes[:, :3].T)) >> np.uint64(32)) % np.uint64(max(shares, 1))
        found = []
        for k in range(shares):
            own = np.flatnonzero(share == k)
            found += sorted_phrases(suffixes[own], counts[own], 1 if rows["part"].iloc[0] % 2 else least, 3)
        return pd.DataFrame({
            "words": [list(x) for phrases, _ in found for x in phrases.view(np.int64)],
            "count": np.concatenate([n for _, n in found]) if found else np.zeros(0, np.int64),
        })

    return count


def phrase_counts(docs: DataFrame, least: int, crowded: int = CROWDED) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words that occur ``least`` times or more in their language.

    The first table has ``words`` (array of word keys) and ``count``, the second each single word's key (``word``), ``lang`` and ``text``.
    """
    docs = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    batches = stored(_batches(docs), "phrase-words")
    size = batches.agg(F.sum("size")).first()[0] or 0
    sums = answers(_requests(batches), size, _sums)
    parts = size // TOKENS_IN_PART * 4 + 4
    found = (
        batches.drop("size").groupBy("batch").cogroup(sums.groupBy("batch"))
        .applyInPandas(_followed(least, crowded, parts), _FOUND)
    )
    found = stored(found, "phrase-suffixes")
    longer = found.where("part IS NOT NULL").select("part", "suffixes", "counts").groupBy("part").applyInPandas(_counted(least), "words array<long>, count long")
    longer = longer.groupBy("words").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    phrases = found.where("words IS NOT NULL").select("words", "count").union(longer)
    return stored(phrases, "phrases"), found.where("text IS NOT NULL").select(F.col("words")[0].alias("word"), "lang", "text")


def _words_in(docs: DataFrame) -> DataFrame:
    """How many words each language has."""
    pieces = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t.,;:!?\n\x0B\f\r]+"))
    return docs.groupBy(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")).agg(F.sum(pieces.cast("long")).alias("n"))


def collocations(docs: DataFrame, least: int, most: int, crowded: int = CROWDED) -> DataFrame:
    """The ``most`` strongest phrases of two to five words of each language in ``docs`` (columns text, lang).

    A-Z are lower-cased; . , ; : ! ? and line ends part a text into pieces, blanks and tabs these into words. A phrase counts
    wherever it stands within a piece, overlaps included, and needs ``least`` places. Cut in two, its score is how many
    thousandths as often as by chance its parts meet; its weakest cut counts. Phrases that a longer frequent phrase holds as
    often are left out. Null texts count as empty, null languages as ``und``. Returns lang, rank, phrase, a (its count), l and r (its parts'), n (words of the language) and score.
    """
    phrases, words = phrase_counts(docs, least, crowded)
    long = phrases.where(F.size("words") > 1)
    counts = phrases.select(F.col("words").alias("part"), F.col("count").alias("f"))
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))")
    held = (
        long.where(F.size("words") > 2).select(F.explode(inner).alias("words"), F.col("count").alias("longer"))
        .groupBy("words").agg(F.max("longer").alias("longer"))
    )
    alone = long.join(held, "words", "left").where("longer IS NULL OR longer < count").drop("longer")

    named = alone.select("words", F.posexplode("words").alias("pos", "word")).join(words, "word")
    named = named.groupBy("words").agg(F.first("lang").alias("lang"), F.expr("array_join(transform(array_sort(collect_list(struct(pos, text))), x -> x.text), ' ')").alias("phrase"))
    sized = alone.join(named, "words").join(_words_in(docs), "lang")

    cut = F.expr("transform(sequence(1, size(words) - 1), k -> struct(k, slice(words, 1, k) AS head, slice(words, k + 1, size(words)) AS tail))")
    cuts = sized.select("*", F.explode(cut).alias("cut")).select("lang", "phrase", F.col("count").alias("a"), "n", "cut.*")
    cuts = cuts.join(counts.toDF("head", "l"), "head").join(counts.toDF("tail", "r"), "tail")
    score = F.expr("(cast(1000 * a AS decimal(19, 0)) * cast(n AS decimal(18, 0))) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(18, 0)))")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

