"""Nearest neighbours by inner product, searched in pruned graphs.

The vectors are dealt into shards of bounded size. Each shard's graph is built by adding its
vectors in growing rounds: a beam search in the graph so far proposes neighbours for each,
and pruning keeps the nearest one, drops those much nearer to it than to the new vector, and goes
on with the rest. So few links lead in all directions, and a beam search
that follows them from the middle finds the vectors nearest to a query.

Vectors get one more component that makes their lengths equal. The smallest
distance is then the largest inner product. A shard has vectors of about the same length only: next to
much longer ones, the others would differ in little but that component.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

SHARD_ROWS = 8192
QUERY_ROWS = 2048
LENGTH_STEPS = 8  # in which a doubling of the length is cut; vectors of one step share shards
LINKS, BUILD_BEAM, SEARCH_BEAM = 32, 64, 128
RELAXED = 1.2  # how much nearer to a kept neighbour a candidate has to be to be dropped
AT_ONCE = 256


class Graph:
    """Links of each row of ``points``; -1 fills up the rows of ``links``."""

    def __init__(self, points: np.ndarray, links: np.ndarray | None = None, start: int | None = None):
        self.points = points
        self.squares = np.einsum("ij,ij->i", points, points)
        if start is None:
            start = int(self._away(points.mean(0)[None], np.arange(len(points))[None])[0].argmin())
        self.start = start
        self.links = np.full((len(points), LINKS), -1, np.int32) if links is None else links
        if links is None:
            self._build()

    def _away(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Squared distances, but for the queries' own squares, to the points in ``rows``."""
        return self.squares[rows] - 2 * np.matmul(self.points[rows], queries[:, :, None])[:, :, 0]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest points found for each query and their distances, nearest first."""
        n, every = len(queries), np.arange(len(queries))
        rows = np.full((n, beam), -1, np.int64)
        away = np.full((n, beam), np.inf, np.float32)
        open_ = np.zeros((n, beam), bool)
        seen = np.zeros((n, len(self.points) + 1), bool)  # the last column stands for -1
        seen[:, [self.start, -1]] = True
        rows[:, 0], open_[:, 0] = self.start, True
        away[:, 0] = self._away(queries, rows[:, :1])[:, 0]
        todo = every
        while len(todo):
            at = np.where(open_[todo], away[todo], np.inf).argmin(1)
            open_[todo, at] = False
            near = self.links[rows[todo, at]]
            new = ~seen[todo[:, None], near]
            seen[todo[:, None], near] = True
            far = np.where(new, self._away(queries[todo], near), np.inf)
            all_rows, all_away = np.hstack([rows[todo], near]), np.hstack([away[todo], far])
            all_open = np.hstack([open_[todo], new])
            best = np.argpartition(all_away, beam - 1, 1)[:, :beam]
            rows[todo] = np.take_along_axis(all_rows, best, 1)
            away[todo] = np.take_along_axis(all_away, best, 1)
            open_[todo] = np.take_along_axis(all_open, best, 1) & np.isfinite(away[todo])
            todo = todo[open_[todo].any(1)]
        order = away.argsort(1, kind="stable")
        rows, away = np.take_along_axis(rows, order, 1), np.take_along_axis(away, order, 1)
        return np.where(np.isfinite(away), rows, -1), away

    def _pruned(self, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to LINKS of each row's candidates, near ones in different directions."""
        vectors = self.points[candidates]
        own = self.squares[of][:, None]
        away = self._away(self.points[of], candidates) + own
        away[(candidates < 0) | (candidates == of[:, None])] = np.inf
        between = self.squares[candidates][:, :, None] + self.squares[candidates][:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
        out, every = np.full((len(of), LINKS), -1, np.int32), np.arange(len(of))
        left = away.copy()
        for k in range(LINKS):
            best = left.argmin(1)
            some = np.isfinite(left[every, best])
            if not some.any():
                break
            out[some, k] = candidates[every, best][some]
            left[RELAXED**2 * between[every, best] <= away] = np.inf
            left[every, best] = np.inf
        return out

    def _build(self) -> None:
        order = np.random.default_rng(len(self.points)).permutation(len(self.points))
        order = np.concatenate([[self.start], order[order != self.start]])
        for relaxed_round in range(2):  # the second round sees the whole graph
            at = 1
            while at < len(order):
                size = AT_ONCE if relaxed_round else min(AT_ONCE, at)
                new = order[at : at + size]
                at += size
                found = self.search(self.points[new], BUILD_BEAM)[0]
                self.links[new] = self._pruned(new, np.hstack([found, self.links[new]]) if relaxed_round else found)
                self._link_back(new)

    def _link_back(self, new: np.ndarray) -> None:
        to, source = self.links[new].ravel(), np.repeat(new, LINKS)
        source, to = source[to >= 0], to[to >= 0]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        first = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]])) if len(to) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(first, len(to)))
        place = np.arange(len(to)) - np.repeat(first, sizes)
        for part in range(0, int(sizes.max(initial=0)), LINKS):  # a popular point takes its new links in turns
            now = (place >= part) & (place < part + LINKS)
            rows = np.unique(to[now])
            added = np.full((len(rows), LINKS), -1, np.int64)
            added[np.searchsorted(rows, to[now]), place[now] - part] = source[now]
            added[(added[:, :, None] == self.links[rows][:, None, :]).any(2)] = -1
            both = np.hstack([self.links[rows], added])
            room = (both >= 0).sum(1) <= LINKS
            packed = np.take_along_axis(both, np.argsort(both < 0, 1, kind="stable"), 1)
            self.links[rows[room]] = packed[room][:, :LINKS]
            for k in range(0, int((~room).sum()), 2 * AT_ONCE):
                some = np.flatnonzero(~room)[k : k + 2 * AT_ONCE]
                self.links[rows[some]] = self._pruned(rows[some], both[some])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """A column of lengths; scaled first, as the squares of very large or small numbers are out of range."""
    largest = np.abs(vectors).max(1, keepdims=True)
    return largest * np.sqrt(((vectors / largest) ** 2).sum(1, keepdims=True))


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard; vectors that occur several times stand in its graph once."""
    rows = rows.sort_values("vec_id")
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    points, which = np.unique(vectors, axis=0, return_inverse=True)
    points = points / _lengths(points).max()
    even = np.hstack([points, np.sqrt(np.maximum(0, 1 - (points**2).sum(1)))[:, None]]).astype(np.float32)
    graph = Graph(even)
    return pd.DataFrame({
        "width": rows["width"].iloc[:1], "shard": rows["shard"].iloc[:1], "start": [graph.start],
        "ids": [rows["vec_id"].to_numpy().tobytes()], "which": [which.astype(np.int64).ravel().tobytes()],
        "vectors": [vectors.tobytes()], "points": [even.tobytes()], "links": [graph.links.tobytes()],
    })


def _search(k: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(queries):
            row, width = index.iloc[0], int(index["width"].iloc[0])
            ids, which = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["which"], np.int64)
            vectors = np.frombuffer(row["vectors"]).reshape(-1, width)
            graph = Graph(np.frombuffer(row["points"], np.float32).reshape(-1, width + 1), np.frombuffer(row["links"], np.int32).reshape(-1, LINKS), int(row["start"]))
            members = np.argsort(which, kind="stable")
            first = np.searchsorted(which[members], np.arange(len(graph.points) + 1))
            own, wanted = queries["vec_id"].to_numpy(), np.stack(queries["embedding"].to_numpy()).astype(np.float64)
            flat = np.hstack([wanted / _lengths(wanted), np.zeros((len(wanted), 1))]).astype(np.float32)
            for at in range(0, len(wanted), AT_ONCE):
                found = graph.search(flat[at : at + AT_ONCE], max(SEARCH_BEAM, 2 * k))[0]
                for q, points in enumerate(found, at):
                    points = points[points >= 0]
                    rows = np.concatenate([members[first[p] : min(first[p + 1], first[p] + k + 1)] for p in points])
                    rows = rows[ids[rows] != own[q]]
                    score = np.array([np.dot(vectors[r], wanted[q]) for r in rows[: 3 * k]])
                    best = np.lexsort((ids[rows[: 3 * k]], -score))[:k]
                    out.append(pd.DataFrame({"query_id": own[q], "vec_id": ids[rows[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def vector_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` picks.

    ``vectors`` has the columns vec_id and embedding (an array of numbers). Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the inner product of the two vectors as given.
    A row is no neighbour of its own vec_id; equal scores rank by vec_id. Vectors that are null,
    empty or zero, or hold null or non-finite components, are left out on both sides, as are
    rows without vec_id; rows repeated in full count once. Only vectors of the same length meet.
    Neighbours are searched in graphs, so a few may be missed.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = (
        vectors.withColumn("asks", F.coalesce(is_query, F.lit(False)))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "asks")
        .where(F.col("vec_id").isNotNull() & usable).dropDuplicates(["vec_id", "embedding"]).withColumn("width", F.size("embedding"))
    )
    largest = F.array_max(F.transform("embedding", F.abs))
    squares = F.aggregate(F.transform("embedding", lambda x: (x / largest) * (x / largest)), F.lit(0.0), lambda a, b: a + b)
    rows = rows.withColumn("length", F.floor((F.log2(largest) + F.log2(squares) / 2) * LENGTH_STEPS + 0.5))
    steps = stored(rows.groupBy("width", "length").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("parts"), F.count_if("asks").alias("asked")), "lengths")
    blocks = max(1, -(-(steps.agg(F.sum("asked")).first()[0] or 0) // QUERY_ROWS))
    steps = F.broadcast(steps.drop("asked"))  # some 17,000 rows for each width at most, as doubles have no more steps
    dealt = lambda parts, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), parts)
    shard = lambda part: (F.col("length") * (1 << 32) + part).alias("shard")
    index = rows.join(steps, ["width", "length"]).select("width", "vec_id", "embedding", shard(dealt(F.col("parts"), 1))).groupBy("width", "shard").applyInPandas(
        _index, "width int, shard long, start int, ids binary, which binary, vectors binary, points binary, links binary"
    )
    index = stored(index, "graphs")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    queries = (
        rows.where("asks").drop("length").join(steps, "width")
        .select("width", "vec_id", "embedding", "length", dealt(F.lit(blocks), 2).cast("int").alias("block"), numbers(F.col("parts")).alias("part"))
        .select("width", "vec_id", "embedding", "block", shard(F.col("part")))
    )
    found = (
        index.withColumn("block", numbers(F.lit(blocks))).groupBy("width", "shard", "block")
        .cogroup(queries.groupBy("width", "shard", "block"))
        .applyInPandas(_search(k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
