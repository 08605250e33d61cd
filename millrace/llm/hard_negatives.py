"""Mine hard negatives with an inverted multi-index.

Vectors are cut into halves, and each half has a codebook of its own; a pair of codes is
a cell.  What an anchor can score with a cell's vectors is bounded by its scores with the
two codewords plus their radii.  A heap merges the two sorted lists of half bounds, so
cells come in the order of their bound, and the search stops once no later cell can
change the result.

Scores are inner products of whole numbers, hence exact in any order of summation.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

SAMPLE_ROWS = 8192
MOST_CODES = 256
CELL_ROWS = 256
SHARD_ROWS = 32_768
BLOCK_ANCHORS = 8192


def whole_rows(vectors: pa.Array, scale: int) -> np.ndarray:
    """Equally long vectors in fixed point: ``floor(scale * x)`` for every component."""
    return np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(vectors), -1)


def halves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return rows[:, :rows.shape[1] // 2], rows[:, rows.shape[1] // 2:]


def nearest(rows: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    return ((codewords * codewords).sum(axis=1) - 2 * rows @ codewords.T).argmin(axis=1)


def fit_codewords(rows: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """At most ``codes`` centres of ``rows`` by Lloyd's algorithm."""
    start = np.unique(rows, axis=0)
    codewords = np.random.default_rng(0).permutation(start)[:codes]
    for _ in range(rounds):
        code = nearest(rows, codewords)
        counts = np.bincount(code, minlength=len(codewords))
        sums = np.zeros_like(codewords)
        np.add.at(sums, code, rows)
        codewords = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codewords)
    return codewords


def by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(sum, i, j) for all pairs of the two arrays' values, the largest sums first."""
    orders = np.argsort(-first), np.argsort(-second)
    firsts, seconds = first[orders[0]].tolist(), second[orders[1]].tolist()
    codes = orders[0].tolist(), orders[1].tolist()
    heap = [(-firsts[0] - seconds[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, codes[0][i], codes[1][j]
        if j + 1 < len(seconds):
            heapq.heappush(heap, (-firsts[i] - seconds[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(firsts):
            heapq.heappush(heap, (-firsts[i + 1] - seconds[0], i + 1, 0))


class _Best:
    """The first ``size`` rows with scores from ``low`` to ``high``: high scores, then small ids."""

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf):
        self.size, self.low, self.high = size, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            order = np.lexsort((ids, -scores))[:self.size]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.size:
                self.low = self.scores[-1]

    def certified(self, bound: float) -> bool:
        """Whether rows that score ``bound`` at most cannot change the result."""
        return bound < self.low


class _Shard:
    """A part of the index in memory: vectors sorted by cell and label."""

    def __init__(self, table: pa.Table, codebook: tuple, scale: int):
        rows, self.codebook = whole_rows(table["embedding"].combine_chunks(), scale), codebook
        first, second = table["first"].to_numpy(), table["second"].to_numpy()
        names, labels = np.unique(np.array(table["label"].to_pylist(), object).astype(str), return_inverse=True)
        order = np.lexsort((labels, second, first))
        self.rows, self.ids, self.labels = rows[order], table["vec_id"].to_numpy()[order], labels[order]
        self.label_codes = {name: code for code, name in enumerate(names.tolist())}
        self.present = np.unique(first), np.unique(second)
        cells = first[order].astype(np.int64) * MOST_CODES + second[order]
        starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        self.cells = dict(zip(cells[starts].tolist(), zip(starts.tolist(), np.append(starts[1:], len(cells)).tolist())))

    def visits(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, start, end) of the shard's cells; no row from there on scores above the bound."""
        bounds = []
        for half, (codewords, radii), present in zip(halves(anchor[None]), self.codebook, self.present):
            length = np.sqrt((half * half).sum())
            reach = length * (radii[present] + 1e-9 * np.sqrt((codewords[present] ** 2).sum(axis=1))) * (1 + 1e-9)
            bounds.append(codewords[present] @ half[0] + reach)
        for bound, i, j in by_bound(*bounds):
            cell = self.cells.get(int(self.present[0][i]) * MOST_CODES + int(self.present[1][j]))
            if cell:
                yield bound, *cell


def _positives(codebooks: dict, scale: int, count: int):
    """Each anchor's best rows of its own label within one shard."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            shard = _Shard(rows, codebooks[rows["size"][0].as_py()], scale)
            queries = whole_rows(anchors["embedding"].combine_chunks(), scale)
            for anchor_id, label, query in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), queries):
                own = shard.label_codes.get(str(label))
                best = _Best(count)
                for bound, start, end in shard.visits(query) if own is not None else ():
                    if best.certified(bound):
                        break
                    low, high = np.searchsorted(shard.labels[start:end], (own, own + 1)) + start
                    ids = shard.ids[low:high]
                    other = ids != anchor_id
                    best.add((shard.rows[low:high] @ query)[other], ids[other])
                found.extend((anchor_id, *row) for row in zip(best.ids.tolist(), best.scores.astype(np.int64).tolist()))
        return pa.table([pa.array(column, pa.int64()) for column in (zip(*found) if found else ([], [], []))],
                        names=["anchor_id", "positive_id", "positive_score"])
    return search


def _negatives(codebooks: dict, scale: int, count: int, low: int, high: int):
    """For each anchor and positive, the best rows of other labels in the positive's window."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            shard = _Shard(rows, codebooks[rows["size"][0].as_py()], scale)
            queries = whole_rows(anchors["embedding"].combine_chunks(), scale)
            for anchor_id, label, scores, query in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
                                                       anchors["positive_scores"].to_pylist(), queries):
                own = shard.label_codes.get(str(label), -1)
                windows = [_Best(count, -(-low * score // 100), high * score // 100) for score in scores]
                open_windows = [window for window in windows if window.low <= window.high]
                for bound, start, end in shard.visits(query):
                    open_windows = [window for window in open_windows if not window.certified(bound)]
                    if not open_windows:
                        break
                    other = shard.labels[start:end] != own
                    cell_scores, ids = (shard.rows[start:end] @ query)[other], shard.ids[start:end][other]
                    for window in open_windows:
                        window.add(cell_scores, ids)
                found.extend((anchor_id, place, *row) for place, window in enumerate(windows)
                             for row in zip(window.ids.tolist(), window.scores.astype(np.int64).tolist()))
        return pa.table([pa.array(column, pa.int64()) for column in (zip(*found) if found else ([], [], [], []))],
                        names=["anchor_id", "place", "negative_id", "negative_score"])
    return search


def build_index(vectors: DataFrame, scale: int) -> tuple[DataFrame, dict]:
    """Every vector with its two codes and its ``shard``, and the codebooks with their radii, by vector length.

    Codewords are fitted on ``SAMPLE_ROWS`` random rows; radii cover all rows.  A shard
    is a run of neighbouring cells with about ``SHARD_ROWS`` vectors, fewer where the
    cluster has more tasks to offer; large cells spread over several.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit("codebook"))).limit(SAMPLE_ROWS).select("size", "embedding").toArrow()
    codes = max(1, min(MOST_CODES, round((vectors.count() / CELL_ROWS) ** 0.5)))
    sizes = sample["size"].to_numpy()
    embeddings = sample["embedding"].combine_chunks()
    codewords = {size: [fit_codewords(half, codes) for half in halves(whole_rows(embeddings.filter(pa.array(sizes == size)), scale))]
                 for size in np.unique(sizes).tolist()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_sizes = batch["size"].to_numpy()
            found = [np.zeros(len(batch_sizes), kind) for kind in (np.int32, np.int32, np.float64, np.float64)]
            for size in np.unique(batch_sizes).tolist():
                at = np.flatnonzero(batch_sizes == size)
                parts = halves(whole_rows(batch["embedding"].take(pa.array(at)), scale))
                for k, (half, words) in enumerate(zip(parts, codewords.get(size) or [np.zeros((1, part.shape[1])) for part in parts])):
                    found[k][at] = code = nearest(half, words)
                    found[k + 2][at] = np.sqrt(((half - words[code]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)],
                                             names=[*batch.schema.names, "first", "second", "first_radius", "second_radius"])

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in vectors.schema)
    encoded = materialize(vectors.mapInArrow(
        encode, f"{kinds}, first int, second int, first_radius double, second_radius double"), "vector-codes")
    cells = (encoded.groupBy("size", "first", "second").agg(
        F.count("*").alias("cell_rows"), F.max("first_radius").alias("first_radius"), F.max("second_radius").alias("second_radius"))
        .orderBy("size", "first", "second").toPandas())
    codebooks = {}
    for size, own in cells.groupby("size"):
        words = codewords.get(size) or [np.zeros((1, size // 2)), np.zeros((1, size - size // 2))]
        codebooks[size] = [(half, own.groupby(name)[f"{name}_radius"].max().reindex(range(len(half)), fill_value=0.0).to_numpy())
                           for name, half in zip(("first", "second"), words)]
    spark = vectors.sparkSession
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_rows = max(1024, min(SHARD_ROWS, int(cells["cell_rows"].sum()) // tasks))
    cells["before"] = cells.groupby("size")["cell_rows"].cumsum() - cells["cell_rows"]
    places = spark.createDataFrame(cells[["size", "first", "second", "cell_rows", "before"]],
                                   "size int, first int, second int, cell_rows long, before long")
    shard = F.expr(f"int((before + pmod(xxhash64(vec_id), cell_rows)) div {shard_rows})")
    return (encoded.join(F.broadcast(places), ["size", "first", "second"]).withColumn("shard", shard)
            .select(*vectors.columns, "first", "second", "shard")), codebooks


def _searched(index: DataFrame, anchors: DataFrame, function: Callable, result: str) -> DataFrame:
    """Run ``function`` on every block of anchors with every shard of vectors as long as theirs."""
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    shards = materialize(index.select("size", "shard").distinct(), "shards")
    asked = anchors.withColumn("block", F.expr(f"int(pmod(xxhash64(vec_id), {blocks}))")).join(shards, "size")
    rows = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["size", "shard", "block"]
    return asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(function, result)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: int = 256) -> DataFrame:
    """Rows of other labels that an anchor scores nearly as high as rows of its own.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    Each row for which ``is_anchor`` holds is an anchor, and its ``positives`` best other
    rows of the same label are its positives.  For each of those, the result lists the
    ``negatives`` best rows of other labels that score from ``low`` to ``high`` % of the
    positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.  A score is the inner product of the vectors
    in fixed point, ``floor(scale * x)``; ties go to the smaller id.

    Rows without id, label or vector, or with a missing or infinite component, take no
    part.  Only vectors of equal length are compared.  Repeated rows are rows of their
    own, but rows with the anchor's id are never its positives; if several anchors share
    an id, the one with the least label and vector is searched.  Scores are exact up to
    2^53.
    """
    finite = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = (vectors.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False)))
              .select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", "is_anchor")
              .where("vec_id is not null and label is not null").where(finite)
              .withColumn("size", F.size("embedding")))
    index, codebooks = build_index(usable, scale)
    anchors = materialize(
        usable.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "size")).alias("row"))
        .select("vec_id", "row.*"), "anchors")
    index = index.drop("is_anchor")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = materialize(
        _searched(index, anchors, _positives(codebooks, scale, positives), "anchor_id long, positive_id long, positive_score long")
        .withColumn("place", F.row_number().over(best) - 1).where(F.col("place") < positives), "positives")
    scores = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "positive_score"))), lambda row: row["positive_score"])
        .alias("positive_scores"))
    hard = _searched(index, materialize(anchors.join(scores, "vec_id"), "scored-anchors"),
                     _negatives(codebooks, scale, negatives, low, high),
                     "anchor_id long, place long, negative_id long, negative_score long")
    first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (hard.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
            .join(found, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
