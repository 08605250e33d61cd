"""Remove text that an earlier document already has, byte for byte.

Ranks of ever longer strings tell which positions start the same string, as in
building a suffix array by prefix doubling: positions are grouped by the rank of a
short string, those whose rank no other document has drop out, and the rest are
ranked again by longer ones until the wanted length is reached.

Every string of ``LENGTH`` bytes is looked up through its synchronising position:
the ``SHORT``-byte string in it with the least hash.  Equal strings synchronise at
the same place, so one position stands for a run of neighbouring strings, and only
one byte in sixteen has to be ranked.  The rounds are:

1. rank of the ``SHORT`` bytes at each synchronising position;
2. for ranks that several documents share, rank of the whole run around it: equal
   runs settle all their strings at once;
3. for the rest, ranks of the ``MIDDLE`` bytes that end or start with the short ones:
   one of the two lies in every string of the run, so a run whose middle ranks no
   other document has drops out;
4. for what is left, at the edges of repeated passages, every string of the run by
   the pair of ranks of its two halves.

A rank is the string's 64-bit hash.  Each task settles repeats among its own
documents first and sends on only the earliest holder of a run, so a passage that a
third of all documents share costs one row per batch, not one per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.rows import release_shuffles, with_row_key
from millrace.llm.words import BLOCK, BYTE_VALUES, INVERSES, POWERS, byte_array, mix
from millrace.session import materialize, ship_with_tasks

ship_with_tasks(__name__)
ship_with_tasks("millrace.llm.words")

LENGTH = 50
SHORT = 20
HALF = LENGTH // 2
GROUP_BYTES = 8 << 20
MIDDLE = (LENGTH + SHORT) // 2
PER_WINDOW = LENGTH - SHORT + 1
PLACE_BITS = np.uint64(20)
PACKED_ROWS = 1 << 16
#: What a task sends of its runs.  The short and middle ranks are cut down to 32
#: and 16 bits: they only decide which runs are looked at further.
RUN_COLUMNS = {"ranks": pa.int32(), "runs": pa.int64(), "middles": pa.int32(), "docs": pa.int64(), "checks": pa.int32(),
               "starts": pa.int32(), "counts": pa.int16()}
RUN_TYPES = ("ranks array<int>, runs array<bigint>, middles array<int>, docs array<bigint>, checks array<int>, "
             "starts array<int>, counts array<smallint>")
SPAN_TYPES = "doc_id bigint, row_check bigint, start bigint, stop bigint, settled boolean"


def string_ranks(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings between ``starts`` and ``stops``."""
    return mix((sums[stops] - sums[starts]) * INVERSES[starts])


def running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * POWERS[:len(data)], out=sums[1:])
    return sums


def synchronised_runs(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(rank, run rank, middle ranks, start, count) of every run of strings in a text:
    ``count`` strings from ``start`` on share a synchronising position."""
    step = BLOCK - LENGTH
    for base in range(0, max(len(data) - LENGTH + 1, 0), step):
        part = data[base:base + step + LENGTH - 1]
        sums = running_sums(part)
        at = np.arange(len(part) - SHORT + 1)
        ranks = string_ranks(sums, at, at + SHORT)
        least = (ranks >> PLACE_BITS << PLACE_BITS) | at.astype(np.uint64)
        width = 1
        while 2 * width <= PER_WINDOW:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = PER_WINDOW - width
        least = np.minimum(least[:-rest], least[rest:]) if rest else least
        place = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        after = np.append(first[1:], len(place))
        run = string_ranks(sums, first, after + LENGTH - 1)
        run = mix(run + mix(((place[first] - first) * 64 + after - first).astype(np.uint64)))
        sync = place[first]
        ending = string_ranks(sums, np.maximum(sync + SHORT - MIDDLE, 0), sync + SHORT) >> np.uint64(48)
        starting = string_ranks(sums, sync, np.minimum(sync + MIDDLE, len(part))) >> np.uint64(48)
        yield ranks[sync], run, (ending << np.uint64(16)) | starting, first + base, after - first


def _order(*keys: np.ndarray) -> np.ndarray:
    """Order by the first key, then the next."""
    return np.lexsort(keys[::-1])


def _first_of_each(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the position of each one's first equal."""
    new = np.append(True, keys[1:] != keys[:-1])
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def _spans(docs, checks, starts, counts, settled: bool) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": docs, "row_check": checks, "start": starts, "stop": starts + counts + LENGTH - 1,
                         "settled": settled})


def _rank_runs(groups: int):
    """Runs of each batch, packed by group of ranks; what the batch settles by
    itself goes along as finished spans in groups of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, check, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2)):
                for ranks, runs, middles, starts, counts in synchronised_runs(byte_array(text.as_py())):
                    found.append((ranks, runs, middles, np.full(len(runs), doc_id), np.full(len(runs), check), starts, counts))
            if not found:
                continue
            yield from _packed(found, groups)
    return run


def _packed(found: list[tuple[np.ndarray, ...]], groups: int) -> Iterator[pa.RecordBatch]:
    """Runs as arrays by group of ranks, for one row per group and batch."""
    ranks, *columns = map(np.concatenate, zip(*found))
    found.clear()
    runs, docs = columns[0], columns[2]
    order = _order(runs, docs)
    later = np.empty(len(runs), bool)
    later[order] = docs[order] > docs[order][_first_of_each(runs[order])]
    group = np.where(later, groups, (ranks >> np.uint64(40)) % np.uint64(groups)).astype(np.int64)
    columns = [(ranks & np.uint64(0xFFFFFFFF)).astype(np.uint32), *columns]
    order = np.argsort(group, kind="stable")
    limits = np.searchsorted(group[order], np.arange(groups + 2))
    for one in np.flatnonzero(np.diff(limits)):
        for low in range(limits[one], limits[one + 1], PACKED_ROWS):
            part = order[low:min(low + PACKED_ROWS, limits[one + 1])]
            key = int(one) if one < groups else groups + int(docs[part[0]]) % groups
            packed = [pa.array([_narrow(column[part], kind)], pa.list_(kind))
                      for column, kind in zip(columns, RUN_COLUMNS.values())]
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), *packed], ["key", *RUN_COLUMNS])


def _narrow(values: np.ndarray, kind: pa.DataType) -> np.ndarray:
    """The lowest bytes of whole numbers, as the signed type of that size."""
    return values.astype(np.dtype(f"int{kind.bit_width}"))


def _shared(values: np.ndarray, ranks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether another document has the same value under the same rank."""
    order = _order(ranks, values, docs)
    new = np.append(True, (ranks[order][1:] != ranks[order][:-1]) | (values[order][1:] != values[order][:-1]))
    at = np.flatnonzero(new)
    several = np.minimum.reduceat(docs[order], at) < np.maximum.reduceat(docs[order], at)
    shared = np.empty(len(values), bool)
    shared[order] = several[np.cumsum(new) - 1]
    return shared


def _settle_runs(groups: int):
    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ranks, runs, middles, docs, checks, starts, counts = (np.concatenate(rows[name].to_list()) for name in RUN_COLUMNS)
        starts, counts = starts.astype(np.int64), counts.astype(np.int64)
        if key[0] >= groups:
            return _spans(docs, checks, starts, counts, True)
        order = _order(runs, docs)
        ranks, runs, middles, docs, checks, starts, counts = (
            x[order] for x in (ranks, runs, middles, docs, checks, starts, counts))
        later = docs > docs[_first_of_each(runs)]
        settled = _spans(*(x[later] for x in (docs, checks, starts, counts)), True)
        ranks, middles, docs, checks, starts, counts = (x[~later] for x in (ranks, middles, docs, checks, starts, counts))
        if not len(docs):
            return settled
        open_ = _shared(middles >> 16, ranks, docs) | _shared(middles & 0xFFFF, ranks, docs)
        return pd.concat([settled, _spans(*(x[open_] for x in (docs, checks, starts, counts)), False)])
    return settle


def _rank_strings(groups: int):
    """Every string of the open runs, ranked by the ranks of its two halves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, check, text, runs in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2),
                                                 batch.column(3).to_pylist()):
                data = byte_array(text.as_py())
                for low, high in merged(np.array([(r["start"], r["stop"]) for r in runs], np.int64)):
                    for start in range(low, high - LENGTH + 1, BLOCK - LENGTH):
                        part = data[start:min(high, start + BLOCK - 1)]
                        sums, at = running_sums(part), np.arange(len(part) - LENGTH + 1)
                        pairs = mix(string_ranks(sums, at, at + HALF) + mix(string_ranks(sums, at + HALF, at + LENGTH)))
                        found.append((pairs, pairs, np.zeros(len(at), np.int64), np.full(len(at), doc_id),
                                      np.full(len(at), check), at + start, np.ones(len(at), np.int64)))
            if found:
                yield from _packed(found, groups)
    return run


def merged(spans: np.ndarray, touching: bool = True) -> list[tuple[int, int]]:
    """Spans as few disjoint ones, sorted; ``touching`` ones become one."""
    if not len(spans):
        return []
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1] - (0 if touching else 1))
    first = np.flatnonzero(new)
    return list(zip(spans[first, 0].tolist(), reach[np.append(first[1:], len(spans)) - 1].tolist()))


def repeated_spans(docs: DataFrame, groups: int | None = None) -> DataFrame:
    """(``doc_id``, ``row_check``, ``start``, ``stop``): bytes covered by strings of
    ``LENGTH`` bytes that also start in a document with a smaller id."""
    texts = (with_row_key(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"))
             .where(f"doc_id is not null and octet_length(text) >= {LENGTH}")
             .select("doc_id", F.col("row_check").cast("bigint").alias("row_check"), "text"))
    if groups is None:
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        groups = max(size // GROUP_BYTES, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spans = settled_runs(texts, groups)
    release_shuffles(docs.sparkSession)
    edges = edge_strings(texts, spans, groups)
    release_shuffles(docs.sparkSession)
    return spans.where("settled").drop("settled").unionByName(edges)


def settled_runs(texts: DataFrame, groups: int) -> DataFrame:
    """Runs that an earlier document has as a whole, and those still open."""
    packed = texts.mapInArrow(_rank_runs(groups), f"key bigint, {RUN_TYPES}")
    return materialize(packed.groupBy("key").applyInPandas(_settle_runs(groups), SPAN_TYPES), "repeated-runs")


def edge_strings(texts: DataFrame, spans: DataFrame, groups: int) -> DataFrame:
    """Strings of open runs that also start in an earlier document."""
    open_runs = (spans.where("not settled").groupBy("doc_id", "row_check")
                 .agg(F.collect_list(F.struct("start", "stop")).alias("runs")))
    packed = (texts.join(open_runs, ["doc_id", "row_check"]).select("doc_id", "row_check", "text", "runs")
              .mapInArrow(_rank_strings(groups), f"key bigint, {RUN_TYPES}"))
    return materialize(packed.groupBy("key").applyInPandas(_settle_runs(groups), SPAN_TYPES)
                       .where("settled").drop("settled"), "edge-strings")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode("utf-8")
            found = spans.as_py() or []
            cuts = merged(np.array([(s["start"], s["stop"]) for s in found], np.int64))
            kept, last = [], 0
            for start, stop in cuts:
                kept.append(data[last:start])
                last = stop
            kept = b"".join([*kept, data[last:]])
            rows.append((len(data), len(data) - len(kept), len(cuts), kept))
        sizes, removed, counts, kept = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64()),
             pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs of
    bytes), the bytes ``kept`` and their ``kept_sha256``.

    A NULL text is empty.  Rows that share an id do not count as earlier than one
    another, and rows without an id neither lose text nor take it from others.
    """
    spans = (repeated_spans(docs).groupBy("doc_id", "row_check")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    rows = (with_row_key(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"))
            .withColumn("row_check", F.col("row_check").cast("bigint")))
    return (rows.join(spans, ["doc_id", "row_check"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_without, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, "
                                  "kept_sha256 string"))
