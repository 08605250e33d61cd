"""Quality classifier by importance resampling.

Two generative models over n-grams, one of the target text (labelled good
documents) and one of the whole raw corpus, give every document an importance
weight: the log of how much likelier its text is as target text.
Documents are then drawn without replacement by Gumbel top-k: each weight gets
reproducible Gumbel noise and the largest perturbed weights win.

N-grams are words, word beginnings and word pairs, each counted by its hash in a
table that grows with the corpus.  Hashes get a bit longer whenever the corpus
doubles, so that at any size less than one n-gram in a thousand shares another's
count.  The table is dealt by kind and hash range.  Documents travel in chunks: a chunk asks each
range once for the n-grams it has and gets their log ratios back, so neither the
driver nor any task needs the whole table.

A document's log weight is the lower of two readings, both in nats on the scale
of the first:

* its least target-like passage of ``PASSAGE_WORDS`` words, which finds text
  that is broken throughout or in one part;
* its unlikely words and beginnings against the square root of its length,
  which finds single bad words strewn through otherwise normal text.

An empty or NULL text has weight 0 on both readings, the weight of text that
says nothing for or against it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.rows import release_shuffles
from millrace.llm.words import (
    FOLDED_VALUES, POSITION_FACTORS, byte_array, mix, window_hashes, word_bounds, word_hashes,
)
from millrace.session import discard, materialize, ship_with_tasks

ship_with_tasks(__name__)
ship_with_tasks("millrace.llm.words")

KINDS = 3
CHUNK_BYTES = 12 << 20
RANGE_BYTES = 32 << 20
LEAST_RANGE_BITS = 6
SPARE_BITS = 10
SLICES = 3
RATIO_STEPS = 64
BEGINNING_BYTES = 7
PASSAGE_WORDS = 25
EVIDENCE = 3.0
MILD = 0.5


class ImportanceModel(NamedTuple):
    """Table of n-gram counts by hashes of ``hash_bits``, in ``2 ** range_bits``
    ranges a kind, the good documents' share of all n-grams, and the readings of
    good documents at the calibrated share of losses."""

    counts: DataFrame
    hash_bits: int
    range_bits: int
    good_share: float
    passage_cut: float = 0.0
    strewn_cut: float = 0.0


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's words, word beginnings and word pairs."""
    data = byte_array(text)
    starts, ends = word_bounds(data)
    words = word_hashes(data)
    beginnings = np.zeros(len(starts), np.uint64)
    for offset in range(BEGINNING_BYTES if len(starts) else 0):
        at = np.minimum(starts + offset, len(data) - 1)
        beginnings += np.where(starts + offset < ends, FOLDED_VALUES[data[at]] * POSITION_FACTORS[offset], 0)
    return words, mix(beginnings), window_hashes(words, 2) if len(words) > 1 else words[:0]


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal weight side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    count, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], decompressed_size=count * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, count).T).view(kind).ravel()


def _packed_hashes(ascending: np.ndarray) -> bytes:
    return _packed(np.diff(ascending, prepend=np.uint64(0)))


def _unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _ranges(kind: int, ascending: np.ndarray, hash_bits: int, range_bits: int) -> Iterator[tuple[int, slice]]:
    """Number and place of every hash range that has n-grams of a kind."""
    firsts = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(hash_bits - range_bits)
    bounds = [*np.searchsorted(ascending, firsts).tolist(), len(ascending)]
    for number, (start, end) in enumerate(zip(bounds, bounds[1:])):
        if start < end:
            yield (kind << range_bits) + number, slice(start, end)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The rows in lists of about ``CHUNK_BYTES``."""
    chunk, size = [], 0
    for batch in batches:
        rows = max(1, batch.num_rows // (1 + batch.nbytes // (2 * CHUNK_BYTES)))
        for start in range(0, batch.num_rows, rows):
            chunk.append(batch.slice(start, rows))
            size += chunk[-1].nbytes
            if size >= CHUNK_BYTES:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _by_kind(texts: Iterable[str | None], hash_bits: int) -> Iterator[tuple[np.ndarray, list[int]]]:
    """All texts' n-grams of one kind after another, and how many each text has.

    What has been handed out is not kept, as a chunk's n-grams take much memory.
    """
    kinds = [[] for _ in range(KINDS)]
    for text in texts:
        for found, hashes in zip(kinds, ngrams(text)):
            found.append(hashes >> np.uint64(64 - hash_bits))
    while kinds:
        found = kinds.pop(0)
        sizes, found = [len(x) for x in found], _joined(found)
        yield found, sizes


def _count_ngrams(labelled_good: np.ndarray, hash_bits: int, range_bits: int):
    """N-gram counts of each chunk: all of its documents, and the good ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            is_good = []
            for batch in chunk:
                ids = batch.column(0)
                is_good += (np.isin(ids.fill_null(0).to_numpy(zero_copy_only=False), labelled_good)
                            & ids.is_valid().to_numpy(zero_copy_only=False)).tolist()
            for kind, (found, sizes) in enumerate(_by_kind((text.as_py() for batch in chunk for text in batch.column(1)), hash_bits)):
                good_hashes, times = np.unique(found[np.repeat(is_good, sizes)], return_counts=True)
                hashes, raw = np.unique(found, return_counts=True)
                good = np.zeros(len(hashes), np.int64)
                good[np.searchsorted(hashes, good_hashes)] = times
                rows = [(number, _packed_hashes(hashes[at]), _packed(raw[at]), _packed(good[at]))
                        for number, at in _ranges(kind, hashes, hash_bits, range_bits)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, y) for x, y in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
                        ["hash_range", "hashes", "raw", "good"])
    return count


def _add_counts(key: tuple, rows: pa.Table) -> pa.Table:
    """Counts of one hash range.  N-grams that occur once, and not in good
    documents, are left out: that is what a missing one means."""
    hashes = np.concatenate([_unpacked_hashes(x.as_py()) for x in rows["hashes"]])
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    raw, good = (np.add.reduceat(np.concatenate([_unpacked(x.as_py(), np.int64) for x in rows[name]])[order], first)
                 for name in ("raw", "good"))
    told = (raw > 1) | (good > 0)
    return pa.table({
        "hash_range": pa.array([key[0].as_py()], pa.int32()), "hashes": [_packed_hashes(hashes[first][told])],
        "raw": [_packed(raw[told])], "good": [_packed(good[told])],
        "all_raw": [int(raw.sum())], "all_good": [int(good.sum())]})


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as stream:
            for batch in chunk:
                stream.write_batch(batch)
        yield pa.RecordBatch.from_pydict({"chunk": [uuid.uuid4().hex], "docs": [sink.getvalue().to_pybytes()]})


def _ask(hash_bits: int, range_bits: int):
    """Each chunk's distinct n-grams by hash range."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, docs in zip(batch.column(0), batch.column(1)):
                texts = pa.ipc.open_stream(docs.as_buffer()).read_all()["text"]
                for kind, (found, _) in enumerate(_by_kind((text.as_py() for text in texts), hash_bits)):
                    hashes = np.unique(found)
                    rows = [(number, _packed_hashes(hashes[at])) for number, at in _ranges(kind, hashes, hash_bits, range_bits)]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([x[0] for x in rows], pa.int32()), pa.array([chunk.as_py()] * len(rows)),
                             pa.array([x[1] for x in rows], pa.binary())], ["hash_range", "chunk", "hashes"])
    return ask


def _answer(good_share: float):
    """Log ratios of the n-grams that each chunk asks one hash range for, in steps of 1 / ``RATIO_STEPS``."""
    def answer(key: tuple, asked: pa.Table, counts: pa.Table) -> pa.Table:
        known, ratios = np.zeros(0, np.uint64), np.zeros(0, np.float32)
        once = np.float32(np.log(EVIDENCE / (good_share + EVIDENCE)))
        if counts.num_rows:
            known = _unpacked_hashes(counts["hashes"][0].as_py())
            raw, good = (_unpacked(counts[name][0].as_py(), np.int64) for name in ("raw", "good"))
            ratios = np.log((good + EVIDENCE) / (raw * good_share + EVIDENCE)).astype(np.float32)
        known, ratios = np.append(known, np.uint64(0)), np.append(ratios, once)
        answers = []
        for row in asked["hashes"]:
            hashes = _unpacked_hashes(row.as_py())
            at = np.searchsorted(known[:-1], hashes)
            found = np.where(known[at] == hashes, ratios[at], once)
            answers.append(_packed(np.rint(found * RATIO_STEPS).astype(np.int16)))
        return pa.table({"chunk": asked["chunk"], "hash_range": asked["hash_range"], "ratios": pa.array(answers, pa.binary())})
    return answer


def readings(words: np.ndarray, beginnings: np.ndarray, pairs: np.ndarray) -> tuple[float, float]:
    """Log ratio of the worst passage, and of unlikely words per root length,
    from the log ratios of a text's n-grams."""
    if not len(words):
        return 0.0, 0.0
    begin = beginnings.astype(np.float64)
    every = words + begin
    every[1:] += pairs
    if len(every) > PASSAGE_WORDS:
        sums = np.concatenate(([0.0], np.cumsum(every)))
        passage = (sums[PASSAGE_WORDS:] - sums[:-PASSAGE_WORDS]).min()
    else:
        passage = every.sum()
    strewn = np.minimum(begin + MILD, 0).sum() / np.sqrt(len(begin))
    return float(passage), float(strewn)


def _add_readings(hash_bits: int, range_bits: int):
    def add(key: tuple, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        docs = pa.ipc.open_stream(chunk["docs"][0].as_buffer()).read_all()
        answers = answers.sort_by("hash_range")
        kinds = answers["hash_range"].to_numpy() >> range_bits
        by_text = []
        for kind, (found, sizes) in enumerate(_by_kind((text.as_py() for text in docs["text"]), hash_bits)):
            _, place = np.unique(found, return_inverse=True)
            told = [_unpacked(answers["ratios"][int(i)].as_py(), np.int16) for i in np.flatnonzero(kinds == kind)]
            ratios = np.concatenate([np.zeros(0, np.float32), *told])[place] / np.float32(RATIO_STEPS)
            by_text.append(np.split(ratios, np.cumsum(sizes)[:-1]))
        both = np.array([readings(*x) for x in zip(*by_text)]).reshape(-1, 2)
        return (docs.append_column("passage_reading", pa.array(both[:, 0]))
                .append_column("strewn_reading", pa.array(both[:, 1])))
    return add


def _with_readings(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """``docs`` with both readings.

    Chunks, questions and answers are large, so all documents are dealt into
    ``SLICES``, and each slice leaves only its result on disk.
    """
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    found = []
    for number in range(SLICES):
        part = docs.where(F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(SLICES)) == number)
        chunks = materialize(part.mapInArrow(_pack_chunks, "chunk string, docs binary"), "text-chunks")
        asked = chunks.mapInArrow(_ask(model.hash_bits, model.range_bits), "hash_range int, chunk string, hashes binary")
        answers = materialize(asked.groupBy("hash_range").cogroup(model.counts.groupBy("hash_range")).applyInArrow(
            _answer(model.good_share), "chunk string, hash_range int, ratios binary"), "ngram-ratios")
        release_shuffles(docs.sparkSession)
        found.append(materialize(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
            _add_readings(model.hash_bits, model.range_bits), f"{types}, passage_reading double, strewn_reading double"), "readings"))
        discard(chunks, answers)
        release_shuffles(docs.sparkSession)
    return reduce(DataFrame.unionByName, found)


def _some(labels: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` document ids, chosen by hash."""
    ids = labels.select("doc_id").where("doc_id is not null").distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return np.array([r[0] for r in chosen.collect()], np.int64)


def count_ngrams(texts: DataFrame, labelled_good: np.ndarray) -> ImportanceModel:
    """Count the n-grams of ``doc_id`` and ``text`` rows, without calibration."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = max(LEAST_RANGE_BITS, (size // RANGE_BYTES).bit_length())
    hash_bits = min(64, SPARE_BITS + max(size, 1 << 20).bit_length())
    counts = materialize(
        texts.mapInArrow(_count_ngrams(labelled_good, hash_bits, range_bits), "hash_range int, hashes binary, raw binary, good binary")
        .groupBy("hash_range").applyInArrow(
            _add_counts, "hash_range int, hashes binary, raw binary, good binary, all_raw long, all_good long"),
        "ngram-counts")
    release_shuffles(texts.sparkSession)
    raw, good = counts.agg(F.sum("all_raw"), F.sum("all_good")).first()
    return ImportanceModel(counts.drop("all_raw", "all_good"), hash_bits, range_bits, (good or 0) / max(raw or 0, 1))


def fit(docs: DataFrame, labels: DataFrame, labelled_rows: int = 100_000,
        calibration_rows: int = 10_000, loss: float = 0.002) -> ImportanceModel:
    """Count n-grams over every document and calibrate on good ones.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; good documents are
    those of quality 1 that are not toxic.  At most ``labelled_rows`` of them
    make the target model, and at most ``calibration_rows`` of the rest (of all,
    if too few are left) fix the readings that only ``loss`` of them fall below.
    """
    good = _some(labels.where("quality = 1 and coalesce(toxic, 0) = 0"), labelled_rows + calibration_rows)
    held = good[::max(2, -(-len(good) // calibration_rows))] if len(good) > 1 else good
    target = np.setdiff1d(good, held) if len(good) > 1 else good
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    model = count_ngrams(texts, target)
    held_ids = docs.sparkSession.createDataFrame([(int(i),) for i in held], "doc_id long")
    known = _with_readings(texts.join(F.broadcast(held_ids), "doc_id", "left_semi"), model).agg(
        F.percentile_approx("passage_reading", loss, 10_000), F.percentile_approx("strewn_reading", loss, 10_000)).first()
    return model._replace(passage_cut=min(known[0] or 0.0, -1e-3), strewn_cut=min(known[1] or 0.0, -1e-3))


def score(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """``docs`` with ``log_weight``; all of its own columns are kept."""
    same_scale = F.lit(model.passage_cut / model.strewn_cut)
    return (_with_readings(docs, model)
            .withColumn("log_weight", F.least("passage_reading", F.col("strewn_reading") * same_scale))
            .drop("passage_reading", "strewn_reading"))


def gumbel_key(log_weight: Column, row_id: Column, temperature: float = 0.1, seed: int = 17) -> Column:
    """The perturbed weight: the same for a row in every run and partitioning."""
    uniform = (F.shiftrightunsigned(F.xxhash64(row_id, F.lit(seed)), 11).cast("double") + 0.5) / F.lit(2.0 ** 53)
    return log_weight - F.lit(temperature) * F.log(-F.log(uniform))


def draw(scored: DataFrame, rows: int, key: str = "sample_key") -> DataFrame:
    """The ``rows`` rows with the largest keys, without a global sort.

    Counts per narrow range of keys find the range that holds the last place;
    only that range is ordered.  Equal keys go to the smaller ``doc_id``.
    """
    step = F.floor(F.greatest(F.least(F.col(key), F.lit(1e6)), F.lit(-1e6)) * 32)
    left, cut = rows, None
    for found in scored.groupBy(step.alias("step")).count().orderBy(F.desc("step")).toLocalIterator():
        if found["count"] >= left:
            cut = found["step"]
            break
        left -= found["count"]
    if cut is None:
        return scored
    last = scored.where(step == cut).orderBy(F.desc(key), "doc_id").limit(left)
    return scored.where(step > cut).unionByName(last)


def classify(docs: DataFrame, model: ImportanceModel, temperature: float = 0.1) -> DataFrame:
    """``docs`` with ``log_weight``, ``sample_key`` and ``selected``.

    The sample takes as many documents as have a perturbed weight of at least
    the calibrated reading of good documents, so good documents stay and text
    unlike the target goes, whatever share of the corpus it is.
    """
    return (score(docs, model)
            .withColumn("sample_key", gumbel_key(F.col("log_weight"), F.col("doc_id"), temperature))
            .withColumn("selected", F.col("sample_key") >= F.lit(model.passage_cut)))
