"""Best-fit packing of tokenised documents into fixed-length sequences.

Only document lengths matter for a packing, and they are bounded by the
sequence length, so the search works on a histogram of at most ``capacity``
lengths however large the corpus is.  It fills one sequence after another by
bin completion: around the largest length left it enumerates the undominated
fillings and keeps the one that wastes least, starting from the best-fit
filling as incumbent; a filling is repeated as often as its lengths allow.
Tasks then look up the place of each piece by its number within its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.rows import map_texts
from millrace.llm.tokens import default_vocabulary, encode
from millrace.session import materialize, ship_with_tasks

ship_with_tasks(__name__)
ship_with_tasks("millrace.llm.tokens")

SEARCH_STEPS = 2_000
NUMBERING_GROUPS = 128


class Slot(NamedTuple):
    """Pieces ``first`` to ``first + count - 1`` of one length, one per sequence
    from ``sequence`` on, all at the same ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def best_fit_filling(room: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """Always the longest length that still fits."""
    filling: list[int] = []
    used: Counter = Counter()
    at = bisect_right(lengths, room) - 1
    while at >= 0 and room:
        length = lengths[at]
        take = min(room // length, left[length] - used[length])
        filling += [length] * take
        used[length] += take
        room -= take * length
        at = min(at - 1, bisect_right(lengths, room) - 1)
    return filling


def complete(room: int, lengths: list[int], left: dict[int, int], allowed_waste: int = 0) -> list[int]:
    """The filling of ``room`` with least waste, by branch and bound.

    Branches take lengths in falling order.  A filling that leaves room for a
    length still at hand is dominated and never returned; a branch ends once
    everything left could not beat the incumbent.  The search stops at a waste
    of at most ``allowed_waste`` or after ``SEARCH_STEPS`` branches, then the
    incumbent, at worst the best-fit filling, stands.
    """
    best = best_fit_filling(room, lengths, left)
    best_waste = room - sum(best)
    steps = 0
    smallest = lengths[0] if lengths else room + 1
    stack = [(room, len(lengths) - 1, ())]
    while stack and best_waste > allowed_waste and steps < SEARCH_STEPS:
        gap, top, taken = stack.pop()
        steps += 1
        at = min(top, bisect_right(lengths, gap) - 1)
        if at < 0 or gap < smallest:
            if gap < best_waste:
                best, best_waste = list(taken), gap
            continue
        length = lengths[at]
        used = taken.count(length)
        if at > 0:
            stack.append((gap, at - 1, taken))
        elif gap < best_waste:
            best, best_waste = list(taken), gap
        if used < left[length]:
            stack.append((gap - length, at, (*taken, length)))
    return best


def plan(histogram: dict[int, int], capacity: int) -> list[Slot]:
    """Where every piece goes, from the number of pieces of each length.

    The plain best-fit packing is the incumbent: bin completion replaces it only
    with fewer sequences.
    """
    return min((fill_all(histogram, capacity, fill) for fill in (best_fit_filling, complete)),
               key=lambda slots: max((slot.sequence + slot.count for slot in slots), default=0))


def fill_all(histogram: dict[int, int], capacity: int, fill) -> list[Slot]:
    """Fill sequences one after another, each around the largest length left."""
    left = {length: count for length, count in histogram.items() if count}
    lengths = sorted(left)
    placed: Counter = Counter()
    slots, sequence = [], 0
    total = sum(length * count for length, count in left.items())
    spare = -total % capacity
    while lengths:
        largest = lengths[-1]
        left[largest] -= 1
        rest = lengths if left[largest] else lengths[:-1]
        filling = Counter([largest, *fill(capacity - largest, rest, left)])
        left[largest] += 1
        repeat = min(left[length] // count for length, count in filling.items())
        waste = capacity - sum(length * count for length, count in filling.items())
        if waste > 0 and repeat > 1 and waste * repeat > spare:
            repeat = max(1, repeat // 2)
        offset = 0
        for length in sorted(filling, reverse=True):
            for _ in range(filling[length]):
                slots.append(Slot(length, placed[length], repeat, sequence, offset))
                placed[length] += repeat
                left[length] -= repeat
                offset += length
        sequence += repeat
        lengths = [length for length in lengths if left[length]]
    return slots


def _cut(vocabulary: str, capacity: int, end_id: int, with_ids: bool):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.array([*encode(text, vocabulary), end_id], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                if len(ids) <= capacity:
                    cuts = [0, len(ids)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part.tobytes()),
                                 *([part.astype(np.int64)] if with_ids else [])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
            yield pd.DataFrame(rows, columns=names)
    return run


def token_pieces(docs: DataFrame, capacity: int = 1024, end_id: int = 2,
                 vocabulary: str | None = None, with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, each text closed by ``end_id``.

    Only longer documents are cut: into full pieces, behind a first piece that
    takes the remainder.  A NULL text is an empty one.
    """
    return map_texts(docs, _cut(vocabulary or default_vocabulary(), capacity, end_id, with_ids),
                     f"piece int, start long, length long, ids_crc32 long{', ids array<long>' if with_ids else ''}")


def number_within_length(pieces: DataFrame) -> DataFrame:
    """Add ``number``, counting from 0 within each length.

    A length can hold a third of all pieces, so each is numbered in
    ``NUMBERING_GROUPS`` groups that start where the ones before them end.
    """
    order = [F.col(name) for name in ("doc_id", "piece", "start", "ids_crc32")]
    grouped = pieces.withColumn("numbering_group", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_GROUPS)))
    before = Window.partitionBy("length").orderBy("numbering_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (grouped.groupBy("length", "numbering_group").count()
              .withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    inside = Window.partitionBy("length", "numbering_group").orderBy(*order)
    return (grouped.withColumn("position", F.row_number().over(inside) - 1)
            .join(firsts, ["length", "numbering_group"])
            .withColumn("number", F.col("first") + F.col("position"))
            .drop("numbering_group", "first", "position"))


def _place(slots: np.ndarray):
    keys = (slots[:, 0] << 44) + slots[:, 1]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            number = frame["number"].to_numpy()
            at = np.searchsorted(keys, (frame["length"].to_numpy() << 44) + number, side="right") - 1
            yield frame.drop(columns="number").assign(
                sequence_id=slots[at, 3] + number - slots[at, 1], offset=slots[at, 4])
    return run


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and gapless ``offset``.

    ``pieces`` are written once below the checkpoint folder, so texts are
    tokenised once and a lost executor costs a reread.
    """
    pieces = materialize(pieces, "token-pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = np.array(sorted(plan(histogram, capacity)), np.int64).reshape(-1, 5)
    numbered = number_within_length(pieces)
    kind = pieces.schema["doc_id"].dataType
    numbered = numbered.withColumn("doc_id", F.col("doc_id").cast("string")).select(*pieces.columns, "number")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "number")
    placed = numbered.mapInPandas(_place(slots), f"{types}, sequence_id long, offset long")
    return placed.withColumn("doc_id", F.col("doc_id").cast(kind))


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with its token ids; needs pieces made ``with_ids``."""
    return (packed.groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids")))
