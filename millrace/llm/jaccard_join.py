"""Link documents whose sets of word n-grams are nearly the same, and group them.

Two sets with a Jaccard similarity of at least ``t`` differ in at most
``(a + b)(1 - t) / (1 + t)`` n-grams.  Each set is hashed into a parity sketch:
every n-gram flips bits of it, so the Hamming distance of two sketches is never
more than the number of n-grams in which the sets differ.  Cut into more segments
than sets of a size band can differ in, the sketches of a similar pair agree in at
least one segment: a join on segments finds every pair, and the sets decide.

There are more segments than that, so similar sets agree in several.  Each set leaves
out its commonest segments, one fewer than it must share: two similar sets still meet in
the rarest segment they have in common, and a phrase that very many texts use brings
none of them together.

A segment is a sparse stretch of the sketch, held as the XOR of its n-grams' codes.
Documents with equal sets are one node.  Within a segment's bucket, every member is
first compared with the least one; only pairs that this leaves in different
components are looked at further, if their short sketches allow it.  Large groups
of copies thus cost one comparison per member, and no link is lost.  Before sets are
compared, long sketches, with about a bit per n-gram, rule out unrelated long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.rows import release_shuffles
from millrace.llm.words import byte_array, mix, window_hashes, word_hashes
from millrace.session import discard, materialize, ship_with_tasks

ship_with_tasks(__name__)
ship_with_tasks("millrace.llm.words")

SKETCH_LONGS = 4
KEY_SLICES = 4

_bands: dict[int, tuple] = {}


def bands(percent: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Lower limits of the size bands, and (differences, segments, least n-grams)
    of the scheme for pairs whose larger set lies in each band.

    A band reaches at least as far as similar sizes do, so partners are in the
    same band or the next.  There are more segments than differences: enough to leave
    out nearly all segments with fewer than the least n-grams.
    """
    if percent in _bands:
        return _bands[percent]
    lower, schemes = [1], []
    spare = 0.1 if percent >= 85 else 0.25
    while lower[-1] < 1 << 33:
        lower.append(max(lower[-1] * 100 // percent, lower[-1] * 5 // 4) + 1)
    for upper in lower[1:]:
        differences = 2 * (upper - 1) * (100 - percent) // (100 + percent)
        segments = differences + 2 + int(differences * spare) if differences else 1
        mean, chance, least = 0.8 * upper / segments, 0.0, 1
        term = exp(-min(mean, 700))
        while chance + term < 0.9 * spare / (1 + spare) and least < 5:
            chance += term
            term *= mean / least
            least += 1
        schemes.append((differences, segments, max(1, least - 1)))
    _bands[percent] = np.array(lower, np.int64), schemes
    return _bands[percent]


def segment_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Join keys of one set, and how many of its even and of its odd keys it can do without.

    The keys are its segments under the schemes of its band and, if it can have a larger
    partner there, of the next band; a key is odd if its scheme's number is.  Thin
    segments are left out here, the thinnest first, as far as the scheme allows.
    """
    lower, schemes = bands(percent)
    band = int(np.searchsorted(lower, len(grams), side="right")) - 1
    codes, places = mix(grams + np.uint64(0x632BE59BD9B4E019)), mix(grams ^ np.uint64(0xA0761D6478BD642F))
    keys, spare = [], [0, 0]
    for scheme in (band, band + 1):
        if scheme > band and len(grams) * 100 < percent * int(lower[scheme]):
            continue
        differences, segments, least = schemes[scheme]
        segment = (places % np.uint64(segments)).astype(np.uint32 if segments > 65_535 else np.uint16)
        order = np.argsort(segment, kind="stable")
        sizes = np.bincount(segment, minlength=segments)
        filled = np.flatnonzero(sizes)
        values = np.zeros(segments, np.uint64)
        values[filled] = np.bitwise_xor.reduceat(codes[order], (np.cumsum(sizes) - sizes)[filled])
        thin = np.flatnonzero(sizes < least)
        left_out = thin[np.argsort(sizes[thin], kind="stable")][:segments - differences - 1]
        spare[scheme & 1] = segments - differences - 1 - len(left_out)
        used = np.delete(np.arange(segments), left_out)
        hashes = mix(values[used] ^ mix(used.astype(np.uint64) + np.uint64(scheme << 40)))
        keys.append(hashes >> np.uint64(1) << np.uint64(1) | np.uint64(scheme & 1))
    return np.concatenate(keys), spare


def _describe(gram_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                grams = np.unique(window_hashes(word_hashes(byte_array(text.as_py())), gram_words))
                bits = np.zeros(SKETCH_LONGS * 64, np.uint8)
                if len(grams):
                    bits = (np.bincount((mix(grams) >> np.uint64(56)).astype(np.int64), minlength=256) & 1).astype(np.uint8)
                keys, spare = segment_keys(grams, percent) if len(grams) else (grams, [0, 0])
                codes = mix(grams ^ np.uint64(0x8EBC6AF09C88C6E3))
                rows.append((len(grams), int(np.sum(grams, dtype=np.uint64).view(np.int64)),
                             int(np.sum(codes, dtype=np.uint64).view(np.int64)),
                             np.packbits(bits).view(np.int64), long_sketch(grams), keys.view(np.int64), spare))
            sizes, first, second, sketches, long_sketches, keys, spare = zip(*rows) if rows else ((),) * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(long_sketches, pa.list_(pa.int64())),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(spare, pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "set_hash", "set_check", "sketch", "long_sketch", "keys", "spare"])
    return run


def long_sketch(grams: np.ndarray) -> np.ndarray:
    """Parity sketch with one to two bits per n-gram, 256 at least, as 64-bit numbers.

    The number of bits is a power of two, so halves laid over each other are the
    sketch of half the length.
    """
    bits = max(256, 1 << len(grams).bit_length())
    places = (mix(grams + np.uint64(0x5851F42D4C957F2D)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def _gram_sets(gram_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(window_hashes(word_hashes(byte_array(text.as_py())), gram_words)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([grams.view(np.int64) for grams in sets], pa.list_(pa.int64()))], ["node", "grams"])
    return run


def long_sketches_allow(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose long sketches differ in no more bits than similar sets can."""
    left, right = (sets.select(F.col("node").alias(side), F.col("n_grams").alias(f"{side}_size"),
                               F.col("long_sketch").alias(f"{side}_sketch")) for side in "xy")
    shorter = F.least(F.size("x_sketch"), F.size("y_sketch"))

    def folded(sketch: str) -> Column:
        halves = F.slice(sketch, F.lit(1), shorter), F.slice(sketch, shorter + 1, shorter)
        return F.when(F.size(sketch) > shorter, F.zip_with(*halves, lambda one, other: one.bitwiseXOR(other))).otherwise(F.col(sketch))
    differing = F.aggregate(F.zip_with(folded("x_sketch"), folded("y_sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, bits: total + bits)
    return (pairs.join(left, "x").join(right, "y")
            .where(differing.cast("bigint") * (100 + percent) <= (F.col("x_size") + F.col("y_size")) * (100 - percent))
            .select("x", "y"))


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``x``, ``y``) whose sets have at least ``percent`` % in common."""
    left, right = (sets.select(F.col("node").alias(side), F.col("grams").alias(f"{side}_grams")) for side in "xy")
    common = F.size(F.array_intersect("x_grams", "y_grams")).cast("bigint")
    union = F.size("x_grams") + F.size("y_grams") - common
    return pairs.join(left, "x").join(right, "y").where(100 * common >= percent * union).select("x", "y")


def sketch_distance(left: Column, right: Column) -> Column:
    """Bits in which two short sketches differ: never more than the sets differ in."""
    return sum((F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_LONGS)), F.lit(0))


def may_be_similar(percent: int) -> Column:
    """Whether the sizes and sketches of a node and an ``other_`` one allow the similarity."""
    sizes = F.col("n_shingles") + F.col("other_n_shingles")
    return ((F.least("n_shingles", "other_n_shingles") * 100 >= percent * F.greatest("n_shingles", "other_n_shingles"))
            & (sketch_distance(F.col("sketch"), F.col("other_sketch")) * (100 + percent) <= sizes * (100 - percent)))


def star_pairs(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The least node of each bucket with every other one that may be similar."""
    least = nodes.select(*(F.col(name).alias(f"other_{name}") for name in ("node", "n_shingles", "sketch")))
    return (members.where("node <> least").select("node", F.col("least").alias("other_node")).distinct()
            .join(nodes, "node").join(least, "other_node").where(may_be_similar(percent))
            .select(F.col("other_node").alias("x"), F.col("node").alias("y")))


def remaining_pairs(members: DataFrame, components: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket but no component yet and whose sizes and sketches
    allow the similarity.

    The commonest component of a bucket is only met with the others, never with
    itself.
    """
    placed = (members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
              .join(nodes.select("node", "n_shingles", "sketch"), "node"))
    main = (placed.groupBy("key", "component").count().groupBy("key")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").drop("parts"))
    placed = materialize(placed.join(main, "key"), "bucket-members")
    others = placed.where("component <> main").select(
        "key", *(F.col(name).alias(f"other_{name}") for name in ("node", "component", "n_shingles", "sketch")))
    apart = F.col("component") != F.col("other_component")
    return (placed.join(others, ["key"]).where(apart & may_be_similar(percent))
            .select(F.least("node", "other_node").alias("x"), F.greatest("node", "other_node").alias("y")).distinct())


def bucket_members(keyed: DataFrame) -> DataFrame:
    """(``key``, ``node``, ``holders``) of the nodes whose bucket holds another one.

    ``keyed`` has each node's ``keys``.  Nearly all of them are a node's own, but only
    a shuffle tells; keys are dealt a slice at a time, which needs a fraction of the disk.
    """
    found = []
    for number in range(KEY_SLICES):
        # The lowest bit of a key tells its scheme, the next ones its slice.
        own = keyed.select(F.explode(F.filter("keys", lambda key: F.pmod(F.shiftright(key, 1), F.lit(KEY_SLICES)) == number))
                           .alias("key"), "node")
        shared = own.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
        found.append(materialize(own.join(shared, "key"), "bucket-nodes"))
        release_shuffles(keyed.sparkSession)
    return reduce(DataFrame.unionByName, found)


def rarest_buckets(members: DataFrame, keyed: DataFrame) -> DataFrame:
    """(``key``, ``node``, ``least``) of ``members`` without the commonest buckets of each node.

    A node leaves as many as it can do without.  All nodes rank buckets alike, so similar
    ones keep the rarest bucket they share.  Sets that share a node leave none.
    """
    spare = keyed.groupBy("node").agg(F.when(F.count("*") == 1, F.first("spare")).alias("spare"))
    odd = F.col("key").bitwiseAND(F.lit(1)).cast("int")
    commonest = Window.partitionBy("node", "odd").orderBy(F.desc("holders"), "key")
    kept = materialize(members.join(spare, "node").withColumn("odd", odd).withColumn("place", F.row_number().over(commonest))
                       .where(F.col("place") > F.coalesce(F.get("spare", F.col("odd")), F.lit(0))).select("key", "node"), "rarest-buckets")
    shared = kept.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    return materialize(kept.join(shared.select("key", "least"), "key"), "bucket-nodes")


def near_duplicate_groups(docs: DataFrame, gram_words: int = 5, percent: int = 80) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) per row of ``docs``.

    Documents are linked if their sets of ``gram_words``-word runs have a Jaccard
    similarity of at least ``percent`` %; ``component_id`` is the smallest id that
    links reach.  A text with fewer words is one run as a whole; a text without
    words, or NULL, links with nothing.  Rows that share an id are one node; rows
    without an id get no component.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = materialize(texts.mapInArrow(
        _describe(gram_words, percent), "doc_id bigint, n_shingles bigint, set_hash bigint, set_check bigint, "
        "sketch array<bigint>, long_sketch array<bigint>, keys array<bigint>, spare array<int>"), "shingle-sets")
    same = ["set_hash", "set_check", "n_shingles"]
    filled = described.where("n_shingles > 0 and doc_id is not null")
    nodes = materialize(filled.groupBy(*same).agg(F.min("doc_id").alias("node")), "set-nodes")
    first = filled.join(nodes.withColumnRenamed("node", "doc_id"), [*same, "doc_id"], "left_semi").withColumnRenamed("doc_id", "node")
    keyed = materialize(first.select("node", "n_shingles", "sketch", "long_sketch", "keys", "spare"), "node-keys")
    rows = materialize(described.select("doc_id", *same), "set-hashes")
    discard(described)
    release_shuffles(docs.sparkSession)
    members = rarest_buckets(bucket_members(keyed), keyed)
    own = materialize(keyed.select("node", "n_shingles", "sketch", "long_sketch"), "node-sketches")
    discard(keyed)

    def linked(pairs: DataFrame) -> DataFrame:
        likely = materialize(long_sketches_allow(materialize(pairs, "pairs"), own.withColumnRenamed("n_shingles", "n_grams"), percent), "likely-pairs")
        met = likely.select(F.explode(F.array("x", "y")).alias("node")).distinct()
        sets = materialize(texts.join(met, texts["doc_id"] == met["node"], "left_semi")
                           .mapInArrow(_gram_sets(gram_words), "node bigint, grams array<bigint>"), "gram-sets")
        release_shuffles(docs.sparkSession)
        links = materialize(similar(likely, sets, percent), "links")
        discard(sets)
        release_shuffles(docs.sparkSession)
        return links

    links = linked(star_pairs(members, own, percent))
    components = connected_components(links.union(linked(remaining_pairs(members, connected_components(links), own, percent))))

    named = (nodes.join(components, "node", "left").select(*same, F.coalesce("component", "node").alias("component")))
    return (rows.join(named, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id")))
