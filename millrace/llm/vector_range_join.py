"""Link vectors of one label whose cosine reaches a threshold, exactly, and group them.

On unit vectors a cosine is a distance, so the join is a range join in a metric space.
Pivots cut a label's vectors into cells.  A pair within distance r on either side of the
border between two cells has a member at most r / 2 from it, by the triangle inequality;
vectors that near a border are therefore replicated across it, and every pair meets in a
cell.  Cells join independently; a pair that shares several counts in the first.

Dense groups get balls of their own.  Two vectors within half the angle of a ball's
centre are linked for certain, so its members are counted, never compared.  They only
meet vectors near the ball that lie outside.  Equal vectors are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, cos, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

SLACK = 1e-9
STRIP = 512
CORE, VISITOR, MEMBER = 0, 1, 2


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def dense_centres(rows: np.ndarray, cosine: float, least: int) -> np.ndarray:
    """Centres of the groups of at least ``least`` rows that are all near one of them."""
    near = rows @ rows.T >= cosine
    free, centres = np.ones(len(rows), bool), []
    while True:
        counts = near[:, free].sum(axis=1) * free
        if not len(counts) or counts.max() < least:
            return np.array(centres).reshape(-1, rows.shape[1])
        group = near[counts.argmax()] & free
        mean = rows[group].mean(axis=0)
        centres.append(mean / np.linalg.norm(mean))
        free &= ~group


def fit_pivots(nodes: DataFrame, cosine: float, sample_rows: int) -> tuple[dict, dict]:
    """Pivots by vector length and ball centres by group, from ``sample_rows`` random nodes.

    They only place the work; any choice gives the same links.
    """
    sample = (nodes.select("kind", "embedding").orderBy(F.xxhash64("node", F.lit("pivot"))).limit(sample_rows).toArrow())
    kinds = np.array(sample["kind"].to_pylist(), object)
    vectors = sample["embedding"].combine_chunks()
    pivots, centres = {}, {}
    for kind in dict.fromkeys(kinds):
        rows = unit_rows(vectors.filter(pa.array(kinds == kind)))
        pivots.setdefault(rows.shape[1], []).append(rows)
        centres[kind] = dense_centres(rows, cosine, least=16)
    order = np.random.default_rng(0)
    return ({size: order.permutation(np.unique(np.concatenate(rows), axis=0)) for size, rows in pivots.items()},
            {kind: rows for kind, rows in centres.items() if len(rows)})


def _place(pivots: dict, centres: dict, cosine: float, cell_rows: int):
    """Copies of every node for the balls and cells where it can meet a partner.

    ``earlier`` lists the cells before this one that hold the node as well.
    """
    angle = acos(cosine)
    core, outside = cos(angle / 2) + SLACK, cos(min(pi, 1.5 * angle)) - SLACK
    half_range = sqrt(2 - 2 * cosine) / 2 + SLACK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.array(batch["kind"].to_pylist(), object)
            source, cells, roles, earlier = [], [], [], []
            for kind in dict.fromkeys(kinds):
                index = np.flatnonzero(kinds == kind)
                rows = unit_rows(batch["embedding"].take(pa.array(index)))
                ball = np.full(len(rows), len(centres.get(kind, ())))
                if kind in centres:
                    near = rows @ centres[kind].T
                    inside = near.max(axis=1) >= core
                    ball[inside] = near[inside].argmax(axis=1)
                    visit, balls = np.nonzero((near >= outside) & (np.arange(near.shape[1]) < ball[:, None]))
                    for at, where, role in ((np.flatnonzero(inside), ball[inside], CORE), (visit, balls, VISITOR)):
                        source.extend(index[at])
                        cells.extend(-1 - where)
                        roles.extend([role] * len(at))
                        earlier.extend([[]] * len(at))
                loose = np.flatnonzero(ball == len(centres.get(kind, ())))
                if not len(loose):
                    continue
                used = pivots[rows.shape[1]][:max(1, -(-batch["kind_rows"][int(index[0])].as_py() // cell_rows))]
                near = rows[loose] @ used.T
                home = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(0, 2 - 2 * used @ used.T))[home]
                held = near[np.arange(len(loose)), home][:, None] - near <= half_range * apart + SLACK
                for at, row in zip(index[loose], held):
                    own = np.flatnonzero(row).tolist()
                    source.extend([at] * len(own))
                    cells.extend(own)
                    roles.extend([MEMBER] * len(own))
                    earlier.extend(own[:i] for i in range(len(own)))
            for start in range(0, len(source), 10_000):
                part = slice(start, start + 10_000)
                copies = batch.select(["node", "weight", "kind", "embedding"]).take(pa.array(source[part], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*copies.columns, pa.array(cells[part], pa.int32()), pa.array(roles[part], pa.int32()),
                     pa.array(earlier[part], pa.list_(pa.int32()))],
                    names=[*copies.schema.names, "cell", "role", "earlier"])
    return place


def _shared(left: list, right: list) -> tuple[np.ndarray, np.ndarray]:
    """Matrices that mark each row's earlier cells, as far as both sides have them."""
    both = {cell: i for i, cell in enumerate(sorted(set().union(*left) & set().union(*right)))}

    def marked(rows: list) -> np.ndarray:
        marks = np.zeros((len(rows), len(both)), np.float32)
        for i, cells in enumerate(rows):
            marks[i, [both[cell] for cell in cells if cell in both]] = 1
        return marks
    return marked(left), marked(right)


def _join_tile(cosine: float):
    """Links inside one tile: for each node with any, how many, and the least node they lead to."""
    def join(tile: pa.Table) -> pa.Table:
        nodes, weights = tile["node"].to_numpy(), tile["weight"].to_numpy()
        rows, first = unit_rows(tile["embedding"].combine_chunks()), tile["is_first"].to_numpy(zero_copy_only=False)
        roles, cells = tile["role"].to_numpy(), tile["earlier"].to_pylist()
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        within = tile["i"][0].as_py() == tile["j"][0].as_py() and roles[0] == MEMBER
        if within:
            right = left
        links, group = np.zeros(len(nodes), np.int64), nodes.copy()
        if len(right):
            marks = None
            for start in range(0, len(left), STRIP):
                strip = left[start:start + STRIP]
                linked = (rows[strip] @ rows[right].T >= cosine) & (nodes[strip][:, None] != nodes[right])
                if within:
                    linked &= np.arange(len(right)) > np.arange(start, start + len(strip))[:, None]
                if not linked.any():
                    continue
                marks = marks or _shared([cells[i] for i in left], [cells[i] for i in right])
                linked &= marks[0][start:start + STRIP] @ marks[1].T == 0
                links[strip] += linked @ weights[right]
                links[right] += weights[strip] @ linked
                for i in np.flatnonzero(linked.any(axis=1)):
                    met = np.unique(group[np.append(right[linked[i]], strip[i])])
                    if len(met) > 1:
                        group[np.isin(group, met)] = met[0]
        if roles[0] != MEMBER and tile["j"][0].as_py() == 0:
            core = roles == CORE
            links[core] += tile["core_weight"].to_numpy()[core] - weights[core]
            tied = np.unique(group[core])
            least = tile["core_least"][0].as_py()
            group[np.isin(group, tied)] = least
        found = links > 0
        return pa.table({"node": nodes[found], "links": links[found], "least": group[found]})
    return join


def _tiles(placed: DataFrame, tile_rows: int) -> DataFrame:
    """Deal every cell's nodes into blocks, and pairs of blocks into tiles of bounded size."""
    blocks = F.expr(f"cast(ceil(count(*) / {tile_rows}) as int)")
    sizes = (materialize(placed.groupBy("kind", "cell", "role").agg(
        blocks.alias("blocks"), F.sum("weight").alias("weight"), F.min("node").alias("least")), "cell-sizes")
        .groupBy("kind", "cell").agg(
            *(F.coalesce(F.max(F.when(F.col("role") == role, F.col("blocks"))), F.lit(0)).alias(name)
              for role, name in ((CORE, "cores"), (VISITOR, "visitors"), (MEMBER, "members"))),
            *(F.coalesce(F.max(F.when(F.col("role") == CORE, F.col(name))), F.lit(0)).alias(f"core_{name}")
              for name in ("weight", "least"))))
    block = F.expr(f"int(pmod(xxhash64(node), case role when {CORE} then cores when {VISITOR} then visitors else members end))")
    meets = F.expr(f"""inline(case role
        when {CORE} then transform(sequence(0, greatest(visitors, 1) - 1), k -> struct(block as i, k as j, true as is_first))
        when {VISITOR} then if(cores = 0, array(),
            transform(sequence(0, greatest(cores, 1) - 1), k -> struct(k as i, block as j, false as is_first)))
        else transform(sequence(0, greatest(members, 1) - 1),
            k -> struct(least(block, k) as i, greatest(block, k) as j, block <= k as is_first)) end)""")
    return (placed.join(sizes, ["kind", "cell"]).withColumn("block", block)
            .select("kind", "cell", "role", "node", "weight", "embedding", "earlier", "core_weight", "core_least", meets))


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, cell_rows: int = 4096, sample_rows: int = 4096) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``, ``kept``) per row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``cosine`` (0 < ``cosine`` < 1).  ``n_links`` counts the other
    vectors a row is linked with, copies included; ``component_id`` is the smallest id
    that links reach, and ``kept`` marks the row that has it.

    A row links with nothing if its label, vector or id is missing, if its vector is empty
    or all zero, or if a component is missing or not finite; it is kept.  Vectors of
    different length are never linked.  Rows that share an id are one node, with the links
    of all its vectors.

    A label gets one pivot for every ``cell_rows`` different vectors, ``sample_rows`` at
    most; larger cells are joined in tiles of ``cell_rows`` by ``cell_rows``.
    """
    zero = F.lit(0).cast(vectors.schema["embedding"].dataType.elementType)
    usable = F.expr("vec_id is not null and label is not null and exists(embedding, x -> x <> 0) "
                    "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    keyed = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                            F.transform("embedding", lambda x: x + zero).alias("embedding"))
             .withColumns({"usable": F.coalesce(usable, F.lit(False)), "key": F.xxhash64("label", "embedding"),
                           "check": F.hash("embedding", "label")}))
    nodes = materialize(
        keyed.where("usable").groupBy("key", "check", F.concat_ws(":", F.size("embedding"), "label").alias("kind"), "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")), "vector-nodes")
    pivots, centres = fit_pivots(nodes, cosine, sample_rows)
    sized = nodes.join(nodes.groupBy("kind").agg(F.count("*").alias("kind_rows")), "kind")
    kind = nodes.schema["embedding"].dataType.simpleString()
    placed = sized.select("node", "weight", "kind", "embedding", "kind_rows").mapInArrow(
        _place(pivots, centres, cosine, cell_rows),
        f"node long, weight long, kind string, embedding {kind}, cell int, role int, earlier array<int>")
    found = materialize(_tiles(placed, cell_rows).groupBy("kind", "cell", "i", "j").applyInArrow(
        _join_tile(cosine), "node long, links long, least long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("x"), F.col("least").alias("y")))
    named = (nodes.select("key", "check", "node", "weight")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(components, "node", "left")
             .select("key", "check", F.lit(True).alias("usable"), F.coalesce("component", "node").alias("component"),
                     (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    return (keyed.drop("embedding").join(named, ["key", "check", "usable"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
