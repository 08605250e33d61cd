"""The conversation trie and the two vector searches against plain versions.

All turns and vectors are made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from millrace.llm.conversation_trie import prefix_trie
from millrace.llm.hard_negatives import by_bound, hard_negatives
from millrace.llm.vector_range_join import dense_centres, similar_vectors

TURNS = "conv_id long, turn long, role string, text string"
VECTORS = "vec_id long, embedding array<float>, label int, n_links string, size string"


def conversations():
    rng = random.Random(3)
    made = {i: [(rng.choice("ab"), rng.choice(["x", "yä", "zz", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))]
            for i in range(120)}
    for i in range(200, 230):
        made[i * 5000] = [("a", "deep")] * 6 + [("b", str(i % 4))] * (i % 3)
    return made


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_trie_nodes(spark, limit):
    made = conversations()
    rows = [(i, k, *turn) for i, turns in made.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in made], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS), ids, limit).collect()
    assert plain.sorted_rows(found) == plain.sorted_rows(plain.prefix_trie(made))


def test_trie_of_odd_turns(spark):
    rows = [(1, None, None, None), (1, 1, "a", "x"), (2, 1, "", ""), (2, 2, "a", "x"), (2, 2, "a", "x"), (None, 1, "a", "x"),
            (3, 1, "", "y" * 100_000)]
    table = spark.createDataFrame(rows, TURNS).withColumns({"path": F.lit("own"), "n": F.lit(0)})
    made = {1: [("", ""), ("a", "x")], 2: [("", ""), ("a", "x"), ("a", "x")], 3: [("", "y" * 100_000)]}
    assert plain.sorted_rows(prefix_trie(table).collect()) == plain.sorted_rows(plain.prefix_trie(made))
    assert prefix_trie(table.where("false")).collect() == []


def vectors(size: int = 8) -> list:
    """Clusters of several widths among scattered vectors, copies, and rows that cannot be compared."""
    rng = np.random.default_rng(5)
    centres, widths, rows = rng.normal(size=(6, size)), [.02, .1, .15, .25, .2, .3], []
    for i in range(600):
        k = rng.integers(9)
        vector = rng.normal(size=size) if k > 5 else centres[k] + rng.normal(size=size) * widths[k]
        rows.append((i, [float(np.float32(x)) for x in vector], int(rng.integers(2))))
    rows += [(800 + i, *rows[i][1:]) for i in range(40)]
    return rows + [(900, [0.0] * size, 1), (901, None, 1), (902, [1.0] * size, None), (903, [float("nan")] * size, 1),
                   (904, [1.0, None], 1), (905, [], 1), (None, [1.0] * size, 1), (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1),
                   (950, [1.0], 0), (1000, [float("inf")] * size, 1)]


@pytest.mark.parametrize("cosine, cell_rows", [(0.9, 30), (0.98, 4096), (0.7, 20)])
def test_links_of_similar_vectors(spark, cosine, cell_rows):
    rows = vectors()
    table = spark.createDataFrame([(*row, "own", "own") for row in rows], VECTORS).repartition(3)
    found = similar_vectors(table, cosine, cell_rows).collect()
    assert plain.sorted_rows(row[:3] for row in found) == plain.sorted_rows(plain.similar_vectors(rows, cosine))
    assert all(row.kept == (row.vec_id is None or row.vec_id == row.component_id) for row in found)
    assert similar_vectors(table.where("false")).collect() == []


def test_a_dense_group_has_one_centre():
    rng = np.random.default_rng(0)
    rows = np.concatenate([np.eye(8)[0] + rng.normal(size=(30, 8)) * 0.01, rng.normal(size=(30, 8))])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    centres = dense_centres(rows, 0.98, least=16)
    assert len(centres) == 1 and centres[0] @ np.eye(8)[0] > 0.999


def test_hard_negatives(spark):
    rows = [(i, vector and [x and round(x, 1) for x in vector], label) for i, vector, label in vectors(9)]
    table = spark.createDataFrame([(*row, "own", "own") for row in rows], VECTORS).repartition(3)
    found = hard_negatives(table, F.col("vec_id") % 25 == 0).collect()
    rows = [(i, vector and [x and float(np.float32(x)) for x in vector], label) for i, vector, label in rows]
    assert len(found) > 100 and sorted(map(tuple, found)) == sorted(plain.hard_negatives(rows, 25))
    assert hard_negatives(table.where("false"), F.lit(True)).collect() == []


def test_cells_come_in_order_of_their_bound():
    rng = np.random.default_rng(1)
    first, second = rng.normal(size=7), rng.normal(size=5)
    found = list(by_bound(first, second))
    assert sorted((i, j) for _, i, j in found) == [(i, j) for i in range(7) for j in range(5)]
    assert [bound for bound, _, _ in found] == sorted((first[:, None] + second).ravel().tolist(), reverse=True)
