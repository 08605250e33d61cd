"""Operators on documents against plain-Python versions, odd rows included.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import subprocess
import sys

import numpy as np
import plain
import pytest
import tokenizers
from pyspark import cloudpickle
from pyspark.sql import functions as F

from millrace.llm import (
    decontamination, jaccard_join, packing, personal_data, quality_rules, repeated_text, rows, token_counts, tokens, words,
)

DOCS = "doc_id long, text string"


def frame(spark, docs, kind=DOCS):
    return spark.createDataFrame(docs, kind).repartition(3)


def test_word_hashes_follow_words():
    long_word = "q" * 600_000
    text = f"The the tHE  x\ty {long_word} the é É {long_word} end"
    found = words.word_hashes(words.byte_array(text)).tolist()
    assert len(found) == len(text.split())
    assert found[0] == found[1] == found[2] == found[6] and found[5] == found[9]
    assert len(set(found)) == len({plain.fold(word) for word in text.split()})


def test_contamination_equals_scan(spark):
    rng = random.Random(1)
    parts = ["A", "b", "c", "É", "é", "x1", "-", " ", "  "]
    make = lambda most: " ".join(rng.choice(parts) for _ in range(rng.randint(0, most)))
    docs = [(i % 70 if i % 11 else None, make(40) if i % 13 else None) for i in range(100)]
    docs += docs[:5]
    items = [(i % 20, make(14)) for i in range(25)] + [(99, None), (98, "absent")]
    found = decontamination.contamination(frame(spark, docs), frame(spark, items, "item_id long, text string"))
    got = found.select("doc_id", "n_words", "n_hit", F.array_join("item_ids", ",")).collect()
    assert plain.sorted_rows(got) == plain.sorted_rows(plain.contamination(docs, items))
    none = decontamination.contamination(frame(spark, docs[:3]), frame(spark, [], "item_id long, text string"))
    assert {row.n_hit for row in none.collect()} == {0}


def test_proximity_matches(spark):
    docs = frame(spark, [(1, "red one two blue"), (2, "red one two three four five blue"), (3, "blue red")])
    index = decontamination.build_index(docs)
    pairs = frame(spark, [("red", "blue")], "left string, right string")
    found = decontamination.proximity_matches(index, pairs, 3).select("left_at", "right_at").collect()
    assert plain.sorted_rows(found) == [(0, 3), (1, 0)]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(50)]
    docs = []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 5, 12, 30, 60, 200]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 35))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append((len(docs), " ".join(copy)))
    docs += [(900, None), (901, ""), (902, " \n")]
    found = jaccard_join.near_duplicate_groups(frame(spark, docs), size, percent).collect()
    assert plain.sorted_rows(found) == plain.sorted_rows(plain.near_duplicates(docs, size, percent))


def test_repeated_text_equals_scan(spark):
    rng = random.Random(7)
    parts = ["ab", "é", "the ", "x", "日本", " ", "of and ", "qwertzuiopasdf"]
    passages = ["".join(rng.choice(parts) for _ in range(rng.randint(5, 60))) for _ in range(20)]
    docs = [(i % 90 if i % 17 else None,
             "".join(rng.choice(passages)[rng.randint(0, 9):] for _ in range(rng.randint(0, 4))) if i % 23 else None)
            for i in range(100)]
    docs += docs[:6] + [(900, "a" * 3000), (901, "a" * 70), (5, "a" * 49), (903, "a" * 50),
                        (950, "k" * 20 + "m" * 300_000), (951, "m" * 280_000)]
    found = repeated_text.without_repeats(frame(spark, docs)).drop("kept").collect()
    assert plain.sorted_rows(found) == plain.sorted_rows(plain.without_repeats(docs))


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(2)
    parts = [*"0123456789", ".", "@", "+", "-", " ", "a", "b.c", "(", ")", "%", "é", "🙂", "4111111111111111",
             "1.2.3.4", "x@y.z", "+1 (017) 555-7713", "00255"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(600)]
    texts += [None, "", "1." * 5000, "a@b." + "c." * 9000, "1 " * 9000, "x" * 200_000, "4111 1111 1111 1111," * 2000]
    found = personal_data.with_base_spans(frame(spark, list(enumerate(texts)))).select(
        "doc_id", personal_data.span_list(F.col("base_spans"))).collect()
    assert all(spans == plain.personal_data(texts[doc_id]) for doc_id, spans in found)


def test_redaction_learns_formats_and_keeps_other_text(spark):
    # Addresses and numbers are invented; the second card number has a wrong check digit.
    docs = [(i, f"Version {i % 9}.0 of {i}, mail a{i}@b.example or card 4111111111111111 now") for i in range(300)]
    redactor = personal_data.fit(frame(spark, docs))
    new = frame(spark, [(1, "pay 4111111111111112 by a@b.c"), (2, "version 2.0"), (3, None), (4, "")])
    found = dict(personal_data.redact(new, redactor).collect())
    assert found == {1: "pay [card] by [email]", 2: "version 2.0", 3: None, 4: ""}


def test_local_phone_numbers_are_redacted(spark):
    # Numbers and addresses are invented.
    docs = [(i, f"Version {i % 9}.0 of {i}, mail a{i}@b.example or card 4111111111111111 now") for i in range(300)]
    new = frame(spark, [(1, "tel. 555-0142, 3 rooms"), (2, "Phone: 2255 0142"), (3, "call 20 people in 2019-2020"),
                        (4, "fax 22 55 01 42."), (5, "call 2019-2020")])
    for redactor in (personal_data.fit(frame(spark, docs)), None):
        found = dict(personal_data.redact(new, redactor).collect())
        assert found == {1: "tel. [phone], 3 rooms", 2: "Phone: [phone]", 3: "call 20 people in 2019-2020",
                         4: "fax [phone].", 5: "call 2019-2020"}


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a ", "b ", "cc ", "#", "\n", "é\n", " | "]) for _ in range(rng.randint(0, 90)))
             for _ in range(80)] + [None, "", "word " * 30, " ".join(f"word{i}" for i in range(40)),
                                    " ".join(f"WORD{i}!" for i in range(40))]
    found = quality_rules.judge(frame(spark, list(enumerate(texts)))).collect()
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row)[1:6] == plain.quality_counts(texts[row.doc_id])
        assert not (row.base_failed and row.kept)
    verdict = {row.doc_id: row.kept for row in found}
    assert verdict[83] and not verdict[84] and not verdict[82] and not verdict[80]


def test_rules_run_by_rejections_per_cost(spark):
    never, often = (quality_rules.Rule("never", lambda text: sum(map(ord, text)) < 0),
                    quality_rules.Rule("often", lambda text: len(text) < 500))
    ordered, measured = quality_rules.order_rules(frame(spark, [(i, "x" * 10 * i) for i in range(100)]), [never, often])
    assert [rule.name for rule in ordered] == ["often", "never"]
    assert measured[0].rejected == pytest.approx(0.5)


def test_token_ids_equal_the_tokenizer_and_edits_recount():
    vocabulary = tokens.default_vocabulary()
    reference = tokenizers.Tokenizer.from_file(vocabulary)
    assert tokens.encode("a <|endoftext|> b", vocabulary) == [64, 220, 50256, 275]
    rng = random.Random(5)
    parts = ["a", "b ", "  ", "\n", "é", "'s", "don't", "\xa0", "1", "x", "!!", "日本", "\t", "<|endoftext|>", "the ", " of", "🙂"]
    for _ in range(150):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 900)))
        assert tokens.encode(text, vocabulary) == reference.encode(text, add_special_tokens=False).ids
        tree, edits, at = token_counts.TokenTree(text, vocabulary), [], 0
        while (start := at + rng.randint(0, 300)) <= len(text):
            end = min(len(text), start + rng.randint(0, 6))
            edits.append(token_counts.Edit(start, end, rng.choice([*parts, ""])))
            at = end + 1
        tree.apply(edits)
        for edit in sorted(edits, reverse=True):
            text = text[:edit.start] + edit.text + text[edit.end:]
        assert tree.text == text and tree.total == len(tokens.encode(text, vocabulary))


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(9)
    docs = [(i if i % 9 else None, " ".join(rng.choice(["a", "bb", "123"]) for _ in range(rng.randint(0, 150)))) for i in range(200)]
    docs += [(500, None), (501, ""), (502, "a " * 400)]
    pieces = packing.token_pieces(frame(spark, docs), capacity=64, with_ids=True)
    packed = packing.pack(pieces, capacity=64)
    found = packed.collect()
    assert len(found) == pieces.count()
    by_sequence = {}
    for row in found:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    least = -(-sum(row.length for row in found) // 64)
    assert len(by_sequence) <= 1.02 * least
    whole = tokens.encode("a " * 400, tokens.default_vocabulary()) + [2]
    parts = sorted((row.piece, row.ids) for row in found if row.doc_id == 502)
    assert [token for _, ids in parts for token in ids] == whole
    assert packing.sequences(packed).count() == len(by_sequence)


def test_carried_columns_survive_clashing_names(spark):
    docs = frame(spark, [(1, "a b", 5, "x")], "doc_id long, text string, spans int, n_hit string")
    packed, unpacked = rows.carried(docs)
    found = unpacked(personal_data.redact(packed, None))
    assert found.columns == docs.columns and found.first() == docs.first()


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert jaccard_join.near_duplicate_groups(none).count() == 0
    assert repeated_text.without_repeats(none).count() == 0
    assert packing.pack(packing.token_pieces(none)).count() == 0
    assert quality_rules.judge(none).count() == 0
    assert personal_data.fit(none) is None
    assert token_counts.count_edited(none).count() == 0


SHIPPED = """
import pickle, sys
import pandas as pd, pyarrow as pa
try:
    import millrace
    sys.exit("the package can be imported")
except ModuleNotFoundError:
    pass
text = "made up words for a test"
shingles, pieces, counts = pickle.load(open(sys.argv[1], "rb"))
batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
assert next(shingles(iter([batch])))["n_shingles"].to_pylist() == [4]
for function in (pieces, counts):
    assert len(next(function(iter([pd.DataFrame({"doc_id": ["1"], "text": [text]})])))) == 1
"""


def test_tasks_run_without_the_package(tmp_path):
    vocabulary = tokens.default_vocabulary()
    tokens.encode("fills the cache", vocabulary)
    functions = (jaccard_join._describe(3, 90), packing._cut(vocabulary, 1024, 2, False),
                 token_counts._count_edited(vocabulary, token_counts.repeated_line_edits))
    file = tmp_path / "functions"
    file.write_bytes(cloudpickle.dumps(functions))
    assert len(cloudpickle.dumps(functions[1])) < 100_000
    found = subprocess.run([sys.executable, "-c", SHIPPED, str(file)], cwd=tmp_path, capture_output=True, text=True,
                           env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"})
    assert found.returncode == 0, found.stderr


def test_long_sketches_part_unrelated_long_texts_and_keep_similar_ones(spark):
    numbers = np.random.default_rng(5)
    base = numbers.integers(0, 2**63, 3_000, dtype=np.uint64)
    near = np.concatenate([base[:2_700], numbers.integers(0, 2**63, 300, dtype=np.uint64)])
    shorter, unrelated = base[:2_000], numbers.integers(0, 2**63, 2_900, dtype=np.uint64)
    sets = spark.createDataFrame(
        [(node, len(grams), jaccard_join.long_sketch(grams).tolist()) for node, grams in enumerate([base, near, shorter, unrelated])],
        "node bigint, n_grams bigint, long_sketch array<bigint>")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (0, 3), (2, 3)], "x bigint, y bigint")
    found = {tuple(row) for row in jaccard_join.long_sketches_allow(pairs, sets, 80).collect()}
    assert found == {(0, 1)}
    assert {tuple(row) for row in jaccard_join.long_sketches_allow(pairs, sets, 66).collect()} >= {(0, 1), (0, 2)}


def test_a_common_phrase_brings_no_unrelated_texts_together(spark):
    numbers = np.random.default_rng(6)
    phrase = numbers.integers(0, 2**63, 12, dtype=np.uint64)
    sets = [np.concatenate([phrase, numbers.integers(0, 2**63, 300, dtype=np.uint64)]) for _ in range(60)]
    sets.append(np.concatenate([sets[0][:-15], numbers.integers(0, 2**63, 15, dtype=np.uint64)]))
    described = [jaccard_join.segment_keys(np.unique(grams), 80) for grams in sets]
    keyed = spark.createDataFrame([(node, keys.view(np.int64).tolist(), spare) for node, (keys, spare) in enumerate(described)],
                                  "node bigint, keys array<bigint>, spare array<int>")
    members = jaccard_join.bucket_members(keyed)
    assert members.select("node").distinct().count() > 10
    rarest = jaccard_join.rarest_buckets(members, keyed)
    assert {tuple(row) for row in rarest.select("node", "least").distinct().collect()} == {(0, 0), (60, 0)}
