"""Page archive, dialogue rendering and importance sampling.

All pages, dialogues and texts are made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np

from millrace.llm import chat, importance, warc_store, words


def test_archive_round_trip(spark):
    page = "<p>" + "ä" * 60
    pages = [(5, "u5", page), (3, "u3", page), (9, "u9", page), (1, "u1", "short"), (2, "u2", "short"), (4, None, None),
             (None, "u", page)]
    archive = warc_store.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {row.page_id: row for row in warc_store.read_records(spark, archive).collect()}
    assert {i: row.record_type for i, row in found.items()} == {
        5: "revisit", 3: "response", 9: "revisit", 1: "response", 2: "response", 4: "response", None: "revisit"}
    assert {i: row.refers_to for i, row in found.items() if row.refers_to} == {5: 3, 9: 3, None: 3}
    for page_id, _, html in pages:
        row = found[page_id]
        data = (html or "").encode()
        assert bytes(row.payload) == data
        head, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        assert rest[size:] == b"\r\n\r\n"
        assert rest[:size].endswith(data if row.record_type == "response" else b"\r\n\r\n")
    assert warc_store.read_payloads(spark, archive).count() == 3


def test_every_participant_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "Scene."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yo 🙂"), (1, 3, None, None), (1, 3, "ann", "Bye"),
             (2, None, "ann", "Lost")]
    found = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((row.conv_id, row.speaker) for row in found) == [(1, "ann"), (1, "bob"), (1, "unknown"), (2, "ann")]
    ann = next(row for row in found if (row.conv_id, row.speaker) == (1, "ann"))
    assert ann.text == ("<|system|>\nScene.<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bob|>\nYo 🙂<|end|>\n"
                        "<|assistant|>\nBye<|end|>\n<|user name=unknown|>\n<|end|>\n")
    assert [ann.text[span.start:span.end] for span in ann.mask] == ["Hi<|end|>\n", "Bye<|end|>\n"]


def test_long_dialogues_come_in_parts(spark):
    turns = [(1, i, "ab"[i % 2], str(i)) for i in range(25)]
    found = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), part_turns=10)
    assert sorted((row.speaker, row.part, row.n_turns) for row in found.collect()) == [
        (speaker, part, 5 if part == 2 else 10) for speaker in "ab" for part in range(3)]


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(11)
    good, bad = [f"good{i}" for i in range(300)], [f"bad{i}" for i in range(40)]
    docs, labels = [], []
    for i in range(1200):
        is_bad = i % 4 == 0
        text = " ".join(rng.choice(bad if is_bad and rng.random() < 0.5 else good) for _ in range(60))
        docs.append((i, text))
        if i % 2:
            continue
        labels.append((i, 0 if is_bad else 1, 0))
    labels += [(i, int(i % 4 != 0), 0) for i in range(1, 800, 2)]
    docs += [(5000, None), (5001, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    model = importance.fit(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    held = {row.doc_id: row.selected for row in importance.classify(table, model).collect() if row.doc_id >= 800}
    assert sum(held[i] for i in held if i % 4 == 0 and i < 5000) <= 2
    assert sum(not held[i] for i in held if i % 4 and i < 5000) <= 6
    assert held[5000] and held[5001]


def test_rare_bad_word_keeps_its_own_count(spark):
    # The bad word's hash starts with the same 20 bits as that of a common word.
    def start(word):
        values = words.FOLDED_VALUES[words.byte_array(word)] * words.POSITION_FACTORS[:len(word)]
        return int(words.mix(values.sum(dtype=np.uint64, keepdims=True))[0]) >> 44
    common = {start(f"w{i}"): f"w{i}" for i in range(300)}
    bad = next(word for word in (f"x{i}" for i in range(100_000)) if start(word) in common)
    rng = random.Random(4)
    docs = [(i, " ".join([*rng.choices(list(common.values()), k=60), *[bad if i % 10 == 0 else common[start(bad)]] * 5]))
            for i in range(1000)]
    labels = [(i, int(i % 10 != 0), 0) for i in range(1000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    model = importance.fit(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    strewn = importance._with_readings(table, model).select("doc_id", "strewn_reading").collect()
    assert all((row.strewn_reading < -0.5) == (row.doc_id % 10 == 0) for row in strewn)


def test_draw_takes_exactly_the_largest_keys(spark):
    scored = spark.createDataFrame([(i, float(i % 7)) for i in range(50)], "doc_id long, sample_key double")
    found = {row.doc_id for row in importance.draw(scored, 10).collect()}
    assert found == {i for _, i in sorted((-(i % 7), i) for i in range(50))[:10]}
    assert importance.draw(scored, 80).count() == 50
