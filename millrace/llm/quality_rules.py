"""Text quality rules as a short-circuit cascade.

A rule looks at one text and rejects it or not.  Rules differ widely in cost
and in how much they reject, so both are measured on a sample first; the rules
then run in order of rejections per unit of cost, and a text leaves at the
first rule that rejects it.  The verdict does not depend on the order.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.rows import map_texts
from millrace.llm.words import IS_WORD, byte_array, window_hashes, word_bounds, word_hashes
from millrace.session import ship_with_tasks

ship_with_tasks(__name__)
ship_with_tasks("millrace.llm.words")

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
REPEAT_WORDS = 8

IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = IS_LETTER[128:] = True


class Rule(NamedTuple):
    name: str
    rejects: Callable[[str], bool]


class Measured(NamedTuple):
    """What a rule did to the sample: seconds and rejections per text."""

    name: str
    cost: float
    rejected: float


def count_symbols(text: str) -> int:
    return sum(text.count(symbol) for symbol in SYMBOLS)


def count_repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word, and those among them equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines), len(lines) - len(set(lines))


def count_repeated_words(words: np.ndarray) -> int:
    """Words inside an 8-word window that occurs twice or more in the text."""
    if len(words) <= REPEAT_WORDS:
        return 0
    windows = window_hashes(words, REPEAT_WORDS)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    cover = np.zeros(len(words) + 1, np.int64)
    cover[:len(windows)] += repeated
    cover[REPEAT_WORDS:REPEAT_WORDS + len(windows)] -= repeated
    return int(np.count_nonzero(np.cumsum(cover)[:-1]))


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, repeated words."""
    text = text or ""
    data = byte_array(text)
    starts, _ = word_bounds(data)
    word_chars = len(text) - sum(text.count(blank) for blank in WHITE_SPACE)
    return (len(starts), word_chars, count_symbols(text), count_repeated_lines(text)[1],
            count_repeated_words(word_hashes(data, fold_case=False)))


def many_symbols(text: str) -> bool:
    """More than one symbol to three words."""
    return 3 * count_symbols(text) > len(text.split())


def mostly_capitals(text: str) -> bool:
    """Over half of the words are shouted: two or more letters, all capital."""
    words = text.split()
    return 2 * sum(len(word) > 1 and word.isupper() for word in words) > len(words)


def mostly_repeated_lines(text: str) -> bool:
    lines, repeated = count_repeated_lines(text)
    return 2 * repeated > lines


def stuttering(text: str) -> bool:
    """Over a third of the words equal the word before them."""
    words = text.split()
    return 3 * sum(a == b for a, b in zip(words, words[1:])) > len(words)


def hardly_any_letters(text: str) -> bool:
    """Under half of the bytes in words are letters; all beyond ASCII count as such."""
    data = byte_array(text)
    return 2 * np.count_nonzero(IS_LETTER[data]) < np.count_nonzero(IS_WORD[data])


RULES = (
    Rule("hardly_any_letters", hardly_any_letters),
    Rule("mostly_capitals", mostly_capitals),
    Rule("stuttering", stuttering),
    Rule("mostly_repeated_lines", mostly_repeated_lines),
    Rule("many_symbols", many_symbols),
)


def _time_rules(rules: Sequence[Rule]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [text or "" for text in frame["text"]]
            rows = []
            for rule in rules:
                began = time.perf_counter()
                rejected = sum(map(rule.rejects, texts))
                rows.append((rule.name, time.perf_counter() - began, rejected, len(texts)))
            yield pd.DataFrame(rows, columns=["name", "seconds", "rejected", "texts"])
    return run


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2_000,
                seed: int = 7) -> tuple[list[Rule], list[Measured]]:
    """Rules by rejections per cost, measured on at most ``sample_rows`` texts.

    The sample only decides the order, never a verdict.
    """
    total = docs.count()
    share = min(1.0, 2 * sample_rows / max(total, 1))
    sample = docs.select("text").sample(share, seed).limit(sample_rows)
    found = (sample.mapInPandas(_time_rules(rules), "name string, seconds double, rejected long, texts long")
             .groupBy("name").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("r"), F.sum("texts").alias("n")))
    known = {row["name"]: Measured(row["name"], row["s"] / row["n"], row["r"] / row["n"]) for row in found.collect()}
    value = {name: m.rejected / max(m.cost, 1e-9) for name, m in known.items()}
    ordered = sorted(rules, key=lambda rule: (-value.get(rule.name, 0.0), rule.name))
    return ordered, [known[rule.name] for rule in ordered if rule.name in known]


def _judge(rules: Sequence[Rule]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            measured = pd.DataFrame([measure(text) for text in frame["text"]], index=frame.index, dtype="int64",
                                    columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
            failed = (measured["n_words"] < 20) | (100 * measured["n_repeat_words"] > 30 * measured["n_words"])
            rejected_by = [
                "base" if base else next((rule.name for rule in rules if rule.rejects(text or "")), None)
                for text, base in zip(frame["text"], failed)]
            yield pd.concat([frame[["doc_id"]], measured], axis=1).assign(
                base_failed=failed, kept=[name is None for name in rejected_by], rejected_by=rejected_by)
    return run


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2_000) -> DataFrame:
    """Counts and verdict per document.

    A text of under 20 words, or with over 30 % of its words in repeated 8-word
    windows, fails at once (``base_failed``); the others go through the cascade.
    ``rejected_by`` names the first rule that rejected the text; which rule that
    is can differ between runs, as the order follows measured costs.  A NULL
    text has no words and fails.
    """
    ordered, _ = order_rules(docs, rules, sample_rows)
    return map_texts(
        docs, _judge(ordered), "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                               "base_failed boolean, kept boolean, rejected_by string")
