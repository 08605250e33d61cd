"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree.  Its leaves are stretches of text that
start at a blank between two other characters, where a token always starts, so
every leaf encodes on its own; each node holds the sum of the two below it.
An edit encodes only the leaves it touches, widened over a neighbour where the
edit took away the blank that parted them, and then updates the sums above.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from millrace.llm.rows import map_texts
from millrace.llm.tokens import default_vocabulary, encode, slices
from millrace.session import ship_with_tasks

ship_with_tasks(__name__)
ship_with_tasks("millrace.llm.tokens")

LEAF_CHARS = 512


class Edit(NamedTuple):
    """Replace characters ``start`` to ``end`` (exclusive) by ``text``."""

    start: int
    end: int
    text: str


class TokenTree:
    """Leaves of one text with their token counts, and the sums above them.

    ``sums[0]`` holds one count per leaf, each further level half as many nodes,
    the last one the text's total.
    """

    def __init__(self, text: str | None, vocabulary: str):
        self.vocabulary = vocabulary
        self.encoded_chars = 0
        self.leaves = slices(text or "", LEAF_CHARS)
        self.sums = self._levels([self._count(leaf) for leaf in self.leaves])

    def _count(self, leaf: str) -> int:
        self.encoded_chars += len(leaf)
        return len(encode(leaf, self.vocabulary))

    @staticmethod
    def _levels(counts: list[int]) -> list[list[int]]:
        levels = [counts]
        while len(levels[-1]) > 1:
            below = levels[-1]
            levels.append([sum(below[i:i + 2]) for i in range(0, len(below), 2)])
        return levels

    @property
    def total(self) -> int:
        return self.sums[-1][0]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    @staticmethod
    def _parted(left: str, right: str) -> bool:
        """Whether a token must start where ``right`` follows ``left``."""
        return (len(right) > 1 and right[0] == " " and not right[1].isspace()
                and bool(left) and not left[-1].isspace())

    def apply(self, edits: list[Edit]) -> None:
        """Apply edits given in the positions of the present text; they must not overlap."""
        starts, position = [], 0
        for leaf in self.leaves:
            starts.append(position)
            position += len(leaf)
        same_shape = True
        for edit in sorted(edits, reverse=True):
            before = len(self.leaves)
            first, last = self._replace_leaves(edit, starts)
            same_shape = same_shape and len(self.leaves) == before
            if same_shape:
                self._add_up(first, last)
        if not same_shape:
            self.sums = self._levels(self.sums[0])

    def _replace_leaves(self, edit: Edit, starts: list[int]) -> tuple[int, int]:
        """Encode the leaves that an edit touches anew; returns the first and last.

        Edits come from the last to the first, so ``starts`` is right up to each one.
        """
        first = bisect_right(starts, edit.start) - 1
        last = bisect_left(starts, max(edit.end, edit.start + 1)) - 1
        touched = "".join(self.leaves[first:last + 1])
        at = edit.start - starts[first]
        changed = touched[:at] + edit.text + touched[at + edit.end - edit.start:]
        while first > 0 and not self._parted(self.leaves[first - 1], changed):
            first -= 1
            changed = self.leaves[first] + changed
        while last + 1 < len(self.leaves) and not self._parted(changed, self.leaves[last + 1]):
            last += 1
            changed += self.leaves[last]
        new = slices(changed, LEAF_CHARS)
        counts = [self._count(leaf) for leaf in new]
        self.leaves[first:last + 1] = new
        self.sums[0][first:last + 1] = counts
        starts[first:last + 1] = accumulate(map(len, new[:-1]), initial=starts[first])
        return first, last

    def _add_up(self, low: int, high: int) -> None:
        """Renew the sums above leaves ``low`` to ``high``."""
        for below, level in zip(self.sums, self.sums[1:]):
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                level[node] = sum(below[2 * node:2 * node + 2])


def repeated_line_edits(text: str | None) -> list[Edit]:
    """Edits that drop every line equal to an earlier line of the text."""
    edits, seen, start = [], set(), 0
    for line in (text or "").splitlines(keepends=True):
        content = line.strip()
        if content and content in seen:
            edits.append(Edit(start, start + len(line), ""))
        seen.add(content)
        start += len(line)
    return edits


def _count_edited(vocabulary: str, find_edits):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                tree = TokenTree(text, vocabulary)
                before, encoded = tree.total, tree.encoded_chars
                edits = find_edits(text)
                tree.apply(edits)
                rows.append((doc_id, before, len(edits), tree.total, tree.encoded_chars - encoded, len(tree.leaves)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_edits", "n_tokens_edited",
                                              "n_chars_encoded_again", "n_leaves"])
    return run


def count_edited(docs: DataFrame, find_edits=repeated_line_edits, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document before and after the edits found in it.

    ``find_edits`` maps a text to its edits; by default those that drop repeated
    lines, so the result tells what that clean-up saves.  A NULL text has none.
    """
    return map_texts(docs, _count_edited(vocabulary or default_vocabulary(), find_edits),
                     "n_tokens long, n_edits long, n_tokens_edited long, n_chars_encoded_again long, n_leaves long")
