"""Plain-Python versions of the operators, for comparison on small rows."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np


def fold(text: str | None) -> str:
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def sorted_rows(rows) -> list:
    return sorted((tuple(row) for row in rows), key=str)


def contamination(docs, items, size=10):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item_id, text in items:
        words = word.findall(fold(text))
        for start in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[start:start + size]), set()).add(str(item_id))
    rows = []
    for doc_id, text in docs:
        words, hit, found = word.findall(fold(text)), set(), set()
        for length in {len(window) for window in windows}:
            for start in range(len(words) - length + 1):
                ids = windows.get(tuple(words[start:start + length]))
                if ids:
                    hit |= set(range(start, start + length))
                    found |= ids
        rows.append((doc_id, len(words), len(hit), ",".join(sorted(found))))
    return rows


def near_duplicates(docs, size, percent):
    sets = []
    for _, text in docs:
        words = re.findall("[^ \t-\r]+", fold(text))
        length = min(size, len(words))
        sets.append({tuple(words[i:i + length]) for i in range(len(words) - length + 1)} if words else set())
    group = list(range(len(docs)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if left and right and 100 * len(left & right) >= percent * len(left | right):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(docs, group):
        least[g] = min(least.get(g, doc_id), doc_id)
    return [(doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(docs, sets, group)]


def without_repeats(docs, length=50):
    first = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            string = data[i:i + length]
            first[string] = min(first.get(string, doc_id), doc_id)
    rows = []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            if first[data[i:i + length]] < doc_id:
                gone[i:i + length] = b"\1" * length
        kept = bytes(byte for byte, dropped in zip(data, gone) if not dropped)
        runs = sum(1 for i in range(len(gone)) if gone[i] and (i == 0 or not gone[i - 1]))
        rows.append((doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return rows


PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_personal(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def personal_data(text: str | None) -> str:
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PERSONAL.items())
             for m in re.finditer(pattern, text or "") if _is_personal(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def quality_counts(text: str | None):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def prefix_trie(conversations: dict) -> list:
    """Nodes of {conv_id: [(role, text), ...]}."""
    nodes, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for key in nodes:
        if key:
            children.setdefault(key[:-1], []).append(key)

    def leaves(key):
        return sum(map(leaves, children.get(key, []))) or 1

    def saved(key):
        own = (len(nodes[key]) - 1) * len(key[-1][1].encode()) if key else 0
        return own + sum(map(saved, children.get(key, [])))
    rows = []
    for key, members in nodes.items():
        ends = sorted(conv_id for conv_id in members if len(conversations[conv_id]) == len(key))
        rows.append((min(members), len(key), min(nodes[key[:-1]]) if key else None, len(members), len(children.get(key, [])),
                     leaves(key), saved(key), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def _usable(vector) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def similar_vectors(rows, cosine: float) -> list:
    """(id, links, component) of rows (id, vector, label)."""
    units = [np.array(vector, float) / np.linalg.norm(vector)
             if i is not None and label is not None and _usable(vector) and any(vector) else None
             for i, vector, label in rows]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i, left in enumerate(units):
        for j, right in enumerate(units[:i]):
            if (left is not None and right is not None and rows[i][2] == rows[j][2] and len(left) == len(right)
                    and left @ right >= cosine):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (i, _, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(least.get(g, i), i)
    return [(i, n, least.get(g)) for (i, _, _), n, g in zip(rows, links, group)]


def hard_negatives(rows, every: int) -> list:
    """Negatives of each row (id, vector, label) whose id is a multiple of ``every``."""
    whole = [(i, np.floor(256 * np.array(vector, float)), label) for i, vector, label in rows
             if i is not None and label is not None and _usable(vector)]
    found = []
    for anchor, query, own in whole:
        if anchor % every:
            continue
        scored = [(-int(vector @ query), i, label) for i, vector, label in whole if len(vector) == len(query)]
        for positive, i, _ in sorted(row for row in scored if row[2] == own and row[1] != anchor)[:5]:
            window = sorted(row for row in scored if row[2] != own and -50 * positive <= -100 * row[0] <= -95 * positive)
            found += [(anchor, i, rank + 1, row[1], -positive, -row[0]) for rank, row in enumerate(window[:3])]
    return found
