"""Plain Python versions of the exact corpus operators, for small inputs."""

from __future__ import annotations

import collections
import hashlib
import re

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exact_groups(rows: dict[int, str | None]) -> dict[int, tuple]:
    texts = {i: re.sub(SPACE, " ", t or "") for i, t in rows.items()}
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    return {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, sha(t)) for i, t in texts.items()}


def near_groups(rows: dict[int, str | None], size: int, percent: int) -> dict[int, tuple]:
    sets = {}
    for i, text in rows.items():
        words = re.findall(WORD, (text or "").translate(LOWER))
        grams = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        sets[i] = grams or ({tuple(words)} if words else set())
    root = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i], root[i] == i) for i in rows}


def without_repeats(rows: dict[int, str | None], size: int) -> dict[int, tuple]:
    words = {i: re.findall(WORD, t or "") for i, t in rows.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    result = {}
    for i, own in words.items():
        gone = {p for k in range(len(own) - size + 1) if first[tuple(own[k : k + size])] < i for p in range(k, k + size)}
        result[i] = (len(own), len(gone), sha(" ".join(w for p, w in enumerate(own) if p not in gone)))
    return result


def benchmark_hits(rows: dict[int, str | None], items: dict[int, str | None], size: int) -> dict[int, tuple]:
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = collections.defaultdict(set)
    for name, text in items.items():
        own = split(text)
        n = min(size, len(own))
        for k in range(len(own) - n + 1 if own else 0):
            windows[tuple(own[k : k + n])].add(str(name))
    result = {}
    for i, text in rows.items():
        own, hit, names = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if found := windows.get(tuple(own[k : k + n])):
                    names |= found
                    hit |= set(range(k, k + n))
        result[i] = (len(own), len(hit), len(names), sha(",".join(sorted(names))), bool(hit) and 20 * len(hit) >= len(own))
    return result
