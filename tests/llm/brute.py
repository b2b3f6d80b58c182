"""Plain single-text versions of the corpus operators, written for comparison and not for speed."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

WORDS = re.compile("[^\x20\x09-\x0d]+")
BENCHMARK_WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    n = len(words)
    return (
        n,
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        n < 10 or 100 * len(repeated) > 20 * n,
    )


def fingerprint(text: str | None, size: int = 4) -> int:
    words = WORDS.findall(lower_ascii(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int], distance: int = 4) -> dict[int, int]:
    """Smallest id linked to each id, by comparing all pairs."""
    root = {i: i for i in values}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    distinct: dict[int, int] = {}
    for i, v in sorted(values.items()):
        root[i] = find(distinct.setdefault(v, i))
    reps = list(distinct.items())
    for k, (a, i) in enumerate(reps):
        for b, j in reps[:k]:
            if (a ^ b).bit_count() <= distance:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in values}


def shingle_set(text: str | None, size: int = 5) -> set[str]:
    words = WORDS.findall(lower_ascii(text or ""))
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def similar_components(texts: dict[int, str | None], percent: int = 80) -> dict[int, int]:
    """Smallest id linked to each id by a Jaccard similarity of ``percent``, by comparing all pairs."""
    sets, root = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def contamination(text: str | None, items: dict[int, str | None], window: int = 13) -> tuple[int, int, list[str], bool]:
    words = BENCHMARK_WORDS.findall(lower_ascii(text or ""))
    hit: set[int] = set()
    found = set()
    for item, other in items.items():
        own = BENCHMARK_WORDS.findall(lower_ascii(other or ""))
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def private_spans(text: str | None) -> list[tuple[int, int, str, int]]:
    """Start, order of kind, kind and end of each span of the four pattern kinds."""
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "ip" and any(int(p) > 255 for p in m.group().split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and _luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((m.start(), order, kind, m.end()))
    return sorted(out)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
