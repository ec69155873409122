"""The operators' results worked out one row or one pair at a time."""

from __future__ import annotations

import hashlib
import re

import xxhash

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _holds(kind: str, m: re.Match) -> bool:
    digits = re.sub("[^0-9]", "", m[0])
    return {
        "email": lambda: True,
        "ip": lambda: all(int(x) <= 255 for x in m[0].split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
        "assign": lambda: len(m[2]) >= 6,
        "access": lambda: len(m[0]) >= 20,
        "hex": lambda: len(m[0]) >= 24,
    }[kind]()


def spans(text: str | None, patterns: dict[str, str]) -> list[tuple[str, int, int]]:
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, pattern) in enumerate(patterns.items())
        for m in re.finditer(pattern, text or "", re.ASCII)
        if _holds(kind, m)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def digest_of(items: list) -> str:
    return hashlib.sha256(",".join(items).encode()).hexdigest()


def simhash(text: str | None, k: int = 3) -> int:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], distance: int = 3) -> dict[int, int]:
    """The smallest id that each id reaches over links of near fingerprints."""
    by_print: dict[int, list[int]] = {}
    for i, p in prints.items():
        by_print.setdefault(p, []).append(i)
    found, left = {}, set(by_print)
    while left:
        group, front = set(), [left.pop()]
        while front:
            group.add(p := front.pop())
            near = {q for q in left if (p ^ q).bit_count() <= distance}
            left -= near
            front += near
        ids = [i for p in group for i in by_print[p]]
        found |= dict.fromkeys(ids, min(ids))
    return found


def words_of(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def overlap(text: str | None, items: dict[int, str | None], k: int = 10) -> tuple[int, set[int], set[int]]:
    """Number of words, hit positions and ids of the items concerned."""
    words, hits, found = words_of(text), set(), set()
    joined = " " + " ".join(words) + " "
    for item, item_text in items.items():
        own = words_of(item_text)
        for i in range(max(1, len(own) - k + 1)) if own else ():
            window = own[i : i + k]
            if f" {' '.join(window)} " not in joined:
                continue
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hits |= set(range(at, at + len(window)))
                    found.add(item)
    return len(words), hits, found


def without_repeats(texts: dict[int, str | None], length: int) -> dict[int, tuple[bytes, int, int]]:
    """What is left of each text, and the bytes and runs removed from it."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, int] = {}
    for d in data.values():
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    found = {}
    for key, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        found[key] = bytes(b for b, g in zip(d, gone, strict=True) if not g), sum(gone), len(re.findall(b"\x01+", gone))
    return found


def prefix_nodes(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node of the prefix tree: smallest conversation, depth, parent's smallest
    conversation, conversations, children, leaves, saved words, conversations that end."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    found = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        parent = min(members[path[:-1]]) if path else None
        ended = sorted(c for c in ids if len(talks[c]) == len(path))
        found.append((min(ids), len(path), parent, len(ids), len(children), len(leaves), saved, digest_of([str(c) for c in ended])))
    return sorted(found, key=repr)


def line_key(line: str) -> str:
    return line.strip("\t\n\x0b\x0c\r ").translate({c: c + 32 for c in range(65, 91)})


def common_lines_dropped(texts: list[str | None], min_docs: int, min_chars: int = 1) -> list[tuple[str, int, list[int]]]:
    """Each text without common lines, its number of lines, and the positions dropped."""
    rows = [(t or "").split("\n") for t in texts]
    held = [{line_key(line) for line in lines} for lines in rows]
    common = {k for k in set().union(*held) if len(k) >= min_chars and sum(k in h for h in held) >= min_docs}
    found = []
    for lines in rows:
        dropped = [i for i, line in enumerate(lines) if line_key(line) in common]
        found.append(("\n".join(line for i, line in enumerate(lines) if i not in dropped), len(lines), dropped))
    return found


def hard_negatives(rows: list[tuple], anchors: set[int], positives: int, negatives: int, window: tuple[int, int]) -> list[tuple]:
    """``rows`` are (id, vector, label) of those that take part."""

    def ranked(anchor, others):
        scored = [(sum(x * y for x, y in zip(anchor[1], o[1])), o[0]) for o in others if o[0] != anchor[0]]
        return sorted(scored, key=lambda x: (-x[0], x[1]))

    found = []
    for a in (r for r in rows if r[0] in anchors):
        others = ranked(a, [r for r in rows if r[2] != a[2]])
        for score, positive in ranked(a, [r for r in rows if r[2] == a[2]])[:positives]:
            within = [(s, i) for s, i in others if window[0] * score <= 100 * s <= window[1] * score][:negatives]
            found += [(a[0], positive, n, i, score, s) for n, (s, i) in enumerate(within, 1)]
    return sorted(found)
