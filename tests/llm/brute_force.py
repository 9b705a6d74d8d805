"""Plain Python statements of what the text jobs return, one document at a time."""

import hashlib
import re
import zlib
from collections import Counter


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def rule_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered), failed)


def size_and_crc(text):
    data = (text or "").encode()
    return len(data) + 16, zlib.crc32(data)


BASE_SECRETS = (
    ("assign", re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)


def base_secrets(text):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(BASE_SECRETS)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    kinds = Counter(f[2] for f in found)
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    return kinds["assign"], kinds["access"], kinds["hex"], sha(listed)


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def overlaps(texts: dict, items: list, window: int = 13) -> dict:
    """doc key -> (n_words, n_hit, n_items, items_sha256, contaminated)."""
    windows = {}
    for item_id, text in items:
        words = item_words(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1) if n else []:
            windows.setdefault(tuple(words[i:i + n]), set()).add(item_id)
    lengths = {len(w) for w in windows}
    result = {}
    for key, text in texts.items():
        words, hit, found = item_words(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        result[key] = (len(words), len(hit), len(found), sha(",".join(sorted(map(str, found)))),
                       bool(hit) and 20 * len(hit) >= len(words))
    return result
