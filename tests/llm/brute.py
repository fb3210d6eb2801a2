"""Plain-Python statements of what the corpus operators return, and made-up words."""

import hashlib
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))
                    for _ in range(n))


def lower(text):
    return text.translate(_LOWER)


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for i, g in enumerate(grams):
        seen.setdefault(g, []).append(i)
    repeated = {p + k for at in seen.values() if len(at) > 1 for p in at for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def recurring_lines(docs, least):
    """Lines, dropped lines and hash of what is left, by document."""
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    holders = {}
    for i, (_, text) in enumerate(docs):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(holders[key(x)]) < least]
        out.append((doc, len(lines), len(lines) - len(kept),
                    hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out)


def shingles(text):
    words = WORD.findall(lower(text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def components(docs):
    """Set size and smallest linked id, by document."""
    sets = {doc: shingles(text) for doc, text in docs}
    holders = {}
    for doc, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(doc)
    parent = {doc: doc for doc in sets}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, own in sets.items():
        common = {}
        for s in own:
            for b in holders[s]:
                if b < a:
                    common[b] = common.get(b, 0) + 1
        for b, n in common.items():
            if 100 * n >= 75 * (len(own) + len(sets[b]) - n):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return sorted((doc, len(own), root(doc)) for doc, own in sets.items())
