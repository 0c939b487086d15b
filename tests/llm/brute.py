"""Plain statements of what the corpus reports return, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def fold(doc_id, folds):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % folds


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def simhash(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(rows, bits=2):
    """{(doc_id, fingerprint): smallest id reachable} by comparing all pairs."""
    prints = sorted({p for _, p in rows})
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for k, a in enumerate(prints):
        for b in prints[k + 1 :]:
            if (a ^ b).bit_count() <= bits:
                root[find(b)] = find(a)
    first = {}
    for doc_id, p in rows:
        first[find(p)] = min(first.get(find(p), doc_id), doc_id)
    return [(doc_id, p, first[find(p)]) for doc_id, p in rows]


def repeats(rows, length=50):
    """(doc_id, bytes, removed, spans, hash of what is kept) for (doc_id, text) rows."""
    first = {}
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, text in texts:
        for k in range(len(text) - length + 1):
            window = text[k : k + length]
            first[window] = min(first.get(window, doc_id), doc_id)
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < doc_id:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        yield doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def base_likelihood(rows):
    """(doc_id, held out, tokens, known, training tokens, base score) for (doc_id, text) rows."""
    tokens = {k: [*WORD.findall(lower(text)), None] for k, (_, text) in enumerate(rows)}
    counts = Counter(w for k, (i, _) in enumerate(rows) if fold(i, 7) != 2 for w in tokens[k])
    total = counts.total()
    for k, (i, _) in enumerate(rows):
        score = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[k])
        known = sum(w in counts for w in tokens[k])
        yield i, fold(i, 7) == 2, len(tokens[k]), known, total, score


def contamination(docs, items, size=10):
    """(doc_id, words, words hit, items, hash of the items) for (id, text) rows."""
    windows = {}
    for item, text in items:
        words = ITEM_WORD.findall(lower(text))
        n = min(size, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    for doc_id, text in docs:
        words = ITEM_WORD.findall(lower(text))
        hit, found = set(), set()
        for n in sizes:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(words[k : k + n])]
        yield doc_id, len(words), len(hit), len(found), sha(",".join(sorted(found)))


def spans_of(text, forms):
    """kind:start:end of all matches that pass their test, by start, then by kind."""
    found = [
        (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
        for k, (kind, (pattern, passes)) in enumerate(forms.items())
        for m in re.finditer(pattern, text or "")
        if passes(m)
    ]
    return ",".join(x[2] for x in sorted(found))


def digits(m):
    return [int(c) for c in m[0] if c.isdigit()]


def luhn(numbers):
    return sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(numbers))) % 10 == 0


IDENTIFIERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}
NAME = "|".join(
    "".join(f"[{c}{c.upper()}]" for c in n) for n in ("password", "passwd", "secret", "token", "apikey")
).replace("[kK][eE][yY]", "_?[kK][eE][yY]")
SECRETS = {
    "assign": (rf"""({NAME})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def source_audit(rows, min_docs=3, limit=200):
    """(lang, source, part, item, value, rank) for (text, lang, source) rows, term by term."""
    counts, documents, out = {}, {}, []
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(set(terms))
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_docs]

        def shares(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 1) // (total + len(kept)) for t in kept}

        def excess(p, q):
            return (p - q) ** 2 // q

        whole = shares(sum(sources.values(), Counter()))
        each = {source: shares(found) for source, found in sources.items()}
        for source, p in each.items():
            pairs = [(-sum(excess(p[t], q[t]) for t in kept), o.encode()) for o, q in each.items() if o != source]
            above = [t for t in kept if sources[source][t] and p[t] > whole[t]]
            terms = sorted((-excess(p[t], whole[t]), t.encode()) for t in above)[:limit]
            for part, found in (("pair", sorted(pairs)), ("term", terms)):
                out += [(lang, source, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(found)]
    return sorted(out)


def letter_groups(text: str | None) -> Counter:
    """Counts of the 1- to 3-letter groups of a text, each as one number of 17 bits a letter."""
    letters = re.sub(" +", " ", "".join(c if c.isalpha() else " " for c in f" {(text or '').lower()} "))
    groups = (letters[i : i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1))
    kept = (g for g in groups if g != " " and not (len(g) == 3 and g[1] == " "))
    return Counter(sum(ord(c) << 17 * k for k, c in enumerate(reversed(g))) for g in kept)


def language(text: str | None, known: list[tuple[str | None, str]], size: int) -> tuple[str, float]:
    """The language whose ranking of letter groups is nearest to the text's, and how near it is."""

    def ranking(counts: Counter) -> list[int]:
        return sorted(counts, key=lambda g: (-counts[g], g))[:size]

    own = ranking(letter_groups(text))
    costs = []
    for name in sorted({lang for lang, _ in known if lang}):
        theirs = ranking(sum((letter_groups(t) for lang, t in known if lang == name), Counter()))
        place = {g: i for i, g in enumerate(theirs)}
        costs.append((sum(abs(place[g] - i) if g in place else size for i, g in enumerate(own)), name))
    cost, name = min(costs)
    return (name, round(1 - cost / (len(own) * size), 9)) if own else ("und", 0.0)


def quality_features(text):
    """What a document's quality is judged by, character by character and word by word."""
    data = (text or "").encode()
    size, words = max(len(data), 1), WORD.findall(lower(text))
    lines = [x for x in data.split(b"\n") if x.strip(b" \t\n\r\v\f")]
    kinds = Counter()
    for c in data:
        if c in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
            kinds["upper"] += 1
        elif c in b"0123456789":
            kinds["digit"] += 1
        elif c in b",.":
            kinds["stop"] += 1
        elif c > 127:
            kinds["high"] += 1
        elif c not in b"abcdefghijklmnopqrstuvwxyz \t\n\r\v\f":
            kinds["other"] += 1
    shares = [kinds[k] / size for k in ("upper", "digit", "stop", "other", "high")]
    shares.append(sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1))
    shares.append(1 - len(set(lines)) / max(len(lines), 1))
    return [
        math.log(1 + len(data)),
        math.log(1 + len(lines)),
        *map(math.sqrt, shares),
        len(set(words)) / max(len(words), 1) ** 0.8,
        min(size / max(len(words), 1), 40) / 10,
        float(not words),
    ]
