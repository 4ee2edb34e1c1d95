"""Plain-Python versions of the corpus operators, for comparison on small inputs."""

import hashlib
import math
import re
from collections import Counter, defaultdict

SPACE = r"[^\x20\x09-\x0D]+"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def contamination(docs, items):
    """{doc_id: (n_words, n_hit, sorted item ids)}"""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items:
        w = re.findall(pattern, lower(text))
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n else []:
            windows[tuple(w[i : i + n])].add(str(item))
    out = {}
    for doc, text in docs:
        w = re.findall(pattern, lower(text))
        hit, found = set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def rule_counts(text):
    text = text or ""
    w = re.findall(SPACE, text)
    grams = Counter(zip(w, w[1:], w[2:]))
    repeated = {j for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def url_rule(url, rules):
    """(host, path, longest rule or None, its verdict or None)"""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(m[1]), m[2]) if m else ("", "")
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return (host, path, best and best[0] + best[1], best and best[2])


def base_secrets(text):
    text = text or ""
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.A) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))


def components(docs):
    """{doc_id: (set size, smallest linked doc_id)} by comparing all pairs."""
    sets = {}
    for doc, text in docs:
        w = re.findall(SPACE, lower(text))
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {d: d for d in sets}
    ids = sorted(sets)

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 3 * max(len(x), len(y)) <= 4 * min(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= 75 * (len(x) + len(y) - both):
                    p, q = sorted((root(a), root(b)))
                    label[q] = p
    return {d: (len(sets[d]), root(d)) for d in sets}


def without_repeats(docs, width=13):
    """{doc_id: (n_words, n_removed, kept text)}"""
    words = {d: re.findall(SPACE, t or "") for d, t in docs}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - width + 1):
            first.setdefault(tuple(words[d][i : i + width]), d)
    out = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - width + 1) if first[tuple(w[i : i + width])] < d for j in range(i, i + width)}
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def token_scores(docs, held_out):
    """{doc_id: (n_tokens, n_known, N, base score)} of the single-token model."""
    tokens = {d: [*re.findall(SPACE, lower(t)), None] for d, t in docs}
    seen = Counter(t for d, w in tokens.items() if not held_out(d) for t in w)
    total, norm = sum(seen.values()), math.log10(sum(seen.values()) + 0.5 * (len(seen) + 1))
    return {
        d: (len(w), sum(seen[t] > 0 for t in w), total, sum(math.log10(seen[t] + 0.5) - norm for t in w))
        for d, w in tokens.items()
    }


def bigram_scores(docs, held_out):
    """{doc_id: score} with every bigram of the training texts, counts rounded to powers of 1.5."""
    tokens = {d: [None, *re.findall(SPACE, lower(t)), None] for d, t in docs}
    seen = Counter(t for d, w in tokens.items() if not held_out(d) for t in w[1:])
    pairs = Counter(p for d, w in tokens.items() if not held_out(d) for p in zip(w, w[1:]))
    total = sum(seen.values()) + 0.5 * (len(seen) + 1)

    def chance(before, word):
        count = pairs[before, word]
        pair = 1.5 ** (math.floor(math.log(count, 1.5) + 1e-9) + 0.5) if count else 0
        return (pair + 50 * (seen[word] + 0.5) / total) / (seen[before] + 50)

    return {d: sum(math.log10(chance(*p)) for p in zip(w, w[1:])) for d, w in tokens.items()}
