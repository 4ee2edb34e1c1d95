"""Phrases, shards and runs of words against plain versions of themselves, on made-up texts."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from cupline.llm import collocations, periodic, sharding

draw = random.Random(5)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# --- phrases -------------------------------------------------------------------------


def plain_collocations(docs, least, top):
    count, total = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            for n in range(1, 5):
                count.update((lang, *w[i : i + n]) for i in range(len(w) - n + 1))
    often = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    found = {}
    for (lang, *w), a in often.items():
        cuts = [(count[(lang, *w[:k])], count[(lang, *w[k:])]) for k in range(1, len(w))]
        score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        inside = lambda p: p[0] == lang and any(list(p[i : i + len(w)]) == w for i in range(1, len(p) - len(w) + 1))
        if not any(len(p) > len(w) + 1 and 100 * b >= 80 * a and inside(p) for p, b in often.items()):
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), left, right))
    return {
        (lang, i, p.decode(), -a, left, right, total[lang], -score)
        for lang, rows in found.items()
        for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)
    }


def corpus():
    words = ["The", "of", "été", "A", "b", "c", "d", "x1"]
    phrases = ["New York City", "as well as", "a b a b", "été à"]
    texts = []
    for i in range(150):
        parts = [draw.choice(words if draw.random() < 0.6 else phrases) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(40)]
        texts.append((draw.choice(["en", "fr", None, "und"]), "".join(parts)))
    return [*texts, ("en", None), ("en", ""), ("de", "..!"), ("de", "eins"), *texts[:5]]


@pytest.mark.parametrize("budget", [collocations.BUDGET, 50])
def test_phrases(spark, budget):
    """With a small budget every frequent pair is split over several groups."""
    docs = corpus()
    rows = [(lang, text, "clash", 1) for lang, text in docs]
    table = spark.createDataFrame(rows, "lang string, text string, words string, n int")
    for least, top in ((30, 2000), (12, 9)):
        found = collocations.collocations(table, least, top, budget).collect()
        assert len(found) == len({(r["lang"], r["rank"]) for r in found})
        assert {tuple(r) for r in found} == plain_collocations(docs, least, top)


def test_phrases_of_nothing(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).count() == 0


# --- shards --------------------------------------------------------------------------


def smallest_largest(sizes, shards):
    """The smallest possible largest sum when a list is cut into stretches."""
    options = combinations(range(len(sizes) + 1), shards - 1)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *cut), (*cut, len(sizes)))) for cut in options)


@pytest.mark.parametrize("copies", [1, 6, 60])
def test_shards(make_docs, copies):
    texts = [None, "", "é"] + ["t%d " % i * draw.randint(1, 60) for i in range(14)]
    texts += [texts[5]] * copies
    docs = make_docs(texts)
    rows = sharding.assign_shards(docs.union(docs.limit(3)), 4).collect()
    assert len(rows) == len(texts) + 3
    shard_of, loads = {}, Counter()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["size"] == len(text.encode()) + 1
        assert shard_of.setdefault(text, r["shard"]) == r["shard"]
        loads[r["shard"]] += r["size"]
    for shard in loads:
        slots = [r["slot"] for r in rows if r["shard"] == shard]
        assert sorted(slots) == list(range(len(slots)))

    # Groups that fill more than an even share stand alone; the rest is cut as evenly as possible.
    plan = sharding.plan_shards(docs.union(docs.limit(3)), 4)
    groups = {r["place"]: 0 for r in docs.select(sharding.group_hash(docs["text"]).alias("place")).collect()}
    for r in docs.union(docs.limit(3)).select(sharding.group_hash(docs["text"]).alias("place"), "text").collect():
        groups[r["place"]] += len((r["text"] or "").encode()) + 1
    assert len(plan.alone) == (copies > 1)
    rest = [groups[p] for p in sorted(groups) if p not in plan.alone]
    assert max(loads[s] for s in loads if s >= len(plan.alone)) == smallest_largest(rest, 4 - len(plan.alone))


def test_shards_look_into_ranges(make_docs, monkeypatch):
    """Ranges of many groups are looked into until the plan is exact."""
    monkeypatch.setattr(sharding, "DETAIL_BITS", 1)
    texts = ["x" * draw.randint(1, 300) + str(i) for i in range(60)]
    docs = make_docs(texts)
    loads = Counter()
    for r in sharding.assign_shards(docs, 3).collect():
        loads[r["shard"]] += r["size"]
    places = docs.select(sharding.group_hash(docs["text"]).alias("place"), "text").orderBy("place").collect()
    assert max(loads.values()) == smallest_largest([len(r["text"]) + 1 for r in places], 3)


def test_write_shards(spark, make_docs, tmp_path):
    docs = make_docs([None, "a", "b b", "a"])
    path = str(tmp_path / "shards")
    plan = sharding.write_shards(docs, path, 2)
    written = spark.read.parquet(path)
    assert written.select(docs.columns).exceptAll(docs).count() == 0 and written.count() == 4
    assert written.where(written["shard"] != plan.shard(written["text"])).count() == 0
    assert sharding.assign_shards(docs.limit(0)).count() == 0


# --- runs ----------------------------------------------------------------------------


def plain_runs(w):
    found = []
    for q in range(1, len(w) // 3 + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            n = j - i + q
            shorter = any(all(w[k] == w[k + p] for k in range(i, i + n - p)) for p in range(1, q))
            if j > i and n >= max(24, 3 * q) and not shorter:
                found.append((i, n, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_text():
    w = []
    while len(w) < draw.choice([30, 100, 300]):
        if draw.random() < 0.6:
            period = [draw.choice("abcdefgh"[: draw.choice([1, 2, 3, 8])]) for _ in range(draw.choice([1, 2, 3, 7, 8, 9, 16, 17, 33]))]
            w += (period * 9)[: int(len(period) * draw.choice([2, 2.9, 3, 3.2, 5]))]
        else:
            w += [draw.choice("abcdefghijklm") for _ in range(draw.randint(1, 30))]
    return "\n".join(w)


def test_runs(make_docs):
    texts = [None, "", " \t", "x", "x " * 23, "x " * 24, "été ou " * 12_000, *(looping_text() for _ in range(80))]
    rows = {r["doc_id"]: r for r in periodic.collapse_runs(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        w, r = (text or "").split(), rows[i]
        runs = plain_runs(w) if len(w) < 1000 else [(0, 24_000, 2)]
        assert [tuple(x) for x in r["runs"]] == runs and r["n_runs"] == len(runs)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert r["collapsed"] == " ".join(x for k, x in enumerate(w) if k not in gone)
        if runs:
            most = max(n / q for _, n, q in runs)
            start, n, q = next(x for x in runs if x[1] / x[2] == most)
            assert (r["start"], r["length"], r["period"], r["exponent_milli"]) == (start, n, q, 1000 * n // q)
        else:
            assert r["start"] is r["length"] is r["period"] is r["exponent_milli"] is None


def test_runs_of_nothing(make_docs):
    assert periodic.collapse_runs(make_docs(["x"]).limit(0), digests=True).count() == 0
