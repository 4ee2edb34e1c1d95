"""What the stages of a corpus pipeline keep, each on its own input."""

import random
from cupline.llm import host_rules, quality

draw = random.Random(9)


def test_good_documents_stay_whole(spark, make_docs):
    """Made-up texts of two kinds; whatever is kept has the score for it and all its columns."""
    good, bad = ["river", "stone", "the", "walked", "slowly"], ["$$$", "click", "win", "BUY", "now!!"]
    texts = [" ".join(draw.choices(good if i % 2 else bad, k=40)) for i in range(200)] + [None, "", "stone " * 5000]
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    wanted = docs.join(quality.score(docs, labels).where("predicted = 1").select("doc_id"), "doc_id", "left_semi")
    assert kept.columns == docs.columns and kept.exceptAll(wanted.select(docs.columns)).count() == 0
    assert kept.count() == wanted.count()
    odd = {r["doc_id"] % 2 for r in kept.where("doc_id < 200").collect()}
    assert odd == {1} and quality.keep_good(docs.limit(0), labels).count() == 0


def test_hosts_decide(spark):
    """The verdict of each document from its host's shrunk failure rate, worked out in plain Python."""
    prose = " ".join(f"word{i}" for i in range(60))
    texts = {"clean": [prose] * 9 + ["short"], "mixed": [prose] * 5 + [prose + " #" * 60] * 5, "bad": ["short"] * 19 + [prose]}
    rows = [(i, text, host) for host, own in texts.items() for i, text in enumerate(own)]
    judged = host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    rates = [0.1, 0.5, 0.95]
    mean = sum(rates) / 3
    spread = sum((r - mean) ** 2 for r in rates) / 3
    weight = max(mean * (1 - mean) / spread - 1, 1.0)
    for host, failures, n in (("clean", 1, 10), ("mixed", 5, 10), ("bad", 19, 20)):
        rate = (failures + mean * weight) / (n + weight)
        own = [r for r in judged if r["host"] == host]
        assert all(abs(r["failure_rate"] - rate) < 1e-9 for r in own)
        for r in own:
            passes = rate <= 0.3 or (rate <= 0.8 and not r["soft_failed"])
            assert r["kept"] == (not r["base_failed"] and passes)
    assert sum(r["kept"] for r in judged) == 9 + 5
