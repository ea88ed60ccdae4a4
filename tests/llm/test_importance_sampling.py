"""Draws by likeness against a plain version that sorts everything."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardline.llm import importance_sampling as sampling


def features(text, longest_run):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                   for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]


def plain_version(docs, target, percent, longest_run):
    s = Counter(b for _, t in docs for b in features(t, longest_run)[1])
    t = Counter(b for x in target for b in features(x, longest_run)[1])
    total = lambda c: sum(c.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total(s) / ((s[b] + 1) * total(t))))
    rows, wanted = [], []
    for key, text in docs:
        words, found = features(text, longest_run)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, len(found), weight, score))
        if len(words) >= 20:
            wanted.append((-score, key is not None, key or 0))
    drawn = sorted(wanted)[:len(wanted) * percent // 100]
    return rows, [(key if named else None, -score) for score, named, key in drawn]


@pytest.mark.parametrize("longest_run, percent", [(1, 10), (2, 35), (1, 100)])
def test_the_draw_equals_that_of_a_full_sort(spark, longest_run, percent):
    rng = random.Random(longest_run)
    words = ["Alpha", "beta", "été", "x1", "日本", "GAMMA", "delta", "İ"]
    make = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "_", "\n"]) for _ in range(n))
    docs = [(i * 7 % 500, make(rng.choice([0, 3, 19, 20, 21, 60]))) for i in range(500)]
    docs += [(900, None), (901, ""), (None, make(30)), (7, docs[1][1]), (7, docs[1][1]), (902, "beta " * 50_000)]
    target = [make(40).replace("beta", "Alpha") for _ in range(20)] + [None, ""]
    found = sampling.draw_by_likeness(
        spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, score int").repartition(7),
        spark.createDataFrame([(t,) for t in target], "text string"), percent, longest_run=longest_run).collect()
    rows, drawn = plain_version(docs, target, percent, longest_run)
    plain = lambda r: tuple((x is not None, x or 0) for x in r)
    assert sorted(map(plain, rows)) == sorted(plain(r[:4]) for r in found)
    ranked = sorted((r["rank"], r["doc_id"], r["score"]) for r in found if r["rank"])
    assert ranked == [(i, *own) for i, own in enumerate(drawn, 1)]


def test_selection_among_equal_scores(spark):
    rows = spark.range(1000).select(F.struct((F.col("id") % 3).alias("score"), "id").alias("place"))
    in_order = sorted((i % 3, i) for i in range(1000))
    for k in (1, 2, 334, 335, 700, 1000):
        assert tuple(sampling.kth_place(rows, k)) == in_order[k - 1]


def test_empty_tables_and_small_draws(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    few = spark.createDataFrame([(1, "word " * 30), (2, "word")], "doc_id long, text string")
    assert sampling.draw_by_likeness(none, few).count() == 0
    assert [r["rank"] for r in sampling.draw_by_likeness(few, none).collect()] == [None, None]
