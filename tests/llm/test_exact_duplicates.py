"""Counting quotient filters against counters, and exact duplicates against a plain grouping."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardline.llm import quotient_filter
from wardline.llm.exact_duplicates import exact_duplicates


def as_filter(counter, bits):
    keys = sorted(counter)
    return quotient_filter.build(np.array(keys, np.uint64), np.array([counter[k] for k in keys], np.int64), bits)


@settings(max_examples=150, deadline=None)
@given(st.sampled_from([1, 7, 8, 33, 64]), st.lists(st.lists(st.integers(0, 2 ** 64 - 1), max_size=40),
                                                  min_size=1, max_size=5))
def test_merged_filters_hold_all_counts(bits, parts):
    counters = [Counter(x >> (64 - bits) for x in part) for part in parts]
    keys, counts = quotient_filter.contents(quotient_filter.merge([as_filter(c, bits) for c in counters]))
    assert dict(zip(keys.tolist(), counts.tolist())) == sum(counters, Counter())
    assert keys.tolist() == sorted(keys.tolist())


def rows_with_repeats():
    rng = random.Random(5)
    texts = ["Some text", "some TEXT", "some text ", "ÄB", "äb", "İ", "", None, "a\x00b", "long " * 60_000]
    texts += [f"text {i}" for i in range(200)]
    rows = [(i, rng.choice(texts) if i % 3 else "hot Text") for i in range(900)]
    return rows + [(None, "no key"), (None, "text 1"), (None, "no key"), (3, rows[3][1]), (3, rows[3][1])]


@pytest.mark.parametrize("bits", [64, 40, 4])
def test_duplicates_equal_those_of_a_plain_grouping(spark, bits):
    rows = rows_with_repeats()
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = defaultdict(list)
    for key, text in rows:
        groups[hashlib.sha256(lower(text).encode()).hexdigest()].append(key)
    docs = spark.createDataFrame([(k, t, False) for k, t in rows], "doc_id long, text string, kept boolean")
    found = exact_duplicates(docs.repartition(6), fingerprint_bits=bits).collect()
    keep = {digest: max((k for k in keys if k is not None), default=None) for digest, keys in groups.items()}
    assert len(found) == len(rows)
    assert all(r["keep_id"] == keep[r["text_sha256"]] and r["group_size"] == len(groups[r["text_sha256"]])
               for r in found)
    kept = [(r["text_sha256"], r["doc_id"]) for r in found if r["kept"]]
    assert sorted(kept, key=str) == sorted(keep.items(), key=str)
    named = lambda pairs: sorted(pairs, key=str)
    assert named((r["doc_id"], r["text_sha256"]) for r in found) == named(
        (k, digest) for digest, keys in groups.items() for k in keys)


def test_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
