"""Near duplicates against a plain search over all pairs."""

import random
import re

import pytest
import xxhash

from wardline.llm.components import connected_components
from wardline.llm.near_duplicates import (drop_near_duplicates, groups_kept_equal, near_duplicate_groups,
                                          similar_fingerprints, simhash)


def plain_simhash(text):
    """Bit by bit, from the definition."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def plain_components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A b C d", "a b c d e f a b c d e f",
                                  "é ß x   y z Ä q", "x " * 5000])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash(text) == plain_simhash(text)


@pytest.mark.parametrize("equal_groups", [3, 5])
def test_every_close_pair_is_found_once(spark, equal_groups):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for distance in range(1, 8):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), distance)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "bits long")
    found = [tuple(r) for r in similar_fingerprints(rows, "bits", 4, equal_groups).collect()]
    close = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 4}
    assert len(found) == len(set(found)) and set(found) == close


def test_cells_of_fingerprints_never_pass_through_the_driver(spark):
    rows = spark.createDataFrame([(i,) for i in range(9)], "bits long")
    plan = similar_fingerprints(rows, "bits", 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_never_pass_through_the_driver(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(9)], "doc_id long, text string")
    plan = near_duplicate_groups(docs)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\w+Join", plan)[0] == "SortMergeJoin"


def test_cells_stay_small_in_larger_tables():
    assert [groups_kept_equal(rows, 4) for rows in (0, 10 ** 6, 10 ** 7, 10 ** 8, 10 ** 10)] == [3, 3, 4, 5, 8]


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    links = chain + [(100, b) for b in range(101, 130)] + [(7, 3), (3, 7), (200, 200), (300, 299), (299, 298)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link}
    expected = {n: c for n, c in plain_components(nodes, links).items() if n != c}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def texts_with_copies():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    texts = [" ".join(word() for _ in range(400)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)]
    for i, text in enumerate(texts[:6]):
        words = text.split()
        words[i * 10] = word()
        rows += [(100 + i, " ".join(words)), (200 + i, text.upper())]
    return rows + [(300, None), (301, ""), (302, " \n "), (303, "short"), (304, "short")]


def test_groups_match_all_pairs(spark):
    rows = texts_with_copies()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, key string, first int")
    marks = {k: plain_simhash(t) for k, t in rows}
    links = [(a, b) for a in marks for b in marks if a < b
             and bin((marks[a] ^ marks[b]) & (1 << 64) - 1).count("1") <= 4]
    expected = plain_components(marks, links)
    found = {r["doc_id"]: (r["simhash"], r["component"]) for r in near_duplicate_groups(docs).collect()}
    assert found == {k: (marks[k], expected[k]) for k in marks}
    assert any(expected[100 + i] == i for i in range(6))
    kept = drop_near_duplicates(docs)
    assert kept.columns[0] == "doc_id" and set(kept.columns) == set(docs.columns)
    assert {r["doc_id"] for r in kept.collect()} == {k for k, c in expected.items() if k == c}


def test_empty_table_and_null_keys(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicate_groups(spark.createDataFrame([(None, "a b"), (1, None), (1, None)], schema)).collect()
    assert len(rows) == 3


def test_one_row_of_a_group_stays_whatever_its_key(spark):
    rows = [(1, "a b c d e", "x"), (1, "a b c d e", "x"), (2, "A b c d e", None), (None, "a b c d e", "y"),
            (1, "something else entirely here", "z"), (None, "only without a key", "k"),
            (None, "only without a key", "k"), (3, None, "n"), (4, "", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "", r["simhash"]) for r in kept.collect()) == [
        (0, "only without a key", "k"), (1, "a b c d e", "x"), (1, "something else entirely here", "z"), (3, "", "n")]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
