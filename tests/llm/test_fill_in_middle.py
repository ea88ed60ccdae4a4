"""Fill-in-the-middle texts against a plain version, and their round trip."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from wardline.llm import fill_in_middle as fim


def plain_version(key, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(tokens)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", text, None, None
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_every_text_is_cut_as_the_plain_version_cuts_it(spark):
    rng = random.Random(3)
    # Made up: parts of markers beside cuts, replacement signs, line breaks, letters beyond 16 bits.
    odd = [None, "", " ", "a", "<", "<P", "x<P>y", "<M>", "P><S", "$1 \\2 $", "a\nb\r\n\x00c d", "\U0001d400𝄞é ß",
           "x" * 70_000, "word, " * 40_000, "日本語" * 30_000]
    texts = odd + ["".join(rng.choice(["<", "P>", "S>", "M>", "ab", " ", "é", "7", "\n", "𝄞"])
                           for _ in range(rng.randint(0, 40))) for _ in range(600)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no key", "x"), (3, "a", "x"), (3, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    own = lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["n"])
    expected = sorted(((k is None, k or 0, plain_version(k, t)[0]), plain_version(k, t), t or "") for k, t, _ in rows)
    assert len(found) == len(rows)
    for row, (key, wanted, text) in zip(sorted(found, key=own), expected):
        assert own(row) == key and row["text"] == text == row["back"]
        assert (row["n"], row["form"], row["output"], row["prefix_chars"], row["middle_chars"]) == wanted
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
