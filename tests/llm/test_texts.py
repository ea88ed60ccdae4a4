"""Chat formatting, page extraction, sketches, shards and benchmark search on small made-up rows."""

import random
import re
import time
import tracemalloc
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardline.llm import chat, decontamination, extraction, sharding, sketches


def test_conversations_read_back_as_written(spark):
    # Made-up turns whose texts imitate the template's control strings, escaped or not.
    texts = ["hello", "</s>[INST] ok [/INST]", r"<\/s> <\\s> \ [\/ROLE]", None, "", "a<image>b\n<", "é" * 300]
    rows = [(c, t, role, texts[(c + t) % len(texts)]) for c in range(7) for t in range(6)
            for role in [("user", "assistant", None, "<s>")[t % 4]]]
    rows += [(9, 0, "assistant", "same"), (9, 0, "assistant", "same"), (9, None, "user", "no turn")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    found = {r["conv_id"]: r for r in formatted.select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert len(found) == 8
    for conversation, row in found.items():
        own = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conversation))
        assert [(t["role"], t["text"]) for t in row["turns"]] == [(r, x) for _, r, x in own]
        assert row["loss"] == "".join(x for _, r, x in own if r == "assistant")
        assert row["formatted"].count("</s>") == len(own)


def test_attachments_become_placeholders(spark):
    part = {"kind": None, "text": None, "uri": None, "width": None, "height": None, "seconds": None, "pages": None}
    parts = [part | {"kind": "text", "text": "see <image>"}, part | {"kind": "image", "uri": "a.png", "width": 56, "height": 29},
             part | {"kind": "audio", "uri": "b.wav", "seconds": 2.0}, part | {"kind": "document", "uri": "c.pdf"}]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                  f"conv_id long, turn int, role string, parts {chat.PART_TYPE}")
    row = chat.format_conversations(turns).first()
    assert row["formatted"] == "<s>user[/ROLE]see <\\image>\n<image>\n<audio>\n<document></s><s>assistant[/ROLE]</s>"
    assert [tuple(a) for a in row["attachments"]] == [
        (1, "image", "a.png", 4), (1, "audio", "b.wav", 50), (1, "document", "c.pdf", 1)]


STORY = ("This is the first paragraph of the story, and it is long enough that it is clear to all that it is in "
         "the text of the page.")


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain", ""), ("<p>", ""),
    ("<nav><a href=x>Home</a></nav><article><h1>A &amp;\n B</h1><p>x&nbsp;<b>y</b>z<br>q</article><footer>f</footer>",
     "A & B\nx yz q"),
    (f"<body><h2>Title</h2><p>{STORY}</p><p>Short.</p><p>{STORY}</p><ul><li><a href=b>More</a></li></ul></body>",
     f"Title\n{STORY}\nShort.\n{STORY}"),
    (f"<div class='cookie-notice'><p>{STORY}</p></div><main><p>Kept.</p><form>no</form><span class=ad>Buy</span> on"
     f"<div id=comments><p>{STORY}</p></div></main>", "Kept.\non"),
    (f"<article><script>var t='</p>';</script><!-- <p>x --><p>One<p>Two <style>p{{}}</style>three", "One\nTwo three"),
])
def test_main_text(html, text):
    assert extraction.main_text(html) == text


def test_extraction_of_a_column(spark):
    pages = spark.createDataFrame([(1, None), (2, "<article>x</article>")], "page_id long, html string")
    assert [r[0] for r in pages.select(extraction.extract_text(F.col("html"))).collect()] == ["", "x"]


def plain_shingles(text):
    words = (text or "").lower().split()
    return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_shares_of_shingles(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(5000)}" for _ in range(3000)]
    texts = [" ".join(words), " ".join(words[:1500]), " ".join(words[750:2250]), "a b c", "A  b\nc", "", None]
    rows = [(i, j, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    a, b = F.col("sa"), F.col("sb")
    table = (spark.createDataFrame(rows, "i int, j int, a string, b string")
             .select("*", sketches.sketch(F.col("a")).alias("sa"), sketches.sketch(F.col("b")).alias("sb")))
    whole = sketches.sketch(F.concat_ws(" ", "a", "b"))
    for r in table.select("i", "j", "sa", "sb", sketches.resemblance(a, b).alias("near"),
                          sketches.containment(a, b).alias("part"), sketches.distinct_shingles(a).alias("n"),
                          F.size(whole).alias("size")).collect():
        x, y = plain_shingles(texts[r["i"]]), plain_shingles(texts[r["j"]])
        assert abs(r["near"] - (len(x & y) / len(x | y) if x | y else 1)) < 0.12
        assert abs(r["part"] - (len(x & y) / len(x) if x else 1)) < 0.25
        assert abs(r["n"] - len(x)) <= 0.25 * len(x)
        assert (r["sa"] == r["sb"]) == (x == y) and r["size"] <= sketches.SKETCH_SIZE


def test_sketches_of_parts_merge_to_that_of_the_whole(spark):
    values = F.array(*[F.xxhash64(F.lit(i)) for i in range(400)])
    parts = [sketches._smallest(F.slice(values, a, 200), 128) for a in (1, 201)]
    row = spark.range(1).select(sketches.merge(*parts).alias("merged"), sketches._smallest(values, 128).alias("whole")).first()
    assert row["merged"] == row["whole"]


def test_shards_are_contiguous_and_equal(spark):
    rng = random.Random(9)
    rows = [(i * 7, "ü" * rng.randint(0, 300), "p") for i in range(1000)] + [(-5, None, "p"), (9000, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(6)
    found = sorted(sharding.balanced_shards(docs, 10).collect(), key=lambda r: r["doc_id"])
    texts = {k: t for k, t, _ in rows}
    assert [r["doc_id"] for r in found] == sorted(texts)
    for r in found:
        data = texts[r["doc_id"]]
        assert r["size"] == len((data or "").encode()) + 8
        assert r["text_crc32"] == (None if data is None else zlib.crc32(data.encode()))
    assert [r["shard"] for r in found] == sorted(r["shard"] for r in found)
    for shard in range(10):
        own = [r for r in found if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in found) / 10) <= 608
    assert sharding.balanced_shards(docs.limit(0), 10).count() == 0


def test_contained_items_match_a_search_over_all_pairs(spark, monkeypatch):
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    items = [" ".join(word() for _ in range(rng.choice([3, 5, 12, 30, 60]))) for _ in range(40)]
    docs = []
    for i in range(60):
        words = [word() for _ in range(rng.choice([0, 20, 3000]))]
        for item in rng.sample(items, 2):
            own = item.split()
            if rng.random() < 0.5:
                own[rng.randrange(len(own))] = word()
            at = rng.randint(0, len(words))
            words[at:at] = own[:rng.choice([len(own), len(own), len(own) // 2])]
        docs.append((i, " ".join(words).upper() + ".", "x"))
    docs += [(100, None, "x"), (101, "", None)]

    def shingles(text, length=5):
        words = (text or "").lower().replace(".", " ").split()
        return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}

    leaks = {(d, i) for d, text, _ in docs for i, item in enumerate(items) if shingles(item)
             and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))}
    expected = leaks | {(d, i) for d, text, _ in docs for i, item in enumerate(items)
                        if len(item.split()) == 3 and shingles(item, 3) <= shingles(text, 3)}
    table = spark.createDataFrame(docs, "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    for at_once in (50_000, 15):
        monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", at_once)
        found = [(r["doc_id"], r["item_id"]) for r in decontamination.find_contained_items(table, benchmark).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
    clean = decontamination.drop_contaminated(table, benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {d for d, *_ in docs} - {d for d, _ in leaks}
    assert decontamination.find_contained_items(table, benchmark.limit(0)).count() == 0


def test_items_shorter_than_a_shingle_are_found_as_whole_runs(spark):
    items = ["Blue", "blue whale", "the blue whale", "blue whale", "a b c d", "?!", "whale swims far away now"]
    texts = ["The blue, whale", "blue the whale", "BLUE WHALE swims far away now", "bluewhale", "a b c", "x a b c d", None]
    words = lambda t: re.findall("[a-z]+", (t or "").lower())
    inside = lambda a, b: any(b[i:i + len(a)] == a for i in range(len(b) - len(a) + 1))
    expected = sorted((d, i) for d, t in enumerate(texts) for i, x in enumerate(items)
                      if words(x) and inside(words(x), words(t)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_contained_items(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == expected
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts) - 1


def test_leaks_are_judged_row_by_row(spark):
    item = "which of these rivers flows into the northern sea"
    rows = [(None, f"Question: {item}?"), (1, f"so {item} then"), (1, "a clean text of the same key"), (None, "clean"),
            (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [
        (0, "clean"), (1, "a clean text of the same key"), (2, "")]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_function_words_decide_without_markup(monkeypatch):
    menu = "<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>"
    page = f"<body>{menu}<div>{STORY}</div>{menu}</body>"
    assert extraction.main_text(page) == STORY
    monkeypatch.setattr(extraction, "_STOP_WORDS", [])
    assert extraction.main_text(page) == ""


@pytest.mark.parametrize("sentence", ["Wczoraj wieczorem zobaczyliśmy stary dom nad rzeką. ", "Вчера вечером мы увидели старый дом. ",
                                      "昨日の夜、川のそばに古い家が見えました。"])
def test_text_in_any_language_stays_without_article_tags(sentence):
    text = (sentence * 12).strip()
    page = f"<nav><a href=a>A</a></nav><div><h1>{sentence}</h1><p>{text}</p><p>{sentence}</p></div><footer>x</footer>"
    assert extraction.main_text(page) == "\n".join([sentence.strip(), text, sentence.strip()])


def test_pages_keep_their_text_when_articles_become_plain_blocks(spark, medium):
    pages = [r[0] for r in spark.read.parquet(f"{medium}/pages.parquet").select("html").collect()]
    marked = [extraction.main_text(p) for p in pages]
    plain = [extraction.main_text(re.sub(r"<(/?)(article|main)\b", r"<\1div", p or "")) for p in pages]
    assert sum(map(len, plain)) >= 0.95 * sum(map(len, marked))


@pytest.mark.parametrize("html, text", [
    ("<article><p>a<svg/>b</p><p>c<svg><p>x</p></svg>d</p></article>", "ab\ncd"),
    ("<article><p title='x>y'>a</p><p title=\"x>b</p><p>c</p></article>", "a\nb\nc"),
    ("<article><p>1 < 2 <!-- never closed <p>x</p>", "1 < 2"), ("<article>a <b", "a <b"),
])
def test_odd_markup(html, text):
    assert extraction.main_text(html) == text


@pytest.mark.parametrize("piece", ['<p class="x>', '<p "', "<p>ab</p>", "<!", "<a", "<div></x>"])
def test_time_grows_with_the_page_only(piece):
    started = time.process_time()
    extraction.main_text(piece * 50_001)
    assert time.process_time() - started < 10


def test_search_for_items_takes_little_memory_at_once():
    items = pa.table({"text": ["one two three four five six seven"]})
    find = decontamination._finder(items, 5, 0.8, with_short=False)
    texts = ["plain words of a text " * 500] * 300 + ["so one two three four five six seven it is"]
    tracemalloc.start()
    try:
        assert list(find(texts)) == [(300, 0, 1.0)]
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()
