"""Language profiles and the n-gram model: held-out accuracy and the laws of probability."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from wardline.llm import language, ngram_model

SENTENCES = {  # made up from common words
    "en": "the house of the man was there and he had not seen it with them when they were young".split(),
    "de": "das haus von dem mann war nicht dort und er hatte sich auch schon früher gefragt wenn ich".split(),
    "fr": "la maison de cet homme est dans une rue et il avait pas encore vu tous les enfants que nous".split(),
}


def labelled(spark, seed, number):
    rng = random.Random(seed)
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(8, 40))), lang, 0.5)
            for lang, words in SENTENCES.items() for i in range(number)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_language_of_held_out_texts(spark):
    profiles = language.learn_profiles(labelled(spark, 1, 30)[1])
    rows, docs = labelled(spark, 2, 30)
    found = language.predict_language(docs, profiles).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)


def test_texts_without_letters_are_undetermined(spark):
    profiles = language.learn_profiles(labelled(spark, 1, 3)[1])
    docs = spark.createDataFrame([(None,), ("",), ("12 345 !?",), ("the",), ("日本語のテキスト",)], "text string")
    found = [r["lang_pred"] for r in language.predict_language(docs, profiles).collect()]
    assert found[:3] == ["und"] * 3 and found[3] == "en" and found[4] in profiles
    assert [r["lang_pred"] for r in language.predict_language(docs, {}).collect()] == ["und"] * 5
    assert language.learn_profiles(spark.createDataFrame([("x", None)], "text string, lang string")) == {}


def plain_vector(text):
    """Sum of the bound vectors of a text's triples, and their variety, triple by triple."""
    letters = " ".join("".join(c if c.isalpha() else " " for c in (text or "").lower()).split())
    codes = [0, *[ord(c) if c != " " else 0 for c in letters], 0] if letters else [0]
    counts = Counter(zip(codes, codes[1:], codes[2:]))
    total = np.zeros(language.DIMENSIONS)
    for (a, b, c), n in counts.items():
        total += n * (np.roll(language.letter_vector(a), 2).astype(int) * np.roll(language.letter_vector(b), 1)
                      * language.letter_vector(c))
    return total, sum(counts.values()) ** 2 / max(sum(n * n for n in counts.values()), 1)


def test_vectors_of_texts_equal_sums_over_their_triples():
    rng = random.Random(8)
    texts = ["ab", "", "a--b", None, "12", "Straße, STRASSE", "ab ab ab"]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 300))) for letters in
              ["abc ", "abcdefghijklmnopqrstuvwxyz .", [chr(c) for c in range(0x4E00, 0x5600)]] for _ in range(20)]
    sums, variety, has_letter = language.text_vectors(texts)
    for i, text in enumerate(texts):
        total, expected = plain_vector(text)
        assert np.array_equal(sums[i], total) and math.isclose(variety[i], expected), text
        assert has_letter[i] == any(c.isalpha() for c in text or "")


def test_large_alphabets_take_little_memory():
    rng = np.random.default_rng(1)
    # Made up: a thousand texts of random letters, in which hardly a triple repeats.
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9FA5, 1000))) for _ in range(1000)]
    tracemalloc.start()
    language.text_vectors(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 << 20


@pytest.fixture(scope="module")
def model(spark):
    texts = ["a b a b c", "A b", None, "", "b c c\tb", "a b d e f", "g h a b", "a c"]
    return texts, ngram_model.learn_bigrams(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_probabilities_sum_to_one_after_every_word(model):
    texts, learned = model
    words = sorted({w for t in texts for w in (t or "").lower().split()})
    assert learned.distinct == len(words) + 1
    for before in [*words, "unseen"]:
        start = ngram_model.score_texts(learned, [before])["score"][0]
        # A longer text's first two words differ from the shorter one in the end token alone.
        end = ngram_model.score_texts(learned, [f"{before} {before}"])
        total = 0.0
        for word in [*words, "never"]:
            both = ngram_model.score_texts(learned, [f"{before} {word}", word])["score"]
            first = ngram_model.score_texts(learned, [word])["score"][0]
            opening = first - closing(learned, word)
            total += 10 ** (both[0] - closing(learned, word) - (start - closing(learned, before)))
            assert opening < 0 and end["n_tokens"][0] == 3
        total += 10 ** closing(learned, before)
        assert math.isclose(total, 1, rel_tol=1e-9)


def closing(learned, word):
    """Log10 probability of the end after a word: what one more text of that word adds, less its opening."""
    once = ngram_model.score_texts(learned, [word])["score"][0]
    twice = ngram_model.score_texts(learned, [f"{word} {word}"])["score"][0]
    thrice = ngram_model.score_texts(learned, [f"{word} {word} {word}"])["score"][0]
    assert math.isclose(thrice - twice, twice - once, rel_tol=1e-9)
    return once - opening_of(learned, word)


def opening_of(learned, word):
    """Log10 probability of a word at the start, from the model's tables."""
    number = ngram_model._numbers(learned.words, ngram_model._tokens([word])[0])
    end = number[-1]
    first = np.array([number[0]])
    seen = learned.preceding.take(first, "n") if first[0] >= 0 else np.zeros(1)
    kinds = int(learned.pairs.offsets[-1])
    lower = (seen - learned.word_discounts.of(seen)) / kinds + learned.unseen_share / (learned.distinct + 1)
    context = {c: learned.contexts.take(np.array([end]), c)[0] for c in ("total", "once", "twice", "more")}
    backoff = sum(d * context[c] for d, c in zip(learned.pair_discounts, ("once", "twice", "more")))
    row = learned.pairs.find(np.array([end << 32 | first[0]]), "key") if first[0] >= 0 else np.array([-1])
    n = learned.pairs.take(row, "n") if row[0] >= 0 else np.zeros(1)
    return math.log10(((n - learned.pair_discounts.of(n) + backoff * lower) / context["total"])[0])


def plain_score(texts, asked):
    """Interpolated modified Kneser-Ney over pairs of words, from its definition."""
    split = lambda text: [None, *(text or "").lower().split(), None]
    pairs = Counter(pair for t in texts for pair in zip(split(t), split(t)[1:]))
    preceding = Counter(second for _, second in pairs)

    def discounts(counts):
        n1, n2, n3, n4 = (sum(n == c for n in counts.values()) for c in (1, 2, 3, 4))
        share = n1 / (n1 + 2 * n2)
        found = [c - (c + 1) * share * b / a if a and b else share * c
                 for c, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        found = [min(max(d, 0.01 * c), 0.99 * c) for c, d in enumerate(found, 1)]
        return lambda n: found[min(n, 3) - 1] if n else 0

    of_pair, of_word = discounts(pairs), discounts(preceding)
    spare = sum(map(of_word, preceding.values())) / len(pairs)

    def probability(first, second):
        n = preceding[second]
        lower = (n - of_word(n)) / len(pairs) + spare / (len(preceding) + 1)
        after = {p: c for p, c in pairs.items() if p[0] == first}
        if not after:
            return lower
        total, n = sum(after.values()), pairs[first, second]
        return (n - of_pair(n) + sum(map(of_pair, after.values())) * lower) / total

    return sum(math.log10(probability(*pair)) for pair in zip(split(asked), split(asked)[1:]))


@pytest.mark.parametrize("rows", [ngram_model.SHARD_ROWS, 5])
def test_scores_follow_the_definition_however_shards_are_cut(spark, monkeypatch, rows):
    monkeypatch.setattr(ngram_model, "SHARD_ROWS", rows)
    rng = random.Random(8)
    # Made up: one word makes up a third of all, so its followers need several shards.
    word = lambda: "the" if rng.random() < 0.3 else f"w{min(int(rng.expovariate(0.08)), 60)}"
    texts = [" ".join(word() for _ in range(rng.randrange(30))) for _ in range(60)] + [None, ""]
    learned = ngram_model.learn_bigrams(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    asked = [*texts[:20], None, "", "never seen", "the never the w1 W2"]
    found = ngram_model.score_texts(learned, asked)["score"]
    assert np.allclose(found, [plain_score(texts, t) for t in asked], rtol=1e-9)
    if rows == 5:
        of_the = ngram_model._numbers(learned.words, ngram_model._tokens(["the"])[0])[0]
        held = [s for s in learned.pairs.shards if s.first >> 32 == of_the]
        assert len(held) > 3 and max(s.rows for s in learned.pairs.shards) < 40


def test_base_score_counts_words(model):
    texts, learned = model
    tokens = [w for t in texts for w in [*(t or "").lower().split(), None]]
    counts, distinct = Counter(tokens), len(set(tokens))
    asked = ["a b zz", None, "C  c", "zz"]
    found = ngram_model.score_texts(learned, asked)
    for i, text in enumerate(asked):
        own = [*(text or "").lower().split(), None]
        expected = sum(math.log10((counts[w] + 0.1) / (len(tokens) + 0.1 * (distinct + 1))) for w in own)
        assert math.isclose(found["base_score"][i], expected, rel_tol=1e-12)
        assert (found["n_tokens"][i], found["n_known"][i]) == (len(own), sum(w in counts for w in own))


def test_model_beats_word_frequencies_on_held_out_text(spark):
    rng = random.Random(6)
    follows = {w: rng.sample(range(50), 3) for w in range(50)}

    def text():
        word, words = rng.randrange(50), []
        for _ in range(60):
            words.append(f"w{word}")
            word = rng.choice(follows[word])
        return " ".join(words)

    learned = ngram_model.learn_bigrams(spark.createDataFrame([(text(),) for _ in range(200)], "text string"))
    docs = spark.createDataFrame([(text(), 1) for _ in range(20)] + [(None, 2)], "text string, score int")
    found = ngram_model.score_documents(docs, learned).collect()
    assert sum(r["score"] for r in found) > 0.5 * sum(r["base_score"] for r in found)


def test_model_of_no_text(spark):
    learned = ngram_model.learn_bigrams(spark.createDataFrame([], "text string"))
    found = ngram_model.score_texts(learned, ["a b", None])
    assert found["score"].tolist() == [0, 0] and found["n_known"].tolist() == [0, 0]
