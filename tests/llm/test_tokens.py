"""Token ids, packing and token files against the tokenizers library and round trips."""

import os
import random
import unicodedata
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardline.llm import packing, token_files, tokens

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts():
    rng = random.Random(1)
    # Made up to mix kinds of white space, contractions, marks and control strings.
    fixed = ["", " ", "  a  b ", "a \n b", "\n\n  x\t y  ", "don't  'll <|endoftext|> x <|endoftext|>",
             "é  ñ 　 z", "x ́y", "a\x1c b \x85 c", "日本 語  テスト", "ΑΣ ΣΑΣ", "word " * 3000]
    return fixed + ["".join(rng.choice(" \n\tabA.'1é!_²") for _ in range(30)) for _ in range(4000)]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_the_whole_text(name):
    library, encoder = Tokenizer.from_file(path_of(name)), tokens.WordEncoder(path_of(name))
    for text in odd_texts():
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, text


@pytest.mark.parametrize("name", FILES)
def test_letters_beyond_ascii_have_the_ids_of_the_library(name):
    library, encoder = Tokenizer.from_file(path_of(name)), tokens.WordEncoder(path_of(name))
    changed = [chr(c) for c in range(128, 0x30000) if chr(c).isalpha()
               and (len(unicodedata.normalize("NFC", chr(c))) > 1 or len(chr(c).lower()) > 1 or c % 97 == 0)]
    assert len(changed) > 500
    for letter in changed:
        word = f"a{letter}b {letter}"
        expected = library.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == expected, hex(ord(letter))


def test_new_words_of_a_text_are_normalised_together():
    class Counted:
        calls = 0

        def normalize_str(self, text):
            self.calls += 1
            return normalizer.normalize_str(text)

    library, encoder = (make(path_of("word_bpe_49k.json")) for make in (Tokenizer.from_file, tokens.WordEncoder))
    normalizer, encoder.normalizer = encoder.normalizer, Counted()
    text = "Été naïf, (garçon) Ärger\nÜbung-Größe plain"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoder.normalizer.calls == 1


def test_words_of_many_texts_are_encoded_once(monkeypatch):
    class Counted:
        calls = 0

        def tokenize(self, word):
            self.calls += 1
            return model.tokenize(word)

    encoder = tokens.WordEncoder(path_of(FILES[1]))
    model, encoder.model = encoder.model, Counted()
    monkeypatch.setattr(tokens, "word_encoder", lambda path: encoder)
    texts = ["plain words, again", "again (words)\nplain", None, "", "words plain again."]
    assert [ids.tolist() for ids in tokens.document_ids(path_of(FILES[1]), texts)] == [
        ids_of(FILES[1], text) for text in texts]
    assert encoder.model.calls == 3


@pytest.mark.parametrize("name", FILES)
def test_odd_texts_side_by_side_keep_their_ids(name):
    library, texts = Tokenizer.from_file(path_of(name)), odd_texts() + ["a\0b, c", "\0", "x,'s y's, 'll.a"]
    for text, ids in zip(texts, tokens.WordEncoder(path_of(name)).encode_all(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_few_remembered_words_give_the_same_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 1000)
    for name in FILES:
        library, encoder = Tokenizer.from_file(path_of(name)), tokens.WordEncoder(path_of(name))
        for text in ["one two, three.\nFour", "two one" * 90, "one two, three.\nFour"]:
            expected = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected
            assert encoder.held <= 1000


def documents(spark):
    rng = random.Random(2)
    rows = [(i * 3 % 211, "lorem ipsum dolor " * rng.choice([0, 1, 5, 60, 900]), i) for i in range(211)]
    rows += [(500, None, 1), (501, "", 1), (7, "again", 2), (7, "again", 2), (None, "no key", 3)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)


def ids_of(name, text):
    return Tokenizer.from_file(path_of(name)).encode(text or "", add_special_tokens=False).ids + [1]


def test_packing_places_every_id_once(spark):
    rows, docs = documents(spark)
    packed = packing.pack_documents(docs, path_of(FILES[0]), 256, keep_ids=True).collect()
    whole = sorted(((k is None, k or 0), ids_of(FILES[0], t)) for k, t, _ in rows)
    assert sum(r["length"] for r in packed) == sum(len(ids) for _, ids in whole)
    expected = sorted(((none, k), s, zlib.crc32(np.array(ids[s:s + 256], "<u4").tobytes()), len(ids))
                      for (none, k), ids in whole for s in range(0, len(ids), 256))
    found = sorted(((r["doc_id"] is None, r["doc_id"] or 0), r["start"], r["ids_crc32"], r["doc_tokens"])
                   for r in packed)
    assert found == expected
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in packed)
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    least = -(-sum(len(ids) for _, ids in whole) // 256)
    assert sorted(sequences) == list(range(len(sequences))) and len(sequences) <= 1.02 * least + 1


def test_fullest_subset_matches_all_subsets():
    rng = random.Random(4)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(0, 5))}
        room = rng.randint(0, 60)
        sums = {0}
        for length, number in counts.items():
            sums = {s + length * k for s in sums for k in range(number + 1)}
        chosen = packing.fullest_subset(counts, room)
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)
        assert all(c <= counts[n] for n, c in chosen.items())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, path_of(FILES[0])).count() == 0
    assert token_files.read_token_files(token_files.token_blocks(empty, path_of(FILES[1]))).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 5, 1000, 60_000])
def test_pair_compression_round_trip(size):
    rng = np.random.default_rng(size)
    for ids in (np.minimum(rng.zipf(1.3, size), 49_000).astype(np.uint32), np.full(size, 7, np.uint32)):
        block = token_files.compress(ids)
        assert np.array_equal(token_files.decompress(block), ids)
        for _ in range(10):
            a, b = sorted(rng.integers(0, size + 1, 2).tolist())
            assert np.array_equal(token_files.decompress(block, a, b), ids[a:b])
        if size == 60_000:
            assert len(block.symbols) < 0.8 * size


def test_token_files_round_trip(spark, scratch, monkeypatch):
    rows, docs = documents(spark)
    token_files.write_token_files(docs, f"{scratch}/tokens", path_of(FILES[1]))
    found = token_files.read_token_files(spark.read.parquet(f"{scratch}/tokens")).collect()
    assert len(found) == len(rows)
    start = 0
    for row, (key, text, _) in zip(sorted(found, key=lambda r: r["start"]),
                                   sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))):
        ids = np.array(ids_of(FILES[1], text), "<u4")
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (key, start, len(ids))
        assert row["ids"] == ids.tobytes() and row["ids_crc32"] == zlib.crc32(row["ids"])
        start += len(ids)
