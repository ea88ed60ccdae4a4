"""Token ids of whole texts by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardline.llm.hashing import blocks

# Closes every document.
END_ID = 1

# Characters of texts whose words are looked up together.
_AT_ONCE = 4 << 20
# Memory for the words and pieces whose ids a worker remembers, and what each takes beside its letters.
REMEMBERED_BYTES = 40 << 20
_ENTRY_BYTES = 200
# One byte each, to tell which words have appeared.
_MARKS = 1 << 23

# Byte-level vocabularies write printable bytes as themselves and all others, in order, from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_SYMBOLS = "".join(chr(b if b in _PRINTABLE else 256 + _OTHERS.index(b)) for b in range(256))
_SPACE_SYMBOL = _BYTE_SYMBOLS[32]

_MIXED_SPACE, _BEFORE_SPACE = re.compile(r"\s "), re.compile(r"(?<=\S)(?= )")

# Words of letters, digits, punctuation and single line breaks, and the pieces that the vocabularies never
# join. Signs that may open a contraction or a control token are left out.
_SIGNS = r"!\"#$%&()*+,\-./:;=?@\[\\\]^`{}~"
_PIECES = re.compile(rf" ?[^\W_]+| ?[{_SIGNS}]+|\n")
_PLAIN = re.compile(rf" ?(?:[^\W_]|[{_SIGNS}])+(?:\n(?:[^\W_]|[{_SIGNS}])+)*")

# Borders between Latin letters or digits and those signs.
_LATIN = "0-9A-Za-zÀ-ÖØ-öø-ɏ"
_BORDERS = [rf"([{_LATIN}])([{_SIGNS}])", rf"([{_SIGNS}])([{_LATIN}])"]
# Marks the cuts in texts whose words keep their space.
_CUT = "\0"

_packers = [struct.Struct(f"<{n}I").pack for n in range(64)]


def _spelt(letters: str) -> str:
    """Letters as a byte-level vocabulary writes their bytes."""
    return codecs.charmap_decode(letters.encode(), "strict", _BYTE_SYMBOLS)[0]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder for a vocabulary file, kept for all later tasks of a worker."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    The vocabularies split a text before they merge bytes, and never join what
    lies on both sides of a space that follows other text, nor a word with
    punctuation or a line break. So a text cut there has the same ids as the
    whole text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.keeps_space = self.tokenizer.encode(" a").ids != self.tokenizer.encode("a").ids
        self.lowers = self.tokenizer.encode("A").ids == self.tokenizer.encode("a").ids
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.seen = bytearray(_MARKS)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers, without an end id."""
        return self.encode_all([text])[0].tobytes()

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without end ids. Every different word of the texts is looked up once."""
        whole = {}
        if self.keeps_space:
            # Spaces at the start or beside other white space, where a cut could part a run.
            whole = {i: b"".join(self._ids_of_words(_BEFORE_SPACE.split(text))) for i, text in enumerate(texts)
                     if text[:1] == " " or _CUT in text or _MIXED_SPACE.search(text)}
            texts = ["" if i in whole else text.replace(" ", _CUT + " ") for i, text in enumerate(texts)]
        else:
            texts = [text.replace("\n", " ") for text in texts]
        cut = _CUT if self.keeps_space else " "
        marked = pa.array(texts, pa.string())
        for border in _BORDERS:
            marked = pc.replace_substring_regex(marked, border, rf"\1{cut}\2")
        split = pc.split_pattern(marked, cut)
        starts, coded = split.offsets.to_numpy(), split.values.dictionary_encode()
        ids = pa.array(self._ids_of_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        _, ends, data = ids.take(coded.indices).buffers()
        cuts = np.frombuffer(ends, np.int64)[starts] // 4
        flat = np.frombuffer(data, "<u4", cuts[-1]) if cuts[-1] else np.zeros(0, "<u4")
        return [np.frombuffer(whole[i], "<u4") if i in whole else flat[a:b]
                for i, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist()))]

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        known = self.known
        new = set(words).difference(known)
        if not new:
            return list(map(known.__getitem__, words))
        self._learn_all(new)
        ids = list(map(known.__getitem__, words))
        # Most words never come again, so a word is remembered from its second appearance on.
        for word in new:
            mark = hash(word) % _MARKS
            if not self.seen[mark]:
                self.seen[mark] = 1
                self._forget(word)
        if self.held > REMEMBERED_BYTES:
            self._forget_others(words)
        return ids

    def _forget_others(self, words: list[str]) -> None:
        """Keep the first of these words, among which are the frequent ones, in half of the memory."""
        before, self.known, self.held = self.known, {}, 0
        for word in dict.fromkeys(words):
            if word in before:
                self._remember(word, before[word])
                if self.held > REMEMBERED_BYTES // 2:
                    self._forget(word)
                    break

    def _forget(self, word: str) -> None:
        del self.known[word]
        self.held -= _ENTRY_BYTES + 4 * len(word)

    def _learn_all(self, words: set[str]) -> None:
        """Encode the new words of a text, those of letters together."""
        if self.keeps_space:
            for word in words:
                self._learn(word)
            return
        letters, composed, known = set(), [], self.known
        for word in words:
            if word.isalpha():
                letters.add(word)
            elif _PLAIN.fullmatch(word) and len(pieces := _PIECES.findall(word)) > 1:
                composed.append((word, pieces))
                letters.update([piece for piece in pieces if piece not in known and piece.isalpha()])
            else:
                self._learn(word)
        # Plain letters need no normalising, only other ones do.
        plain = set(filter(str.isascii, letters))
        self._learn_letters(list(plain))
        self._learn_letters(list(letters - plain))
        for word, pieces in composed:
            self._remember(word, b"".join([known.get(piece) or self._learn(piece) for piece in pieces]))

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters, normalised and spelt in one go, which is faster than one by one."""
        joined = " ".join(words)
        if self.normalizer and not joined.isascii():
            joined = self.normalizer.normalize_str(joined)
        elif self.lowers:
            joined = joined.lower()
        spelt = joined.split(" ")
        if len(spelt) != len(words) or not "".join(spelt).isalpha():
            # A letter fell apart when normalised, so every word is looked at on its own.
            for word in words:
                self._learn(word)
            return
        if not joined.isascii():
            spelt = _spelt(joined).split(_SPACE_SYMBOL)
        tokenize, known = self.model.tokenize, self.known
        for word, symbols in zip(words, spelt):
            known[word] = self._ids_of([token.id for token in tokenize(symbols)])
        self.held += _ENTRY_BYTES * len(words) + 4 * sum(map(len, words))

    def _learn(self, word: str) -> bytes:
        """Encode a new word. Plain ones are put together from pieces, of which far fewer differ."""
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            ids = self._merged(word)
        elif _PLAIN.fullmatch(word) and len(pieces := _PIECES.findall(word)) > 1:
            ids = b"".join([self.known.get(piece) or self._learn(piece) for piece in pieces])
        else:
            ids = self._encoded(word)
        return self._remember(word, ids)

    def _remember(self, word: str, ids: bytes) -> bytes:
        self.known[word] = ids
        self.held += _ENTRY_BYTES + 4 * len(word)
        return ids

    def _encoded(self, text: str) -> bytes:
        return self._ids_of(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _merged(self, letters: str) -> bytes:
        """Ids of one word of letters by the vocabulary's merges alone.

        The library's full encoding also aligns every id with the text, which takes most of its time.
        """
        if self.normalizer and not letters.isascii():
            normal = self.normalizer.normalize_str(letters)
            if not normal.strip(" ").isalpha():
                # Marks that part from their letter split the word.
                return self._encoded(letters)
            letters = normal
        elif self.lowers:
            letters = letters.lower()
        space = letters[0] == " "
        if space:
            letters = letters[1:]
        if not letters.isascii():
            letters = _spelt(letters)
        return self._ids_of([token.id for token in self.model.tokenize(
            _SPACE_SYMBOL + letters if space and self.keeps_space else letters)])

    @staticmethod
    def _ids_of(ids: list[int]) -> bytes:
        return _packers[len(ids)](*ids) if len(ids) < len(_packers) else struct.pack(f"<{len(ids)}I", *ids)


def document_ids(path: str, texts: list[str | None]) -> Iterator[np.ndarray]:
    """Ids of each text followed by the end id; a null text has the end id alone."""
    encoder, end = word_encoder(path), np.array([END_ID], "<u4")
    for some in blocks(texts, _AT_ONCE):
        for ids in encoder.encode_all([text or "" for text in texts[some]]):
            yield np.concatenate([ids, end])
