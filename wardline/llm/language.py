"""Language identification by hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. Three letters in a row
are bound into one vector: the first two letters' vectors are rotated by their
place and all are multiplied. A text is the sum of its bound vectors, and a
language the sum over its labelled texts. Random vectors are nearly orthogonal,
so the cosine between such sums compares their letter triples.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.hashing import blocks

DIMENSIONS = 1024
UNDETERMINED = "und"

# Characters of texts handled together, with so many counted for each text beside its own.
_AT_ONCE, _PER_TEXT = 1 << 19, 1000
# Alphabets with at most so many possible triples are counted without sorting.
_COUNTED_DIRECTLY = 1 << 22
# Vectors of triples made at once.
_RUN = 2048


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """The random vector of a code point; code 0 stands for what separates words."""
    bits = np.unpackbits(np.frombuffer(np.random.default_rng(code).bytes(DIMENSIONS // 8), np.uint8))
    return bits.astype(np.int8) * 2 - 1


def text_vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the vectors of each text's letter triples.

    Letters are lower-cased; whatever lies between two words is one separator.
    Returns the sums [text, dimension], the variety of each text's triples (their
    number, where rare ones beside often repeated ones hardly count) and
    whether each text has a letter. Vectors are made and added up in runs of
    :data:`_RUN` triples, so memory doesn't grow with the alphabet.
    """
    lowered = [(t or "").lower() for t in texts]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 2
    codes = np.frombuffer("".join(f"\0{t}\0" for t in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), sizes)
    table = np.zeros(0x110000, np.int64)
    found = np.flatnonzero(np.bincount(codes, minlength=1))
    letters = np.array([0] + [c for c in found.tolist() if chr(c).isalpha()])
    table[letters] = np.arange(len(letters))
    ids = table[codes]
    has_letter = np.bincount(owner[ids > 0], minlength=len(texts)) > 0
    kept = np.ones(len(ids), bool)
    kept[1:] = (ids[1:] > 0) | (ids[:-1] > 0) | (owner[1:] != owner[:-1])
    ids, owner = ids[kept], owner[kept]
    n = len(letters)
    inside = owner[:-2] == owner[2:]
    grams = ((ids[:-2] * n + ids[1:-1]) * n + ids[2:])[inside]
    owner = owner[:-2][inside]
    if n ** 3 <= _COUNTED_DIRECTLY:
        uses = np.bincount(grams, minlength=n ** 3)
        distinct, which = np.flatnonzero(uses), (np.cumsum(uses > 0) - 1)[grams]
        uses = uses[distinct]
    else:
        distinct, which, uses = np.unique(grams, return_inverse=True, return_counts=True)
    vectors = np.stack([letter_vector(c) for c in letters.tolist()])
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)

    def bound(triples: np.ndarray) -> np.ndarray:
        return (first[triples // (n * n)] * second[triples // n % n] * vectors[triples % n]).astype(np.float32)

    sums, squares = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts))
    # Triples that many texts share are counted in a table per run; the others are added text by text.
    shared = uses * 64 >= len(texts)
    place = np.where(shared, np.cumsum(shared) - 1, -1)[which]
    common = distinct[shared]
    for start in range(0, len(common), _RUN):
        own = (place >= start) & (place < start + _RUN)
        width = min(_RUN, len(common) - start)
        counts = np.bincount(owner[own] * width + place[own] - start, minlength=len(texts) * width).reshape(-1, width)
        squares += np.einsum("ij,ij->i", counts, counts)
        sums += counts.astype(np.float32) @ bound(common[start:start + width])
    rest = place < 0
    pairs, counts = np.unique(owner[rest] * len(distinct) + which[rest], return_counts=True)
    squares += np.bincount(pairs // max(len(distinct), 1), counts.astype(np.float64) ** 2, minlength=len(texts))
    for start in range(0, len(pairs), _RUN):
        text, triple = np.divmod(pairs[start:start + _RUN], len(distinct))
        edges = np.flatnonzero(np.diff(text, prepend=-1))
        sums[text[edges]] += np.add.reduceat(
            bound(distinct[triple]) * counts[start:start + _RUN, None].astype(np.float32), edges, axis=0)
    variety = np.bincount(owner, minlength=len(texts)) ** 2 / np.maximum(squares, 1)
    return sums.astype(np.float64), variety, has_letter


def learn_profiles(docs: DataFrame, label: str = "lang", text: str = "text") -> dict[str, np.ndarray]:
    """Sum the vectors of all labelled texts per language.

    Rows with a null label are left out. Tasks return one vector per language,
    and Spark adds these up, so the driver gets one vector per language.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            labels, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for some in blocks(texts, _AT_ONCE, each=_PER_TEXT):
                vectors, own = text_vectors(texts[some])[0], np.array(labels[some])
                for name in set(labels[some]):
                    sums[name] = sums.get(name, 0) + vectors[own == name].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                          pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                         ["language", "vector"])

    labelled = docs.where(F.col(label).isNotNull()).select(F.col(label).cast("string"), text)
    rows = (labelled.mapInArrow(bundle, "language string, vector array<double>")
            .select("language", F.posexplode("vector")).groupBy("language", "pos").agg(F.sum("col").alias("col"))
            .groupBy("language").agg(F.sort_array(F.collect_list(F.struct("pos", "col"))).alias("vector"))
            .collect())
    return {r["language"]: np.array([x["col"] for x in r["vector"]]) for r in rows}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
                     with_variety: bool = False) -> DataFrame:
    """Add ``lang_pred``, the closest language, and ``score``, its cosine, to every row.

    The whole text is compared. A text that is null or has no letter is
    ``und`` with score 0, as is every text if no language was learned. With
    ``with_variety`` also adds ``variety``, the number of different letter
    triples, where rare ones beside often repeated ones hardly count. Existing
    columns of the added names are replaced.
    """
    added = ["lang_pred", "score", *(["variety"] if with_variety else [])]
    names = sorted(profiles)
    units = np.array([profiles[n] / (np.linalg.norm(profiles[n]) or 1) for n in names]).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double, variety double")
    def closest(column: pd.Series) -> pd.DataFrame:
        texts, found = column.tolist(), []
        for some in blocks(texts, _AT_ONCE, each=_PER_TEXT):
            sums, varieties, has_letter = text_vectors(texts[some])
            cosines = sums @ units.T / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
            for own, letters, variety in zip(cosines, has_letter, varieties.tolist()):
                if names and letters:
                    found.append((names[own.argmax()], float(min(max(own.max(), 0.0), 1.0)), variety))
                else:
                    found.append((UNDETERMINED, 0.0, variety))
        return pd.DataFrame(found, columns=["lang_pred", "score", "variety"])

    columns = [c for c in docs.columns if c not in added]
    found = docs.select(F.struct(*columns).alias("row"), closest(F.col(text)).alias("closest"))
    return found.select("row.*", *[f"closest.{c}" for c in added])
