"""Stages of the corpus pipeline: what the language stage keeps, and the ids in the packed sequences."""

import random

import numpy as np

import corpus_pipeline
from test_models import SENTENCES
from test_tokens import FILES, documents, ids_of


def test_short_texts_in_a_known_language_are_kept(spark):
    rng = random.Random(3)
    known = [" ".join(rng.choices(words, k=40)) for words in SENTENCES.values() for _ in range(50)]
    short = ["Merci.", "Stop!", "Nein.", "Why?", "I"]
    # Made up from Georgian letters, which no labelled text has.
    unknown = ["".join(rng.choice(" აბგდევზთიკლმნო") for _ in range(2000)) for _ in range(20)]
    rows = [(t, "en") for t in [*known, *short, "12 345", None]] + [(t, None) for t in unknown]
    docs = spark.createDataFrame(rows, "text string, lang string")
    kept = [r["text"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()]
    assert sorted(set(kept) - set(unknown)) == sorted({*known, *short})
    assert len(set(kept) & set(unknown)) < 10


def test_sequences_hold_the_ids_of_all_documents(spark):
    rows, docs = documents(spark)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    sequences = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        own = sequences.setdefault(r["sequence_id"], [])
        assert len(own) == r["offset"]
        own.extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert max(map(len, sequences.values())) <= 2048
    whole = sorted(i for _, text, _ in rows for i in ids_of(FILES[0], text))
    assert sorted(i for own in sequences.values() for i in own) == whole
