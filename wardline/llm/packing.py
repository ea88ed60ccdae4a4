"""Packing of tokenised documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.hashing import blocks
from wardline.llm.ranges import shuffle_parts
from wardline.llm.tokens import document_ids
from wardline.session import materialise


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, key: str = "doc_id",
                 text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenise every document and cut it into pieces of at most ``capacity`` ids.

    All pieces of a document but its last are full. A null or empty text is the
    end id alone. Returns ``key``, ``start``, ``length``, ``ids_crc32`` and
    ``doc_tokens``; with ``keep_ids`` also ``ids``, little-endian unsigned
    32-bit integers.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = source.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for some in blocks(texts):
                rows, pieces = [], []
                for row, ids in enumerate(document_ids(vocabulary, texts[some]), some.start):
                    for start in range(0, len(ids), capacity):
                        piece = ids[start:start + capacity].tobytes()
                        rows.append(row)
                        pieces.append((start, len(piece) // 4, zlib.crc32(piece), len(ids),
                                       *([piece] if keep_ids else [])))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                arrays = [pa.array(c, t) for c, t in zip(zip(*pieces), types)]
                names = ["start", "length", "ids_crc32", "doc_tokens", "ids"][:len(arrays)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *arrays], ["key", *names])

    schema = f"key {key_type}, start long, length int, ids_crc32 long, doc_tokens long"
    return source.mapInArrow(cut, schema + (", ids binary" if keep_ids else ""))


def fullest_subset(counts: dict[int, int], room: int) -> dict[int, int]:
    """Choose lengths, each at most as often as it is there, whose sum comes closest to ``room``.

    Bit ``s`` of ``sums`` tells whether sum ``s`` can be reached. The bits before
    each length is added are kept, so the chosen copies can be traced back.
    """
    sums, steps = 1, []
    limit = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        steps.append((length, sums))
        for _ in range(min(counts[length], room // length)):
            more = sums | (sums << length) & limit
            if more == sums:
                break
            sums = more
        if sums >> room & 1:
            break
    left, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> left & 1:
            chosen[length] = chosen.get(length, 0) + 1
            left -= length
    return chosen


def minimum_slack_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, dict[int, int]]]:
    """Fill sequences one kind at a time, each with the least slack the remaining lengths allow.

    A kind starts with the longest remaining length and is repeated as often as
    its lengths last. Returns (first sequence, repeats, copies of each length).
    The work depends on the number of different lengths, hardly on their counts.
    """
    counts, plan, sequence = dict(counts), [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        copies = fullest_subset({n: c for n, c in counts.items() if c}, capacity - longest)
        counts[longest] += 1
        copies[longest] = copies.get(longest, 0) + 1
        repeats = min(counts[n] // c for n, c in copies.items())
        plan.append((sequence, repeats, copies))
        sequence += repeats
        for n, c in copies.items():
            counts[n] -= c * repeats
            if not counts[n]:
                del counts[n]
    return plan


def _places(spark: SparkSession, plan: list[tuple[int, int, dict[int, int]]]) -> DataFrame:
    """Where the pieces of each length go, by their rank among the pieces of that length."""
    rows, used = [], {}
    for sequence, repeats, copies in plan:
        offset = 0
        for length, number in sorted(copies.items(), reverse=True):
            first = used.get(length, 0)
            used[length] = first + number * repeats
            rows.append((length, first, used[length], number, sequence, offset))
            offset += length * number
    return spark.createDataFrame(rows, "length int, first_rank long, end_rank long, copies long, "
                                       "first_sequence long, first_offset long")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces.

    Only the number of pieces of each length, at most ``capacity`` numbers,
    reaches the driver. Pieces of one length are interchangeable: they are
    ranked in many small groups, and each rank has its place in the plan.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(spark, minimum_slack_plan(counts, capacity))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("key", "start"), F.lit(shuffle_parts(spark))))
    before = (salted.groupBy("length", "salt").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
                          - F.col("count")).drop("count"))
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("key", "start", "ids_crc32"))
    ranked = (salted.withColumn("own", own - 1).join(before, ["length", "salt"])
              .withColumn("rank", F.col("own") + F.col("before")).drop("salt", "own", "before"))
    at = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(places), (ranked["length"] == places["length"])
                        & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .drop(places["length"])
            .withColumn("sequence_id", (F.col("first_sequence") + F.floor(at / F.col("copies"))).cast("long"))
            .withColumn("offset", F.col("first_offset") + at % F.col("copies") * F.col("length"))
            .drop("rank", "first_rank", "end_rank", "copies", "first_sequence", "first_offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, key: str = "doc_id",
                   text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` token ids.

    Every id of every document lies in exactly one piece, and the pieces of a
    sequence follow each other without gaps. Repeated rows are packed as
    separate documents; an empty table gives an empty result. Returns the
    columns of :func:`token_pieces` with ``sequence_id`` and ``offset``.
    """
    pieces = materialise(token_pieces(docs, vocabulary, capacity, key, text, keep_ids), "pieces")
    return pack_pieces(pieces, capacity).withColumnRenamed("key", key)
