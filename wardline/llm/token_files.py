"""Token files compressed by a grammar of repeated pairs.

Each row of a file is a block of consecutive documents. Frequent pairs of
neighbouring ids are replaced by new symbols, and pairs of those again, over
several rounds. A block stores its rules, the number of ids that each rule
stands for, and the remaining symbols, so any span of ids can be decoded without
the rest of the block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.ranges import shuffle_parts
from wardline.llm.tokens import document_ids

BLOCK_IDS = 1 << 21
ROUNDS = 6
RULES_PER_ROUND = 4096
# A rule takes 12 bytes and saves four per use.
LEAST_USES = 8
_BUCKET_BITS = 17

# Starts of so many blocks, some 30 bytes each, are sent to every executor; more are shuffled.
BROADCAST_BLOCKS = 500_000


class Block(NamedTuple):
    """A compressed run of ids."""

    rules: np.ndarray       # two symbols for each rule, in the order of their symbols
    lengths: np.ndarray     # ids that each rule expands to
    rounds: np.ndarray      # first symbol of each round; the first is above all ids
    symbols: np.ndarray


def _frequent_pairs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, sorted by value, where they occur and which one is there.

    Pairs are first counted in hashed buckets; only those in the fullest buckets are counted exactly.
    """
    hashes = symbols[:-1] * np.uint32(0x9E3779B1)
    hashes ^= symbols[1:]
    hashes *= np.uint32(0x85EBCA6B)
    hashes >>= np.uint32(32 - _BUCKET_BITS)
    full = np.bincount(hashes, minlength=1 << _BUCKET_BITS)
    least = max(LEAST_USES, int(np.partition(full, -RULES_PER_ROUND)[-RULES_PER_ROUND]))
    at = np.flatnonzero((full >= least)[hashes])
    pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
    in_order = np.sort(pairs)
    starts = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1])) if len(pairs) else at
    found, uses = in_order[starts], np.diff(np.append(starts, len(pairs)))
    found, uses = found[uses >= LEAST_USES], uses[uses >= LEAST_USES]
    chosen = np.sort(found[np.argsort(-uses, kind="stable")[:RULES_PER_ROUND]])
    if not len(chosen):
        return chosen, at, at
    rule = np.minimum(np.searchsorted(chosen, pairs), len(chosen) - 1)
    there = chosen[rule] == pairs
    return chosen, at[there], rule[there]


def compress(ids: np.ndarray) -> Block:
    """Replace frequent pairs by new symbols, round by round, until few repeat."""
    symbols = ids.astype(np.uint32)
    top = int(symbols.max(initial=0)) + 1
    rules, lengths, rounds = [np.zeros((0, 2), np.uint32)], np.zeros(0, np.int64), []
    base = top
    for _ in range(ROUNDS):
        if len(symbols) < LEAST_USES:
            break
        chosen, at, rule = _frequent_pairs(symbols)
        if not len(chosen):
            break
        # Of pairs that overlap, every second one of the run is replaced.
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        order = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
        at, rule = at[order % 2 == 0], rule[order % 2 == 0]
        symbols[at] = top + rule
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
        sides = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1)
        lengths = np.append(lengths, _expansion(sides.astype(np.int64), lengths, base).sum(axis=1))
        rules.append(sides.astype(np.uint32))
        rounds.append(top)
        top += len(chosen)
    return Block(np.concatenate(rules), lengths.astype(np.uint32),
                 np.array(rounds or [base], np.uint32), symbols)


def _expansion(symbols: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """Number of ids that each symbol stands for."""
    known = np.append(lengths, 1).astype(np.int64)
    return np.where(symbols >= base, known[np.clip(symbols - base, 0, len(known) - 1)], 1)


def decompress(block: Block, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids from ``start`` to ``stop`` of a block; only the symbols that cover them are expanded."""
    base = int(block.rounds[0])
    symbols, skipped = block.symbols, 0
    if start or stop is not None:
        ends = np.cumsum(_expansion(symbols.astype(np.int64), block.lengths, base))
        stop = int(ends[-1]) if stop is None else stop
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
        skipped = int(ends[first - 1]) if first else 0
        symbols = symbols[first:last + 1]
    for least in block.rounds[::-1].tolist():
        replaced = symbols >= least
        if not replaced.any():
            continue
        sides = block.rules[symbols[replaced] - base]
        left = np.arange(len(symbols)) + np.cumsum(replaced) - replaced
        symbols = np.repeat(symbols, 1 + replaced)
        symbols[left[replaced]], symbols[left[replaced] + 1] = sides[:, 0], sides[:, 1]
    return symbols[start - skipped:None if stop is None else stop - skipped]


def token_blocks(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise all documents and compress them in ascending key order, block by block.

    A block closes after ``BLOCK_IDS`` ids; a document lies in one block. Null
    and empty texts hold the end id alone. Repeated keys stay as separate
    documents. An empty table gives no blocks.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = source.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, number = [], [], 0
        size = 0
        for batch in batches:
            for k, own in zip(batch.column(0), document_ids(vocabulary, batch.column(1).to_pylist())):
                ids.append(own)
                keys.append(k.as_py())
                size += len(own)
                if size >= BLOCK_IDS:
                    yield _row(ids, keys, batch.schema.field(0).type, number)
                    ids, keys, number, size = [], [], number + 1, 0
        if ids:
            yield _row(ids, keys, batch.schema.field(0).type, number)

    ordered = source.repartitionByRange(shuffle_parts(docs.sparkSession), "key").sortWithinPartitions("key")
    return ordered.mapInArrow(encode, (
        f"first_key {key_type}, number int, n_ids long, keys array<{key_type}>, doc_lengths array<int>, "
        "rules binary, rule_lengths binary, rounds binary, symbols binary"))


def _row(ids: list[np.ndarray], keys: list, key_type: pa.DataType, number: int) -> pa.RecordBatch:
    sizes = [len(x) for x in ids]
    block = compress(np.concatenate(ids))
    columns = {"first_key": pa.array(keys[:1], key_type), "number": pa.array([number], pa.int32()),
               "n_ids": pa.array([sum(sizes)], pa.int64()), "keys": pa.array([keys], pa.list_(key_type)),
               "doc_lengths": pa.array([sizes], pa.list_(pa.int32()))}
    columns |= {name: pa.array([part.astype("<u4").tobytes()], pa.binary())
                for name, part in zip(("rules", "rule_lengths", "rounds", "symbols"), block)}
    return pa.RecordBatch.from_pydict(columns)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, key: str = "doc_id",
                      text: str = "text") -> None:
    """Write the token files of a table of documents to a new folder."""
    token_blocks(docs, vocabulary, key, text).write.parquet(path)


def block_of(rules: bytes, rule_lengths: bytes, rounds: bytes, symbols: bytes) -> Block:
    """The compressed run held by one row of a token file."""
    parts = [np.frombuffer(x, "<u4") for x in (rules, rule_lengths, rounds, symbols)]
    return Block(parts[0].reshape(-1, 2), *parts[1:])


def read_token_files(files: DataFrame, key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Decode every document of the token files.

    Returns per document ``key``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` and, unless left out, ``ids`` as little-endian
    unsigned 32-bit integers. Only one row per block is gathered to add up the starts.
    """
    key_type = files.schema["first_key"].dataType.simpleString()
    before = (files.select("first_key", "number", "n_ids").withColumn("before", F.sum("n_ids").over(
        Window.orderBy("first_key", "number")) - F.col("n_ids")).drop("n_ids"))
    if files.count() <= BROADCAST_BLOCKS:
        before = F.broadcast(before)
    placed = files.join(before, files["first_key"].eqNullSafe(before["first_key"])
                        & (files["number"] == before["number"]))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                before, keys, sizes, *parts = (batch.column(c)[row] for c in range(batch.num_columns))
                sizes = sizes.values.to_numpy()
                ids = decompress(block_of(*(p.as_buffer() for p in parts))).astype("<u4")
                starts = np.cumsum(sizes) - sizes
                own = [ids[s:s + n].tobytes() for s, n in zip(starts.tolist(), sizes.tolist())]
                columns = {"key": keys.values, "start": pa.array(starts + before.as_py(), pa.int64()),
                           "n_tokens": pa.array(sizes, pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(own, pa.binary())} if with_ids else {}))

    return placed.select("before", "keys", "doc_lengths", "rules", "rule_lengths", "rounds", "symbols").mapInArrow(
        decode, f"key {key_type}, start long, n_tokens long, ids_crc32 long" + (", ids binary" if with_ids else "")
    ).withColumnRenamed("key", key)
