"""Token ids in binary files: patched frame-of-reference blocks.

A stream of ids is cut into blocks of 256.  A block stores its minimum, the
differences from it packed at the bit width that most of them fit, and the few
larger differences as exceptions (position and high bits).  An index of block
starts leads to any id without unpacking what comes before it.

A file is a Parquet table, so that every store Spark can write to takes it and
a failed task leaves nothing behind.  Each row is a segment: whole documents,
in order, up to about 64K ids, with their ids and lengths beside the blocks.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from strata.llm.splitting import PartwiseEncoder

BLOCK = 256
SEGMENT_IDS = 1 << 16
_HEAD = np.dtype([("low", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
_LANES = 64
# Byte-level vocabularies write visible Latin-1 characters as they are, and the other bytes as characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = dict(zip([b for b in range(256) if b not in _VISIBLE], range(256, 512)))
_SPACE = chr(_BYTE_CHARS[32])


def _pack(lanes: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 64 numbers below ``2 ** width`` into rows of ``width`` 64-bit words."""
    words = np.zeros((width, len(lanes)), "<u8")
    for i, column in enumerate(np.ascontiguousarray(lanes.T, "<u8")):
        word, shift = divmod(i * width, 64)
        words[word] |= column << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= column >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    columns, mask = np.ascontiguousarray(words.T), np.uint64((1 << width) - 1)
    lanes = np.zeros((_LANES, len(words)), "<u8")
    for i in range(_LANES):
        word, shift = divmod(i * width, 64)
        lanes[i] = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[i] |= columns[word + 1] << np.uint64(64 - shift)
        lanes[i] &= mask
    return lanes.T


def pack_ids(ids: np.ndarray, fitting: float = 0.95) -> tuple[bytes, bytes]:
    """Blocks of unsigned 32-bit ids, and the index of block starts.

    ``fitting`` is the share of a block's differences that its width must hold.
    """
    if not len(ids):
        return b"", b""
    blocks = np.pad(ids.astype("<u8"), (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    low = blocks.min(axis=1)
    above = blocks - low[:, None]
    at = int(np.ceil(fitting * BLOCK)) - 1
    widths = np.frexp(np.partition(above, at, axis=1)[:, at].astype("f8"))[1]  # bits of a whole number
    high = above >> widths.astype("u8")[:, None]
    heads = np.zeros(len(blocks), _HEAD)
    heads["low"], heads["width"], heads["exceptions"] = low, widths, np.count_nonzero(high, axis=1)
    words: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        fit = above[rows] & np.uint64((1 << int(width)) - 1)
        packed, size = _pack(fit.reshape(-1, _LANES), int(width)).tobytes(), int(width) * BLOCK // 8
        for i, row in enumerate(rows.tolist()):
            words[row] = packed[i * size : (i + 1) * size]
    rows, places = np.nonzero(high)
    where, over, head = places.astype("u1").tobytes(), high[rows, places].astype("<u4").tobytes(), heads.tobytes()
    ends, size, made, a = np.cumsum(heads["exceptions"], dtype="i8").tolist(), _HEAD.itemsize, [], 0
    for row, b in enumerate(ends):
        made.append(head[row * size : (row + 1) * size] + words[row] + where[a:b] + over[4 * a : 4 * b])
        a = b
    starts = np.cumsum([0, *map(len, made[:-1])])
    return b"".join(made), starts.astype("<u4").tobytes()


def unpack_ids(data: bytes, index: bytes, length: int) -> np.ndarray:
    """The ids that :func:`pack_ids` packed."""
    starts = np.frombuffer(index, "<u4").astype("i8")
    raw = np.frombuffer(data, "u1")
    if not length:
        return np.zeros(0, "<u4")
    heads = raw[starts[:, None] + np.arange(_HEAD.itemsize)].copy().view(_HEAD)[:, 0]
    blocks = np.zeros((len(starts), BLOCK), "<u8")
    for width in np.unique(heads["width"][heads["width"] > 0]).tolist():
        rows, size = np.flatnonzero(heads["width"] == width), width * BLOCK // 8
        words = raw[(starts[rows] + _HEAD.itemsize)[:, None] + np.arange(size)].view("<u8")
        blocks[rows] = _unpack(words.reshape(-1, width), width).reshape(len(rows), BLOCK)
    exceptions = heads["exceptions"].astype("i8")
    rows = np.repeat(np.arange(len(starts)), exceptions)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    at = (starts + _HEAD.itemsize + heads["width"].astype("i8") * BLOCK // 8)[rows]
    high = raw[(at + exceptions[rows] + 4 * nth)[:, None] + np.arange(4)].view("<u4")[:, 0]
    blocks[rows, raw[at + nth]] |= high.astype("<u8") << heads["width"][rows].astype("<u8")
    return (blocks + heads["low"].astype("<u8")[:, None]).ravel()[:length].astype("<u4")


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> PartwiseEncoder:
    """The file's model on split-pattern matches; strings of special tokens are ordinary text.

    It runs without the library's own memory of words: matches are remembered
    here, and once that memory is full, looking in it takes longer than encoding.
    """
    settings = json.loads(Tokenizer.from_file(tokenizer_file).to_str())["model"]
    merges = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in settings.pop("merges")]
    model = BPE(merges=merges, cache_capacity=0, **{name: value for name, value in settings.items() if name != "type" and value is not None})

    def encode(match: str) -> bytes:
        if match.isascii() and match.isprintable():
            visible = match.replace(" ", _SPACE)
        else:
            visible = match.encode().decode("latin-1").translate(_BYTE_CHARS)
        return array("I", [token.id for token in model.tokenize(visible)]).tobytes()

    return PartwiseEncoder(encode)


def write_token_blocks(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode every text with a byte-level tokenizer file and write its ids, ``end_id`` last, to ``path``.

    Documents stand in ascending ``doc_id`` order, nulls first; repeated ids are
    each kept.  A null or empty text gives ``end_id`` alone.
    """
    end = int(end_id).to_bytes(4, "little")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        doc_ids: list = []
        streams: list[bytes] = []
        held = first = 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(streams), "<u4")
            blocks, index = pack_ids(ids)
            row = {"part": part, "first": first, "n_ids": len(ids), "doc_ids": doc_ids, "lengths": [len(s) // 4 for s in streams], "block_starts": index, "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                streams.append(encode(text.as_py() or "") + end)
                doc_ids.append(doc_id)
                held += len(streams[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield segment()
                    doc_ids, streams, held, first = [], [], 0, first + held
        if doc_ids:
            yield segment()

    arrow = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("block_starts", pa.binary()), ("blocks", pa.binary())])
    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(segments, "part int, first bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, block_starts binary, blocks binary")
    rows.write.mode("errorifexists").option("compression", "none").parquet(path)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read the ids back: one row per document with where its ids start in the whole stream.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["blocks"], row["block_starts"], row["n_ids"])
                ends = np.cumsum(row["lengths"])
                crcs = [zlib.crc32(ids[b - n : b]) for b, n in zip(ends, row["lengths"])]
                starts = ends - row["lengths"] + row["first"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(crcs), pa.int32()), pa.array(starts, pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(crcs, pa.int64())],
                    names=["doc_id", "part", "start", "n_tokens", "ids_crc32"],
                )

    table = spark.read.parquet(path)
    # One row per writing task: the ids in the parts before each part.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = table.mapInArrow(digests, "doc_id bigint, part int, start bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
