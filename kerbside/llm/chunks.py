"""Corpus chunks that ask each other questions.

Finding what documents have in common takes many small keys and several looks
at the texts.  Texts are packed into compressed chunks of a few megabytes,
stored once.  Each chunk deals its keys out to parts; a part sees the keys of
all chunks that fall to it and answers each chunk.  Parts grow in number with
the corpus, not in size, and a chunk sends a key once, however often it holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import shared_folder

#: Text in a chunk, and text whose keys fall to one part on average.
CHUNK_BYTES, PART_BYTES = 4 << 20, 8 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
Message = dict[int, bytes]


def pack(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """Store ``doc_id`` and ``text`` as chunks; return their table and the number of parts for its size."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum([len(t or b"") for t in batch.column(1).to_pylist()])
            start = 0
            while start < len(batch):
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + chunk_bytes)))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as out:
                    out.write_batch(batch.slice(start, end - start))
                size = int(sizes[min(end, len(batch)) - 1] - before)
                yield pa.RecordBatch.from_pydict({"chunk": [number], "size": [size], "packed": [sink.getvalue().to_pybytes()]})
                number, start = number + 1, end
        assert number - first < 1 << 32

    folder = shared_folder(docs.sparkSession, "chunks")
    docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(packed, "chunk long, size long, packed binary") \
        .write.option("compression", "none").parquet(folder)
    chunks = docs.sparkSession.read.schema("chunk long, size long, packed binary").parquet(folder)
    size = chunks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return chunks, 1 + size // PART_BYTES


class Texts:
    """The documents of a chunk, end to end."""

    def __init__(self, packed: bytes):
        table = pa.ipc.open_stream(packed).read_all()
        self.ids = table.column(0).to_numpy()
        self.texts = [t or b"" for t in table.column(1).to_pylist()]
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths


def ask(chunks: DataFrame, send: Callable[[Texts, list[bytes]], Message], answer: Callable[[list[bytes]], list[bytes | None]]) -> DataFrame:
    """Deal out what every chunk sends, and add the answers to the chunks.

    ``send`` takes a chunk's texts and the answers it has, and gives a message
    for each part; ``answer`` takes all messages to one part.  The result has
    the chunks' columns and ``answers``, a list in no set order.
    """

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            for part, message in send(Texts(row["packed"]), row.get("answers") or []).items():
                yield pa.RecordBatch.from_pydict({"part": [part], "chunk": [row["chunk"]], "message": [message]})

    def answers(messages: pa.Table) -> pa.Table:
        found = answer(messages.column("message").to_pylist())
        kept = [i for i, a in enumerate(found) if a]
        return pa.table({"chunk": messages.column("chunk").take(pa.array(kept, pa.int64())), "answer": pa.array([found[i] for i in kept], pa.binary())})

    sent = chunks.mapInArrow(messages, "part long, chunk long, message binary")
    told = sent.groupBy("part").applyInArrow(answers, "chunk long, answer binary").groupBy("chunk").agg(F.collect_list("answer").alias("answers"))
    return chunks.select("chunk", "size", "packed").join(told, "chunk", "left")


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, so that only one chunk is unpacked."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = BASE) -> np.ndarray:
    """64-bit polynomial hashes of stretches of 64-bit values, mixed so that every bit counts."""
    powers = np.full(len(values) + 1, base)
    powers[0] = 1
    inverse = np.full(len(values) + 1, np.uint64(pow(int(base), -1, 1 << 64)))
    inverse[0] = 1
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * np.cumprod(powers)[:-1], out=sums[1:])
    found = (sums[ends] - sums[starts]) * np.cumprod(inverse)[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(32)


def deal(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part and 24 more bits of each hash in one number; a part has few enough keys for that to tell them apart nearly always."""
    return (keys >> np.uint64(24)) % np.uint64(parts) << np.uint64(24) | keys & np.uint64((1 << 24) - 1)


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers as compressed differences, byte by byte of the same weight; good for sorted or repeated ones."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return zstandard.ZstdCompressor(3).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel())


def by_part(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Stretches of equal numbers in a sorted array."""
    if len(parts):
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
        yield from ((int(parts[a]), slice(a, b)) for a, b in zip(edges, edges[1:]))


def ask_repeated(chunks: DataFrame, parts: int, keys_of: Callable[[Texts], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Tell each chunk which of its keys occur more than once in the corpus.

    ``keys_of`` gives the hashes and whether each is an anchor; a key without
    any anchor is left out.  A few keys may be told that occur only once, as
    keys travel shortened (``deal``); none is missed.
    """

    def send(texts: Texts, _: list[bytes]) -> Message:
        keys, anchors = keys_of(texts)
        found, which, counts = np.unique(deal(keys, parts), return_inverse=True, return_counts=True)
        anchored = np.zeros(len(found), np.uint64)
        anchored[which[anchors]] = 1
        marked = found << np.uint64(2) | anchored << np.uint64(1) | (counts > 1).astype(np.uint64)
        return {part: squeeze(marked[own]) for part, own in by_part(found >> np.uint64(24))}

    def answer(messages: list[bytes]) -> list[bytes | None]:
        sent = [unsqueeze(m) for m in messages]
        marked = np.concatenate(sent)
        found, which, counts = np.unique(marked >> 2, return_inverse=True, return_counts=True)
        anchored, repeated = np.zeros(len(found), bool), counts > 1
        anchored[which[marked & 2 > 0]] = True
        repeated[which[marked & 1 > 0]] = True
        hit = (anchored & repeated)[which]
        ends = np.cumsum([len(s) for s in sent])
        return [squeeze(own) if len(own) else None for own in ((marked[e - len(s):e] >> 2)[hit[e - len(s):e]] for s, e in zip(sent, ends))]

    return ask(chunks, send, answer)


def told(answers: list[bytes]) -> np.ndarray:
    return np.concatenate([unsqueeze(a) for a in answers] or [np.empty(0, np.int64)]).astype(np.uint64)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in one of the stretches."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0
