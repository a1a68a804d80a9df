"""Ask a distributed index about millions of hashes without a row for each of them.

Texts are dealt once into groups, as many as their bytes call for. Each group sends its
distinct hashes, sorted and delta-coded, to the partitions that own them; the owners see
every group that holds a hash and answer the groups, which read their texts again from the
same shuffle files. A hash that occurs in a third of all texts costs its owner one entry
for each group, never one for each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PACKETS = "owner bigint, chunk bigint, payload binary"
GROUP_BYTES, LEAST_BYTES = 1 << 24, 1 << 22
PACKET_TYPE = pa.schema([("owner", pa.int64()), ("chunk", pa.int64()), ("payload", pa.binary())])


def sized_keys(texts: DataFrame, text_col: str = "text") -> list[int]:
    """Keys for as many groups as keep each near ``GROUP_BYTES`` of text, however large the table.

    Few large groups ask for far fewer hashes than many small ones. A small table still gets a
    group for each core, if that leaves them ``LEAST_BYTES``.
    """
    size = texts.agg(F.sum(F.octet_length(text_col).cast("bigint"))).first()[0] or 0
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return partition_keys(texts.sparkSession, max(-(-size // GROUP_BYTES), min(cores, -(-size // LEAST_BYTES)), 1))


def partition_keys(spark: SparkSession, parts: int | None = None) -> list[int]:
    """One key for each of ``parts`` partitions (as many as a shuffle makes, if not given) that
    hashes to it, so that groups are dealt evenly."""
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys: dict[int, int] = {}
    span = 16 * parts + 64
    while len(keys) < parts:
        slot = F.pmod(F.hash("id"), F.lit(parts))
        rows = spark.range(span).groupBy(slot.alias("slot")).agg(F.min("id").alias("key")).collect()
        keys, span = {row["slot"]: row["key"] for row in rows}, span * 4
    return [keys[slot] for slot in range(parts)]


def deal(texts: DataFrame, keys: list[int], *by: str) -> DataFrame:
    """Packed rows with the key ``chunk`` of their group, one group in each partition.

    Dealing by the text as well as the id spreads rows that share an id or have none. The rows
    that a task has for a group travel together, compressed, which takes much less disk than
    single texts do; :func:`by_chunk` and :func:`join_answers` unpack them.
    """
    slot = F.pmod(F.xxhash64(*by), F.lit(len(keys)))

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            order = np.argsort(slots, kind="stable")
            cuts = np.searchsorted(slots[order], np.arange(len(keys) + 1))
            for own in np.flatnonzero(np.diff(cuts)):
                rows = batch.take(pa.array(order[cuts[own] : cuts[own + 1]])).drop_columns(["slot"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_batch(rows)
                yield pa.RecordBatch.from_pydict({"chunk": [keys[own]], "rows": [sink.getvalue().to_pybytes()]})

    return texts.withColumn("slot", slot.cast("bigint")).mapInArrow(pack_rows, "chunk bigint, rows binary").repartition(len(keys), "chunk")


def unpack_rows(packed: pa.ChunkedArray | pa.Array) -> Iterator[pa.RecordBatch]:
    """The rows behind packed ones, a batch for each."""
    for rows in packed:
        yield from pa.ipc.open_stream(rows.as_buffer())


def pack(values: np.ndarray) -> bytes:
    """Sorted unsigned 64-bit values as byte planes of their differences, which compress well."""
    steps = np.diff(values, prepend=np.uint64(0))
    planes = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
    return bytes([planes]) + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :planes].T.tobytes()


def unpack(payload: bytes) -> np.ndarray:
    """Inverse of :func:`pack`."""
    planes = payload[0]
    body = np.frombuffer(payload, np.uint8, offset=1).reshape(planes, -1)
    steps = np.zeros((body.shape[1], 8), np.uint8)
    steps[:, :planes] = body.T
    return np.cumsum(steps.reshape(-1).view("<u8"), dtype=np.uint64)


def owners(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Owning partition of each hash, from its high bits: ascending for sorted hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def packets(columns: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, schema=PACKET_TYPE)


def squeeze(payload: bytes) -> bytes:
    """A compressed payload behind its size."""
    return len(payload).to_bytes(8, "little") + pa.compress(payload, codec="zstd", asbytes=True)


def expand(payload: bytes) -> bytes:
    """Inverse of :func:`squeeze`."""
    return pa.decompress(payload[8:], int.from_bytes(payload[:8], "little"), codec="zstd", asbytes=True)


def send(chunk: int, hashes: np.ndarray, keys: list[int], coded: Callable[[slice], bytes], together: int = 64) -> Iterator[pa.RecordBatch]:
    """Packets of sorted ``hashes`` for their owners; ``coded`` makes the payload of a slice.

    Hashes with equal first ``together`` bits go to one owner.
    """
    drop = np.uint64(64 - together)
    cuts = np.searchsorted(owners(hashes >> drop << drop, len(keys)), np.arange(len(keys) + 1))
    for slot in np.flatnonzero(np.diff(cuts)):
        payload = coded(slice(cuts[slot], cuts[slot + 1]))
        yield packets({"owner": [keys[slot]], "chunk": [chunk], "payload": [payload]})


def by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[bytes]]]:
    """Chunks and payloads sent to each owner of a partition, which mostly holds one."""
    sent: dict[int, tuple[list[int], list[bytes]]] = {}
    for batch in batches:
        for owner, chunk, payload in zip(*(batch.column(x).to_pylist() for x in ("owner", "chunk", "payload")), strict=True):
            chunks, payloads = sent.setdefault(owner, ([], []))
            chunks.append(chunk)
            payloads.append(payload)
    while sent:
        owner, (chunks, payloads) = sent.popitem()
        yield owner, chunks, payloads


def at_owners(sent: DataFrame, keys: list[int], answer: Callable[[list[int], list[bytes]], Iterable[tuple[int, bytes]]]) -> DataFrame:
    """Each owner's answers, as packets for the groups that asked it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks, payloads in by_owner(batches):
            for chunk, payload in answer(chunks, payloads):
                yield packets({"owner": [0], "chunk": [chunk], "payload": [payload]})

    return sent.repartition(len(keys), "owner").mapInArrow(run, PACKETS)


def by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Batches of dealt rows with their group's key; a partition holds one group."""
    for batch in batches:
        for key, rows in zip(batch.column("chunk").to_pylist(), batch.column("rows")):
            for part in pa.ipc.open_stream(rows.as_buffer()):
                yield key, part


def join_answers(texts: DataFrame, answers: DataFrame, finish: Callable[[int, pa.Table, list[bytes]], pa.Table], schema: StructType | str) -> DataFrame:
    """Run ``finish`` on each group's key and rows together with the answers it got."""

    def run(packed: pa.Table, got: pa.Table) -> pa.Table:
        return finish(packed.column("chunk")[0].as_py(), pa.Table.from_batches(unpack_rows(packed.column("rows"))), got.column("payload").to_pylist())

    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, schema)


def pack_both(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Sorted keys and a whole number for each, which need not be sorted."""
    first = pack(keys)
    return len(first).to_bytes(8, "little") + first + pack(np.cumsum(values.astype(np.uint64), dtype=np.uint64))


def unpack_both(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Inverse of :func:`pack_both`."""
    size = int.from_bytes(payload[:8], "little")
    return unpack(payload[8 : 8 + size]), np.diff(unpack(payload[8 + size :]), prepend=np.uint64(0))
