"""Exact substring deduplication: remove word runs that occur more than once in a corpus.

Every window of ``window`` consecutive words that also starts anywhere else, in the same or
another text, is a repeat; each word under a repeat is removed. Repeats are found by
fixed-block anchors: any such window holds a whole block of ``(window + 1) // 2`` words of a
text cut into consecutive blocks. The blocks are the index and every rolling window of a
block's length probes it. Around each hit the full windows are compared, which extends hits
to the maximal exact repeats.

Null texts count as empty and keep no words. Repeated rows are texts of their own, so their
common words go from all of them. Texts with fewer words than a window are never changed.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from upshot.llm import exchange
from upshot.llm.words import covered, find_words, slices, window_fits, window_hashes, word_hashes

ANCHOR_BITS = np.uint64((1 << 40) - 1)
ONE, TWO = np.uint64(1), np.uint64(2)


def _groups(values: np.ndarray) -> np.ndarray:
    """Start of each run of equal values."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _anchor_hashes(texts, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rolling block hashes with their positions and whether each is a reference block."""
    words = find_words(texts)
    at = np.flatnonzero(window_fits(words, block))
    hashes = window_hashes(word_hashes(texts.data, words), block)[at]
    return hashes, at, (at - words.firsts[:-1][words.text_of[at]]) % block == 0


def _short(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Owner and low bits of a hash: what travels, as one comparable value."""
    return exchange.owners(hashes, parts).astype(np.uint64) << np.uint64(40) | hashes & ANCHOR_BITS


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Texts without the words under repeated windows.

    Returns a row for each input row: ``id_col``, ``n_words``, ``n_removed``, ``kept_text``
    (the text without the removed words and the white space behind them), ``kept_sha256``
    (lowercase hex digest of the kept words joined by one space) and the columns of ``keep``
    as a struct ``kept_columns``.
    """
    spark = docs.sparkSession
    keys = exchange.partition_keys(spark)
    parts, block = len(keys), (window + 1) // 2
    more = F.struct(*keep) if keep else F.lit(None).cast("int")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), more.alias("kept_columns"))
    counts = StructType.fromDDL("n_words bigint, n_removed bigint, kept_text string, kept_sha256 string").fields
    schema = StructType([texts.schema["id"], *counts, texts.schema["kept_columns"]])
    texts = exchange.deal(texts, keys, "id", "text")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for chunk, batch in exchange.by_chunk(batches):
            for part in slices(batch.column("text")):
                hashes, _, reference = _anchor_hashes(part, block)
                found.setdefault(chunk, []).append(_short(hashes, parts) << ONE | reference)
        for chunk in list(found):
            values = np.concatenate(found.pop(chunk))
            values.sort()
            starts = _groups(values >> ONE)
            ends = np.append(starts[1:], len(values))[: len(starts)]
            several = (ends - starts > 1).astype(np.uint64)
            coded = (values[starts] >> ONE) << TWO | several << ONE | values[ends - 1] & ONE
            cuts = np.searchsorted(coded >> np.uint64(42), np.arange(parts + 1, dtype=np.uint64))
            for slot in np.flatnonzero(np.diff(cuts)):
                payload = exchange.pack(coded[cuts[slot] : cuts[slot + 1]] & np.uint64((1 << 42) - 1))
                yield exchange.packets({"owner": [keys[slot]], "chunk": [chunk], "payload": [payload + slot.tobytes()]})

    def anchors(chunks: list[int], payloads: list[bytes]) -> Iterator[tuple[int, bytes]]:
        slot = np.uint64(np.frombuffer(payloads[0][-8:], np.int64)[0]) << np.uint64(40)
        coded = [exchange.unpack(payload[:-8]) for payload in payloads]
        values = np.concatenate(coded)
        values.sort()
        starts = _groups(values >> TWO)
        copies = np.diff(np.append(starts, len(values)))
        several = (copies > 1) | (np.bitwise_or.reduceat(values, starts) & TWO > 0)
        hit = values[starts[several & (np.bitwise_or.reduceat(values, starts) & ONE > 0)]] >> TWO
        for chunk, own in zip(chunks, coded, strict=True):
            own = own >> TWO
            own = own[_member(own, hit)]
            if len(own):
                yield chunk, exchange.pack(own | slot)

    def extend(chunk: int, rows: pa.Table, got: list[bytes]) -> pa.Table:
        hits = np.sort(np.concatenate([exchange.unpack(x) for x in got] or [np.zeros(0, np.uint64)]))
        found = [np.zeros(0, np.uint64)]
        for part in slices(rows.column("text")) if len(hits) else ():
            words = find_words(part)
            hashes = word_hashes(part.data, words)
            near = np.zeros(len(hashes) + 1, np.int64)
            anchor = np.flatnonzero(_member(_short(window_hashes(hashes, block), parts), hits))
            near[anchor + 1] = 1
            near = np.cumsum(near)
            at = np.flatnonzero(window_fits(words, window))
            at = at[near[at + window - block + 1] > near[at]]
            found.append(window_hashes(hashes, window)[at])
        values = np.sort(np.concatenate(found))
        starts = _groups(values)
        several = np.diff(np.append(starts, len(values))) > 1
        values = values[starts] & ~ONE | several
        sent = list(exchange.send(chunk, values, keys, lambda x: exchange.pack(values[x]))) if len(values) else []
        return pa.Table.from_batches(sent, exchange.PACKET_TYPE)

    def repeats(chunks: list[int], payloads: list[bytes]) -> Iterator[tuple[int, bytes]]:
        coded = [exchange.unpack(payload) for payload in payloads]
        values = np.sort(np.concatenate(coded))
        starts = _groups(values >> ONE)
        several = (np.diff(np.append(starts, len(values))) > 1) | (np.bitwise_or.reduceat(values, starts) & ONE > 0)
        repeated = values[starts[several]] >> ONE
        for chunk, own in zip(chunks, coded, strict=True):
            own = own >> ONE
            own = own[_member(own, repeated)]
            if len(own):
                yield chunk, exchange.pack(own)

    def cut(_: int, rows: pa.Table, got: list[bytes]) -> pa.Table:
        repeated = np.sort(np.concatenate([exchange.unpack(x) for x in got] or [np.zeros(0, np.uint64)]))
        counts, removed, kept, digests = [], [], [], []
        for part in slices(rows.column("text")):
            words = find_words(part)
            drop = np.zeros(len(words.starts), bool)
            if len(repeated):
                at = np.flatnonzero(window_fits(words, window))
                hashes = window_hashes(word_hashes(part.data, words), window)[at] >> ONE
                drop = covered(at[_member(hashes, repeated)], window, len(drop))
            gone = np.concatenate([[0], np.cumsum(drop)])[words.firsts]
            counts.append(words.counts)
            removed.append(np.diff(gone))
            gap = np.append(words.starts[1:], len(part.data))
            for i in range(len(part)):
                text = part.text(i)
                found = text.split()
                if removed[-1][i]:
                    own = slice(words.firsts[i], words.firsts[i + 1])
                    found = [found[k] for k in np.flatnonzero(~drop[own])]
                    text = _without(part.data, part.bounds[i], part.bounds[i + 1], words.starts[own][drop[own]], gap[own][drop[own]])
                kept.append(text)
                digests.append(hashlib.sha256(b" ".join(found)).hexdigest())
        columns = {
            "id": rows.column("id"), "n_words": np.concatenate(counts or [[]]).astype(np.int64),
            "n_removed": np.concatenate(removed or [[]]).astype(np.int64), "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "kept_sha256": pa.array(digests, pa.string()), "kept_columns": rows.column("kept_columns"),
        }
        return pa.table(columns)

    hits = exchange.at_owners(texts.mapInArrow(probe, exchange.PACKETS), keys, anchors)
    full = exchange.join_answers(texts, hits, extend, exchange.PACKETS)
    repeated = exchange.at_owners(full, keys, repeats)
    out = exchange.join_answers(texts, repeated, cut, schema).withColumnRenamed("id", id_col)
    return out if keep else out.drop("kept_columns")


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _without(data: np.ndarray, begin: int, end: int, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """Bytes ``begin:end`` of the data without the given ascending spans."""
    keep = np.ones(end - begin, bool)
    edge = np.zeros(end - begin + 1, np.int8)
    np.add.at(edge, starts - begin, 1)
    np.add.at(edge, np.minimum(stops, end) - begin, -1)
    keep &= np.cumsum(edge[:-1], dtype=np.int64) == 0
    return data[begin:end][keep].tobytes()
