"""SentencePiece encoding and decoding as joins with the piece table.

Texts are cut into units that no piece reaches across: wherever two neighbouring characters
stand side by side in no piece, as before a space or between a word and a comma. Each distinct
unit is encoded once. Its lattice comes
from an equi-join of its substrings, no longer than the longest piece, with the piece table;
the edges are grouped by unit, and a fold over them finds the segmentation. For unigram models
that is the Viterbi path of the highest total score. Models of the BPE kind define their ids
by merges instead, so their fold merges the best-scored neighbouring pair, leftmost first,
until no edge is left that joins two neighbours. Characters without a piece become byte pieces.

Models must treat white space as a prefix and leave texts as they are (identity
normalization). Null and empty texts have no ids. Repeated rows are encoded each. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upshot.llm import exchange
from upshot.llm.words import Texts, Words, slices, word_hashes
from upshot.session import materialize

SPACE_MARK = "▁"
#: Longer units would make long folds; the tokenizer library encodes these, to the same ids.
LONG_UNIT = 64
UNKNOWN, BYTE = 2, 6  # piece types of the model format
BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """Pieces of a model file: texts of ordinary pieces, and the values of byte pieces."""

    path: str
    is_bpe: bool
    pieces: list[tuple[int, str, float]]
    bytes_at: dict[int, int]

    @staticmethod
    def read(path: str) -> PieceModel:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        every = list(enumerate(model.pieces))
        plain = [(i, x.piece, x.score) for i, x in every if x.type in (1, 4)]
        return PieceModel(path, model.trainer_spec.model_type == BPE, plain, {int(x.piece[3:5], 16): i for i, x in every if x.type == BYTE})


def joined_bytes(model: PieceModel) -> np.ndarray:
    """Whether some piece, or a character, holds byte i directly before byte j, at ``[i, j]``."""
    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True  # later bytes of a character
    for _, piece, _ in model.pieces:
        raw = np.frombuffer(piece.replace(SPACE_MARK, " ").encode(), np.uint8)
        joined[raw[:-1], raw[1:]] = True
    return joined


def find_units(texts: Texts, joined: np.ndarray) -> tuple[np.ndarray, Words]:
    """Units of all texts, each read with one more space in front, and the bytes they lie in."""
    filled = np.diff(texts.bounds) > 0
    data = np.insert(texts.data, texts.bounds[:-1][filled], 0x20)
    bounds = texts.bounds + np.concatenate([[0], np.cumsum(filled)])
    begins = np.ones(len(data), bool)
    begins[1:] = ~joined[data[:-1], data[1:]]
    begins[bounds[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    return data, Words(starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, bounds))


def _distinct_units(texts: DataFrame, keys: list[int], joined: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for part in slices(batch.column("text")):
                data, units = find_units(part, joined)
                hashes, first = np.unique(word_hashes(data, units), return_index=True)
                new = ~np.isin(hashes, seen)
                hashes, first, seen = hashes[new], first[new], np.union1d(seen, hashes)
                raw = data.tobytes()
                found = [raw[a:b].decode("utf-8", "replace") for a, b in zip(units.starts[first], units.ends[first], strict=True)]
                owner = np.array(keys)[exchange.owners(hashes, len(keys))]
                yield pa.RecordBatch.from_pydict({"owner": owner, "key": hashes.view(np.int64), "unit": pa.array(found, pa.string())})

    found = texts.select("text").mapInArrow(run, "owner bigint, key bigint, unit string")
    return found.groupBy("key").agg(F.first("owner").alias("owner"), F.first("unit").alias("unit"))


def _edge(start: Column, length: Column) -> Column:
    return start * 256 + length


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _merge_fold(size: Column, edges: Column) -> Column:
    """Cut positions that are left after all merges, best score first, leftmost among equals."""

    def merge(cuts: Column, _: Column) -> Column:
        def joined(start: Column, i: Column) -> Column:
            return F.struct(edges[_edge(start, F.get(cuts, i + 2) - start)]["score"].alias("score"), (-i).alias("left"))

        def without(best: Column) -> Column:
            at = 1 - best["left"]
            return F.when(best["score"].isNull(), cuts).otherwise(F.concat(F.slice(cuts, 1, at), F.slice(cuts, at + 2, F.size(cuts))))

        return _bind(F.array_max(F.transform(cuts, joined)), without)

    return F.aggregate(F.sequence(F.lit(1), size), F.sequence(F.lit(0), size), merge)


def _viterbi_fold(size: Column, edges: Column, longest: int, unknown: float) -> Column:
    """Cut positions of the path with the highest total score."""
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array(F.lit(0)).alias("cuts")))

    def extend(paths: Column, end: Column) -> Column:
        def through(length: Column) -> Column:
            before = F.get(paths, end - length)
            score = F.coalesce(edges[_edge(end - length, length)]["score"], F.when(length == 1, F.lit(unknown)))
            return F.when(score.isNotNull(), F.struct((before["score"] + score).alias("score"), F.concat(before["cuts"], F.array(end)).alias("cuts")))

        best = F.array_max(F.transform(F.sequence(F.lit(1), F.least(end, F.lit(longest))), through))
        return F.concat(paths, F.array(best))

    return F.aggregate(F.sequence(F.lit(1), size), start, extend, lambda paths: F.element_at(paths, -1)["cuts"])


def encode_units(units: DataFrame, model: PieceModel) -> DataFrame:
    """``owner``, ``key`` and ``ids`` of every row of ``units`` (``owner``, ``key``, ``unit``)."""
    spark = units.sparkSession
    longest = max(len(piece) for _, piece, _ in model.pieces)
    pieces = F.broadcast(spark.createDataFrame(model.pieces, "id int, piece string, score double"))
    short = units.where(F.char_length("unit") <= LONG_UNIT).withColumn("unit", F.translate("unit", " ", SPACE_MARK))
    starts = short.select("*", F.explode(F.sequence(F.lit(0), F.char_length("unit") - 1)).alias("start"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.char_length("unit") - F.col("start")))
    spans = starts.select("*", F.explode(lengths).alias("length"))
    spans = spans.withColumn("piece", F.substr("unit", F.col("start") + 1, F.col("length")))
    joined = spans.join(pieces, "piece", "left").where(F.col("id").isNotNull() | (F.col("length") == 1))
    edge = F.struct(_edge(F.col("start"), F.col("length")).alias("key"), F.struct("score", "id").alias("value"))
    lattice = joined.groupBy("key").agg(F.first("owner").alias("owner"), F.first("unit").alias("unit"), F.map_from_entries(F.collect_list(edge)).alias("edges"))
    size, edges = F.char_length("unit"), F.col("edges")
    unknown = min(score for _, _, score in model.pieces) - 10
    cuts = _merge_fold(size, edges) if model.is_bpe else _viterbi_fold(size, edges, longest, unknown)
    byte_ids = F.lit(np.array([model.bytes_at.get(value, 0) for value in range(256)], np.int32))

    def ids_of(start: Column, i: Column) -> Column:
        length = F.get("cuts", i + 1) - start
        found = edges[_edge(start, length)]["id"]
        raw = F.hex(F.encode(F.substr(F.col("unit"), start + 1, length), "UTF-8"))
        values = F.transform(F.sequence(F.lit(1), F.length(raw), F.lit(2)), lambda at: F.element_at(byte_ids, F.conv(F.substr(raw, at, F.lit(2)), 16, 10).cast("int") + 1))
        return F.when(found.isNotNull(), F.array(found)).otherwise(values)

    ids = F.flatten(F.transform(F.slice("cuts", 1, F.size("cuts") - 1), ids_of))
    folded = lattice.withColumn("cuts", cuts).select("owner", "key", ids.alias("ids"))

    def encode_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_file=model.path)
        for batch in batches:
            # behind a line feed a text starts without the space that the encoder puts first
            found = [encoder.encode("\n" + unit)[2:] for unit in batch.column("unit").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("owner"), batch.column("key"), pa.array(found, pa.list_(pa.int32()))], ["owner", "key", "ids"])

    long = units.where(F.char_length("unit") > LONG_UNIT).mapInArrow(encode_long, "owner bigint, key bigint, ids array<int>")
    return folded.unionByName(long)


def encode_texts(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text_col`` and the piece ``ids`` of every row."""
    keys, joined = exchange.partition_keys(docs.sparkSession), joined_bytes(model)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    units = materialize(encode_units(_distinct_units(texts, keys, joined), model))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, text string, ids array<int>"
    texts = exchange.deal(texts, keys, "id", "text")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for chunk, batch in exchange.by_chunk(batches):
            for part in slices(batch.column("text")):
                found.setdefault(chunk, []).append(np.unique(word_hashes(*find_units(part, joined))))
        for chunk, parts in found.items():
            own = np.unique(np.concatenate(parts))
            yield from exchange.send(chunk, own, keys, lambda x, own=own: exchange.pack(own[x]))

    def answer(asked: pa.Table, rows: pa.Table) -> pa.Table:
        known = rows.column("key").to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, ids = known[order], rows.column("ids").combine_chunks().take(pa.array(order))
        payloads = []
        for payload in asked.column("payload").to_pylist():
            wanted = exchange.unpack(payload)
            found = ids.take(pa.array(np.searchsorted(known, wanted)))
            sizes = np.diff(found.offsets.to_numpy())
            flat = found.flatten().to_numpy().astype(np.uint64)
            parts = [exchange.pack(np.cumsum(x, dtype=np.uint64)) for x in (sizes, flat)]
            payloads.append(wanted[:1].tobytes() + b"".join(len(x).to_bytes(8, "little") + x for x in parts))
        return pa.table([asked.column("owner"), asked.column("chunk"), pa.array(payloads, pa.binary())], schema=exchange.PACKET_TYPE)

    def finish(_: int, rows: pa.Table, got: list[bytes]) -> pa.Table:
        # Owners answer in the order of the hashes asked, so a group's own sorted hashes name the answers.
        sizes, flat = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for payload in sorted(got, key=lambda x: int.from_bytes(x[:8], "little")):
            payload = payload[8:]
            for into in (sizes, flat):
                size = int.from_bytes(payload[:8], "little")
                into.append(np.diff(exchange.unpack(payload[8 : 8 + size]), prepend=np.uint64(0)))
                payload = payload[8 + size :]
        sizes, ids = np.concatenate(sizes).astype(np.int64), np.concatenate(flat).astype(np.int32)
        begin, read = np.cumsum(sizes) - sizes, []
        for part in slices(rows.column("text")):
            data, units = find_units(part, joined)
            codes, distinct = pd.factorize(word_hashes(data, units))
            read.append((units.firsts, codes.astype(np.int32), distinct))
        every = np.unique(np.concatenate([np.zeros(0, np.uint64), *(distinct for *_, distinct in read)]))
        out = []
        for firsts, codes, distinct in read:
            at = np.searchsorted(every, distinct)[codes]
            many = sizes[at]
            ends = np.cumsum(many)
            inner = np.arange(int(many.sum())) - np.repeat(ends - many, many)
            bounds = np.concatenate([[0], ends])[firsts].astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids[np.repeat(begin[at], many) + inner])))
        return pa.table({"id": rows.column("id"), "text": rows.column("text"), "ids": pa.chunked_array(out, pa.list_(pa.int32()))})

    asked = texts.mapInArrow(ask, exchange.PACKETS)
    answers = asked.groupBy("owner").cogroup(units.groupBy("owner")).applyInArrow(answer, exchange.PACKETS)
    return exchange.join_answers(texts, answers, finish, schema).withColumnsRenamed({"id": id_col, "text": text_col})


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """The text of piece ids; the space in front of the first word goes."""
    size = max([i for i, _, _ in model.pieces] + [*model.bytes_at.values()]) + 1
    raw = [""] * size
    for i, piece, _ in model.pieces:
        raw[i] = piece.replace(SPACE_MARK, " ").encode().hex()
    for value, i in model.bytes_at.items():
        raw[i] = f"{value:02x}"
    table = F.split(F.lit(",".join(raw)), ",")
    joined = F.array_join(F.transform(ids, lambda x: F.element_at(table, x + 1)), "")
    return F.decode(F.unhex(F.substr(joined, F.lit(3))), "UTF-8")
