"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized, closed with an end id and, only where longer than a sequence, cut
into sequence-long pieces. Packing needs nothing of a piece but its length, so a histogram of
at most ``capacity`` lengths decides the whole layout: pieces above one third of the capacity
are matched at most two to a sequence, each largest one with the largest partner that fits,
and shorter pieces fill the tightest remaining gaps, longest first. The layout is a list of
rank intervals for each length; every piece finds its own place from its rank among the
pieces of its length, so pieces are never gathered.

Null texts count as empty: a document of one end id. Repeated rows are packed as often as
they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upshot.llm.words import Texts, Words, find_words, slices, word_hashes
from upshot.session import materialize

MAX_CACHED_WORDS = 1 << 21
RANK_BITS = 44
#: New units that are encoded as one text, which costs less than a call for each.
JOINED_UNITS = 256
IS_MARK, IS_PLAIN = np.zeros(256, bool), np.zeros(256, bool)
IS_MARK[list(b".,;:!?")] = True
IS_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


class WordTokenizer:
    """Token ids of whole texts for tokenizers that never merge over white space.

    Each distinct unit, a word or a part of one, is encoded once and remembered by its 64-bit
    hash; texts are put together from the remembered ids. Words are cut between letters or
    digits and sentence marks if the tokenizer always splits there, so that a word met before
    a comma is not new.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        splitter = self.tokenizer.pre_tokenizer
        self.splits_marks = splitter is not None and len(splitter.pre_tokenize_str("a.b,c;d:e!f?1.2")) == 15
        self.forget()

    def forget(self) -> None:
        self.keys, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def units(self, texts: Texts) -> Words:
        words = find_words(texts)
        if not self.splits_marks:
            return words
        mark, plain = IS_MARK[texts.data], IS_PLAIN[texts.data]
        cuts = np.flatnonzero(mark[1:] & plain[:-1] | plain[1:] & mark[:-1]) + 1
        cuts = cuts[~np.isin(cuts, texts.bounds)]
        starts, ends = (np.sort(np.concatenate([x, cuts]), kind="stable") for x in (words.starts, words.ends))
        return Words(starts, ends, np.searchsorted(starts, texts.bounds))

    def learn(self, keys: np.ndarray, units: list[str]) -> None:
        """Encode and remember new units with ascending ``keys``, many in one text."""
        found, sizes = [self.ids], []
        for at in range(0, len(units), JOINED_UNITS):
            part = units[at : at + JOINED_UNITS]
            begins = np.cumsum([0, *(len(unit) + 1 for unit in part)])
            encoding = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            places = np.fromiter((start for start, _ in encoding.offsets), np.int64)
            found.append(np.array(encoding.ids, np.uint32))
            sizes.append(np.diff(np.searchsorted(places, begins)))
        at, codes = np.searchsorted(self.keys, keys), np.arange(len(keys)) + len(self.keys)
        self.keys, self.codes = np.insert(self.keys, at, keys), np.insert(self.codes, at, codes)
        self.ids = np.concatenate(found)
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes)))

    def is_new(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.ones(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and where each text starts."""
        if len(self.keys) > MAX_CACHED_WORDS:
            self.forget()
        words = self.units(texts)
        codes, distinct = pd.factorize(word_hashes(texts.data, words))
        if len(distinct):
            new = self.is_new(distinct)
            first = np.zeros(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            at = first[new][np.argsort(distinct[new])]
            if len(at):
                data = texts.data.tobytes()
                spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
                self.learn(np.sort(distinct[new]), [data[a:b].decode("utf-8", "replace") for a, b in spans])
        known = self.codes[np.searchsorted(self.keys, distinct)]
        word = known[codes] if len(codes) else np.zeros(0, np.int64)
        sizes = self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(sizes) + words.text_of  # each earlier text has one end id more
        totals = np.bincount(words.text_of, sizes, len(texts)).astype(np.int64) + 1
        bounds = np.concatenate([[0], np.cumsum(totals)])
        out = np.full(bounds[-1], end_id, np.uint32)
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(ends - sizes, sizes) + inner] = self.ids[np.repeat(self.starts[word], sizes) + inner]
        return out, bounds


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, with the words it remembers."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, on demand, the token ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for part in slices(batch.column("text")):
                ids, bounds = tokenizer.encode(part, end_id)
                count = -(-np.diff(bounds) // capacity)
                text = np.repeat(np.arange(len(part)), count)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
                begin = bounds[text] + piece * capacity
                stop = np.minimum(begin + capacity, bounds[text + 1])
                body = [ids[a:b] for a, b in zip(begin, stop, strict=True)]
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(text + part.first)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(piece * capacity, pa.int64()), "length": pa.array(stop - begin, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in body], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([x.astype(np.int32) for x in body], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return texts.mapInArrow(run, schema + (", ids array<int>" if with_ids else ""))


@dataclass
class Layout:
    """Where the pieces of each length go, as intervals of their rank within the length."""

    capacity: int
    sequences: int = 0
    #: (length, first rank, first sequence, pieces of this length in each sequence, offset)
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    placed: dict[int, int] = field(default_factory=dict)
    #: Equal sequences in a row: (free tokens, first sequence, how many), tightest first.
    gaps: list[tuple[int, int, int]] = field(default_factory=list)

    def put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        rank = self.placed.get(length, 0)
        self.runs.append((length, rank, sequence, each, offset))
        self.placed[length] = rank + count

    def leave(self, free: int, sequence: int, count: int) -> None:
        if free and count:
            insort(self.gaps, (free, sequence, count))

    def match_large(self, counts: dict[int, int]) -> None:
        lengths = sorted(x for x in counts if 3 * x > self.capacity)
        left = {x: counts[x] for x in lengths}
        while lengths:
            large = lengths[-1]
            at = bisect_right(lengths, self.capacity - large) - 1
            partner = lengths[at] if at >= 0 else None
            if partner is None:
                pairs = left[large]
            elif partner == large:
                pairs = max(1, left[large] // 2)
                partner = partner if left[large] > 1 else (lengths[at - 1] if at else None)
            else:
                pairs = min(left[large], left[partner])
            self.put(large, pairs, self.sequences, 1, 0)
            left[large] -= pairs
            if partner is not None:
                pairs = min(pairs, left[partner])
                self.put(partner, pairs, self.sequences, 1, large)
                left[partner] -= pairs
            self.leave(self.capacity - large - (partner or 0), self.sequences, pairs)
            self.sequences += pairs
            lengths = [x for x in lengths if left[x]]

    def fill_small(self, counts: dict[int, int]) -> None:
        for length in sorted((x for x in counts if 3 * x <= self.capacity), reverse=True):
            left = counts[length]
            while left:
                at = bisect_left(self.gaps, (length, -1, -1))
                if at == len(self.gaps):
                    opened = -(-left // (self.capacity // length))
                    self.gaps.append((self.capacity, self.sequences, opened))
                    self.sequences += opened
                free, sequence, count = self.gaps.pop(at)
                each = free // length
                full = min(count, left // each)
                if full:
                    self.put(length, full * each, sequence, each, self.capacity - free)
                    self.leave(free - each * length, sequence, full)
                    left -= full * each
                if full < count and left and left < each:
                    self.put(length, left, sequence + full, left, self.capacity - free)
                    self.leave(free - left * length, sequence + full, 1)
                    full, left = full + 1, 0
                self.leave(free, sequence + full, count - full)


def plan_layout(counts: dict[int, int], capacity: int) -> Layout:
    """Layout of ``counts[length]`` pieces of each length."""
    layout = Layout(capacity)
    layout.match_large(counts)
    layout.fill_small(counts)
    return layout


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Pieces with the ``sequence_id`` and ``offset`` of their place.

    Ranks within a length are counted in slots of the pieces' hash and shifted by the sizes of
    earlier slots, so a length that many pieces share is ranked by many tasks.
    """
    spark = pieces.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = materialize(pieces).withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slots)))
    sizes = pieces.groupBy("length", "slot").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_layout(counts, capacity).runs), np.int64).reshape(-1, 5)
    known = runs[:, 0] << RANK_BITS | runs[:, 1]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, rank = frame["length"].to_numpy(), frame["rank"].to_numpy()
            run = runs[np.searchsorted(known, length << RANK_BITS | rank, "right") - 1]
            behind = rank - run[:, 1]
            frame["sequence_id"] = run[:, 2] + behind // run[:, 3]
            frame["offset"] = run[:, 4] + behind % run[:, 3] * length
            yield frame.drop(columns="rank")

    before = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    order = Window.partitionBy("length", "slot").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1).join(shifts, ["length", "slot"])
    ranked = ranked.select(*(c for c in pieces.columns if c != "slot"), (F.col("rank") + F.col("shift")).alias("rank"))
    fields = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in ranked.schema if x.name != "rank")
    return ranked.mapInPandas(place, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenize and pack whole documents; see :func:`token_pieces` and :func:`pack_pieces`."""
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, with_ids)
    return pack_pieces(pieces, capacity).withColumnRenamed("doc_id", id_col)
