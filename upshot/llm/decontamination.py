"""Benchmark decontamination: find and cut passages of test items out of training texts.

Two texts share a passage if ``window`` consecutive words of an item occur in a document; an
item of fewer words must occur whole. Words are runs of letters, digits and characters beyond
ASCII, without regard to the case of A to Z.

Each task indexes the texts it reads, a few megabytes at a time: the words of such a shard form
an FM-index, in which all phrases of the benchmark are searched backwards at once and then
located. Words that no phrase holds cannot be part of a passage, so only runs of other words,
as long as the shortest phrase at least, enter the index. Documents are never shuffled.

Null texts have no words. Repeated documents each get their own row. Items without text name
nothing; repeated items count once per id; items without an id mark words but are not named.
An empty benchmark leaves all documents clean, an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from upshot.llm.fm_index import FmIndex
from upshot.llm.words import LOWER, Texts, Words, find_words, slices, word_hashes
from upshot.session import materialize

#: Byte values that separate words: ASCII other than letters and digits.
OUTSIDE = np.ones(256, bool)
OUTSIDE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Most bytes of benchmark text whose phrases are sent to the executors at once.
BLOCK_BYTES = 1 << 22
#: Codes of the index: the end, anything between two runs, then the benchmark's words.
END, GAP, FIRST_WORD = 0, 1, 2


def _words(texts: Texts) -> tuple[Words, np.ndarray]:
    words = find_words(texts, OUTSIDE)
    return words, word_hashes(LOWER[texts.data], words)


@dataclass
class Phrases:
    """Distinct phrases of some benchmark items: word codes, and the items that hold each phrase."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Phrases:
        """Phrases of the columns ``item`` and ``text``."""
        hashes, firsts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for part in slices(items.column("text")):
            words, own = _words(part)
            hashes.append(own)
            firsts.append(words.firsts[1:] + firsts[-1][-1])
        bounds = np.concatenate(firsts)
        vocabulary, codes = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.diff(bounds)
        last = np.repeat(np.maximum(bounds[1:] - window, bounds[:-1]), counts)
        starts = np.flatnonzero(np.arange(len(codes)) <= last)
        of = np.repeat(np.arange(len(counts)), counts)[starts]
        lengths = np.minimum(counts[of], window)
        padded = np.concatenate([codes + FIRST_WORD, np.zeros(window, np.int64)])
        rows = np.where(np.arange(window) < lengths[:, None], padded[starts[:, None] + np.arange(window)], 0).astype(np.int32)
        distinct, number = np.unique(rows, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([number.reshape(-1), of]), axis=1)
        return cls(vocabulary, distinct, (distinct > 0).sum(axis=1), np.searchsorted(pairs[0], np.arange(len(distinct) + 1)), pairs[1])

    def index(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[FmIndex | None, np.ndarray]:
        """Index of the runs of benchmark words, and the word at each position of its sequence."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == hashes
        begins = known.copy()
        begins[1:] &= ~known[:-1]
        edges = firsts[firsts < len(known)]
        begins[edges] = known[edges]
        run = np.cumsum(begins) - 1
        sizes = np.bincount(run[known], minlength=1)
        kept = np.flatnonzero(known & (sizes[run] >= self.lengths.min()))
        if not len(kept):
            return None, kept
        at = np.arange(len(kept)) + np.cumsum(begins[kept])
        codes, words = np.full(at[-1] + 2, GAP), np.zeros(at[-1] + 2, np.int64)
        codes[at], words[at], codes[-1] = place[kept] + FIRST_WORD, kept, END
        return FmIndex(codes, int(len(self.vocabulary) + 1).bit_length()), words

    def find(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and number of the phrase of every occurrence."""
        index, words = self.index(hashes, firsts) if len(self.lengths) and len(hashes) else (None, None)
        if index is None:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low, high = index.search(self.codes, self.lengths)
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
        return words[index.locate(rows)], phrase


def _merged(words: Words, hit: np.ndarray, text: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the runs of marked words of one text, from its first byte on."""
    own = slice(words.firsts[text], words.firsts[text + 1])
    edge = np.diff(np.concatenate([[0], hit[own].astype(np.int8), [0]]))
    return words.starts[own][np.flatnonzero(edge == 1)], words.ends[own][np.flatnonzero(edge == -1) - 1]


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases, names: list[str | None]) -> Iterator[pa.RecordBatch]:
    """Add the occurrences of ``phrases`` to the spans and items that each text already has."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        spans, items = table.column("_spans").to_pylist(), table.column("_items").to_pylist()
        counts = []
        for part in slices(table.column("_text")):
            words, hashes = _words(part)
            counts.append(words.counts)
            starts, phrase = phrases.find(hashes, words.firsts)
            if not len(starts):
                continue
            edge = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + phrases.lengths[phrase], -1)
            hit = np.cumsum(edge[:-1]) > 0
            text = np.searchsorted(words.firsts, starts, "right") - 1
            found = np.unique(np.stack([text, phrase]), axis=1)
            for i in np.unique(text):
                own = found[1, np.searchsorted(found[0], i) : np.searchsorted(found[0], i, "right")]
                numbers = {k for p in own for k in phrases.items[phrases.item_starts[p] : phrases.item_starts[p + 1]]}
                row = part.first + int(i)
                items[row] = sorted({*items[row], *(names[k] for k in numbers if names[k] is not None)})
                old = spans[row]
                new = [{"start": int(a - part.bounds[i]), "end": int(b - part.bounds[i])} for a, b in zip(*_merged(words, hit, i))]
                spans[row] = _union(old, new) if old else new
        columns = {"_n_words": np.concatenate(counts or [np.zeros(0, np.int64)]), "_spans": spans, "_items": items}
        for name, values in columns.items():
            at = table.schema.get_field_index(name)
            table = table.set_column(at, table.schema.field(at), pa.array(values, table.schema.field(at).type))
        yield from table.to_batches()


def _union(old: list[dict], new: list[dict]) -> list[dict]:
    """Spans that cover what either sorted list covers."""
    out: list[dict] = []
    for span in sorted([*old, *new], key=lambda x: x["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], span["end"])}
        else:
            out.append(span)
    return out


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the marked words and cut the spans out of the texts."""
    for batch in batches:
        texts, spans = batch.column("_text").to_pylist(), batch.column("_spans").to_pylist()
        hits = []
        for i, own in enumerate(spans):
            if not own:
                hits.append(0)
                continue
            raw = texts[i].encode()
            marked = b" ".join(raw[x["start"] : x["end"]] for x in own)
            hits.append(len(find_words(next(slices(pa.array([marked.decode()]))), OUTSIDE).starts))
            ends = [0, *(x["end"] for x in own)]
            texts[i] = b"".join(raw[a:b] for a, b in zip(ends, [*(x["start"] for x in own), len(raw)])).decode()
        for name, values in {"_n_hit": hits, "_text": texts}.items():
            at = batch.schema.get_field_index(name)
            batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
        yield batch


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with the benchmark passages they hold.

    Returns a row for each document: ``id_col``, ``n_words``, ``n_hit`` (words inside passages),
    ``items`` (ids of the items they come from, as sorted strings) and ``clean_text`` (the text
    without the passages). Phrases travel in blocks of about ``block_bytes`` of item text; a
    benchmark of several blocks is searched block by block, each writing what was found so far.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes)
    spans = F.array().cast("array<struct<start:int,end:int>>")
    out = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"), F.lit(0).cast("bigint").alias("_n_words"),
                      F.lit(0).cast("bigint").alias("_n_hit"), spans.alias("_spans"), F.array().cast("array<string>").alias("_items"))
    schema = StructType([*out.schema.fields])
    for block in range(max(1, blocks)):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(max(1, blocks))) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast((Phrases.of(own, window), own.column("item").to_pylist()))
        out = out.mapInArrow(lambda batches, shared=shared: _search(batches, *shared.value), schema)
        if blocks > 1:
            out = materialize(out)
    out = out.mapInArrow(_finish, schema)
    return out.select(F.col("_id").alias(id_col), F.col("_n_words").alias("n_words"), F.col("_n_hit").alias("n_hit"),
                      F.col("_items").alias("items"), F.col("_text").alias("clean_text"))
