"""Which tokens of two tokenizers cover the same text, and how often each pairing occurs.

A text's tokens under a byte-level BPE tokenizer (A, which reads a space before the text) and
under a SentencePiece model (B, which adds that space itself) are laid over the same bytes.
Places where tokens of both end cut them into groups; two tokens are linked if they overlap.

Most groups hold one token of each side. So each text's two arrays of token ends are compared
at the current index shift: slices of doubling length as long as they agree, which jumps
over a one-to-one stretch, then slices of halving length up to its last group. The irregular
group behind it is resolved token by token and gives the new shift. The texts of a batch end
at the same places on both sides, so they are compared in one go.

Each task tokenizes its texts once and writes, per document, the distinct links with their
numbers. Corpus-wide counts come from those rows, summed within tasks first. They meet the
documents again in blocks of bounded size, as each count belongs to one pair of ids.

A text that is null or empty, or that the tokens of either side do not give back byte by byte,
has no tokens: its numbers are 0 and its groups ''. Repeated documents count as often as they
occur. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from upshot.llm.words import Words, word_hashes
from upshot.session import work_path

#: How byte-level BPE splits texts before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are aligned together up to about so many bytes.
BATCH_BYTES = 1 << 22
#: Most pairs of ids whose counts are sent to the executors at once.
BLOCK_PAIRS = 1 << 22
PAIR_BITS = 32
#: Words that a task remembers at most before it starts anew.
MAX_WORDS = 1 << 20
#: New words that are encoded as one text, which costs less than a call for each.
JOINED_WORDS = 256
SPACE_RUN = re.compile(r"[^\S ] ")


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Ids and token bytes of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        names = byte_names()
        special = {token["id"] for token in spec["added_tokens"]}
        self.bytes = {i: bytes(names[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in special}
        merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        by_rank = [spec["model"]["vocab"][m.replace(" ", "", 1)] for m in merges]
        plain = spec["normalizer"] is None and spec["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        if plain and by_rank == list(range(256, 256 + len(merges))):
            # Ids in the order of their merges define the same tokens as ranks, which encode faster.
            import tiktoken

            ranks = {token: i for i, token in self.bytes.items()}
            self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.encode_special_tokens = True
            self.encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """Ids and token bytes of a SentencePiece model file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.encode = model.encode
        self.bytes = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            self.bytes[i] = bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


class WordIds:
    """Ids of texts under both tokenizers, put together from remembered words.

    Where a space follows a character that is no white space, byte-level BPE always splits, and
    SentencePiece does if no piece holds a space behind another character. Each distinct word
    between such places is encoded once, many in one text. Texts with other white space before
    a space are encoded as a whole.
    """

    def __init__(self, left: ByteTokenizer, right: PieceTokenizer):
        self.sides = (left, right)
        self.lengths = [np.array([len(side.bytes.get(i, b"")) for i in range(max(side.bytes) + 1)]) for side in self.sides]
        self.splits = not any(b" " in piece.lstrip(b" ") for piece in right.bytes.values())
        self.forget()

    def forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = [np.zeros(0, np.int64)] * 2, [np.zeros(1, np.int64)] * 2

    def both(self, text: bytes) -> list[np.ndarray] | None:
        """Ids of a text that begins with a space; None if the tokens of either side do not give it back."""
        plain = text.decode()
        ids = [self.sides[0].encode(plain), self.sides[1].encode(plain[1:])]
        same = all(b"".join(map(side.bytes.__getitem__, own)) == text for side, own in zip(self.sides, ids))
        return [np.array(own, np.int64) for own in ids] if same else None

    def learn(self, keys: np.ndarray, words: list[bytes], joins: np.ndarray) -> None:
        """Encode and remember words; those that ``joins`` marks may stand before another one."""
        order = np.argsort(~joins, kind="stable")
        keys, words, n = keys[order], [words[i] for i in order], int(joins.sum())
        parts = [words[at : min(at + JOINED_WORDS, n)] for at in range(0, n, JOINED_WORDS)] + [[word] for word in words[n:]]
        found: list[list[np.ndarray]] = [[], []]
        sizes: list[list[np.ndarray]] = [[], []]
        while parts:
            part = parts.pop(0)
            ids = self.both(b"".join(part))
            if ids is None and len(part) > 1:
                parts = [[word] for word in part] + parts
                continue
            bounds = np.cumsum([0, *map(len, part)])
            for side, own in enumerate(ids or [np.zeros(0, np.int64)] * 2):
                found[side].append(own)
                sizes[side].append(np.diff(np.searchsorted(np.cumsum(self.lengths[side][own]), bounds, "right")) if len(own) else np.zeros(len(part), np.int64))
        slots = np.arange(len(keys)) + len(self.keys)
        again = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[again])
        self.keys, self.slots = np.insert(self.keys, at, keys[again]), np.insert(self.slots, at, slots[again])
        self.ids = [np.concatenate([own, *new]) for own, new in zip(self.ids, found)]
        self.starts = [np.append(own, own[-1] + np.cumsum(np.concatenate(new))) for own, new in zip(self.starts, sizes)]

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For either side: ids of all texts in a row, and where each text starts."""
        raw = [(" " + text).encode() if text else b"" for text in texts]
        whole = np.array([bool(text) and (not self.splits or text[-1].isspace() or SPACE_RUN.search(text) is not None) for text in texts], bool)
        data, bounds = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
        cuts = np.flatnonzero((data[1:] == 32) & (data[:-1] != 32)) + 1
        if whole.any():
            cuts = cuts[~whole[np.searchsorted(bounds, cuts, "right") - 1]]
        begins = np.zeros(len(data), bool)
        begins[cuts] = begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        words = Words(starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, bounds))
        codes, distinct = pd.factorize(word_hashes(data, words))
        if len(self.keys) + len(distinct) > MAX_WORDS or len(self.ids[0]) > 16 * MAX_WORDS:
            self.forget()
        place = np.minimum(np.searchsorted(self.keys, distinct), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[place] != distinct) if len(self.keys) else np.arange(len(distinct))
        if len(new):
            first = np.zeros(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            first = first[new]
            self.learn(distinct[new], [data[words.starts[i] : words.ends[i]].tobytes() for i in first], ~whole[words.text_of[first]])
        slots = self.slots[np.searchsorted(self.keys, distinct)][codes]
        counts = [np.diff(own)[slots] for own in self.starts]
        # A word without tokens cannot be given back, so its text has none.
        lost = np.unique(words.text_of[counts[0] == 0])
        out = []
        for ids, begins, n in zip(self.ids, self.starts, counts):
            n = np.where(np.isin(words.text_of, lost), 0, n) if len(lost) else n
            ends = np.concatenate([[0], np.cumsum(n)])
            out.append((ids[np.arange(ends[-1]) + np.repeat(begins[slots] - ends[:-1], n)], ends[words.firsts]))
        return out


@lru_cache(maxsize=1)
def word_ids(byte_path: str, piece_path: str) -> WordIds:
    """The words that a Python worker remembers from one task to the next."""
    return WordIds(ByteTokenizer(byte_path), PieceTokenizer(piece_path))


def group_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens that end a group, from the ascending token ends of both sides.

    Both lists end with the same number. Tokens between two marks form an irregular group.
    """
    runs_a, runs_b, sizes = [], [], []
    n, i, j = len(a), 0, 0
    a, b = [*a, -1], [*b, -2]
    while i < n:
        if a[i] == b[j]:
            start, width = i, 2
            i, j = i + 1, j + 1
            while a[i : i + width] == b[j : j + width]:
                i, j, width = i + width, j + width, 2 * width
            while width > 2:
                width //= 2
                if a[i : i + width] == b[j : j + width]:
                    i, j = i + width, j + width
            if a[i] == b[j]:
                i, j = i + 1, j + 1
            runs_a.append(start)
            runs_b.append(j - i + start)
            sizes.append(i - start)
        else:
            x, y = a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
    sizes = np.array(sizes, np.int64)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return tuple(np.repeat(np.array(runs, np.int64), sizes) + inside for runs in (runs_a, runs_b))


class _Side:
    """Tokens of one tokenizer over a batch of texts, one after the other."""

    def __init__(self, ids: np.ndarray, firsts: np.ndarray, lengths: np.ndarray):
        self.ids, self.firsts, sizes = ids, firsts, lengths[ids]
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes

    def group(self, last: np.ndarray) -> None:
        self.last = np.zeros(len(self.ids), bool)
        self.last[last] = True
        self.first = np.concatenate([[True], self.last[:-1]])[: len(self.ids)]
        self.groups = np.cumsum(self.first) - 1


def _links(a: _Side, b: _Side) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all overlapping tokens: each token with the one that holds its first byte."""
    first_b = np.flatnonzero(b.first)
    with_b = first_b[a.groups]
    inner = np.flatnonzero(~a.first)
    with_b[inner] = np.searchsorted(b.ends, a.starts[inner], "right")
    inner = np.flatnonzero(~b.first)
    with_a = np.searchsorted(a.ends, b.starts[inner], "right")
    return np.concatenate([np.arange(len(a.ids)), with_a]), np.concatenate([with_b, inner])


def _written(a: _Side, b: _Side, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each token's part ends."""
    before_a = np.searchsorted(b.groups, a.groups)
    after_b = np.searchsorted(a.groups, b.groups, "right")
    parts = np.zeros((len(a.ids) + len(b.ids), names.shape[1] + 1), np.uint8)
    at_a, at_b = np.arange(len(a.ids)) + before_a, np.arange(len(b.ids)) + after_b
    parts[at_a, :-1], parts[at_b, :-1] = names[a.ids], names[b.ids]
    parts[at_a, -1], parts[at_b, -1] = np.where(a.last, ord("|"), ord(",")), np.where(b.last, ord(";"), ord(","))
    used = parts > 0
    return parts[used], np.concatenate([[0], np.cumsum(used.sum(axis=1))])


def _align(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str, with_groups: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    words = word_ids(path_a, path_b)
    numbers = max(map(len, words.lengths))
    names = np.array([str(i) for i in range(numbers)], "S").view(np.uint8).reshape(numbers, -1)
    for batch in batches:
        texts = batch.column("text").to_pylist()
        done = 0
        while done < len(texts):
            size, end = 0, done
            while end < len(texts) and (end == done or size < BATCH_BYTES):
                size, end = size + len(texts[end] or ""), end + 1
            yield _aligned(batch.column("id")[done:end], texts[done:end], words, names, with_groups, schema)
            done = end


def _aligned(keys: pa.Array, texts: list[str | None], words: WordIds, names: np.ndarray, with_groups: bool, schema: pa.Schema) -> pa.RecordBatch:
    a, b = (_Side(*own, lengths) for own, lengths in zip(words.encode(texts), words.lengths))
    # Texts end at the same byte on both sides, so one pass aligns the whole batch.
    for side, last in zip((a, b), group_ends(a.ends.tolist(), b.ends.tolist())):
        side.group(last)
    at_a, at_b = _links(a, b)
    text_of = np.searchsorted(a.firsts, at_a, "right") - 1
    # A pair of ids takes 32 bits, which leaves as many for the number of the text.
    key = np.sort(text_of.astype(np.uint64) << np.uint64(PAIR_BITS) | (a.ids[at_a] * len(words.lengths[1]) + b.ids[at_b]).astype(np.uint64))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(key)))
    bounds = np.searchsorted(key[first] >> np.uint64(PAIR_BITS), np.arange(len(texts) + 1, dtype=np.uint64))
    pairs = (key[first] & np.uint64((1 << PAIR_BITS) - 1)).astype("<u4")
    written, ends = _written(a, b, names)
    digests, groups = [], []
    for i in range(len(texts)):
        own = written[ends[a.firsts[i] + b.firsts[i]] : ends[a.firsts[i + 1] + b.firsts[i + 1]]].tobytes()[:-1]
        digests.append(hashlib.sha256(own).hexdigest() if own else "")
        groups.append(own.decode() if with_groups else None)

    def packed(values: np.ndarray) -> pa.Array:
        offsets = (bounds * 4).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(values.astype("<u4"))])

    steps = np.diff(pairs, prepend=np.uint32(0))
    starts = bounds[:-1][np.diff(bounds) > 0]
    steps[starts] = pairs[starts]
    marks = np.concatenate([[0], np.cumsum(a.last)])
    columns = {
        "id": keys, "n_a": np.diff(a.firsts), "n_b": np.diff(b.firsts), "n_groups": np.diff(marks[a.firsts]),
        "n_links": np.bincount(text_of, minlength=len(texts)), "groups_sha256": digests, "groups": groups, "steps": packed(steps), "times": packed(times),
    }
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if not isinstance(columns[f.name], pa.Array) else columns[f.name] for f in schema], schema=schema)


def _pairs_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a column of packed steps, and where each row's pairs begin."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] // 4
    raw = column.buffers()[2]
    steps = np.frombuffer(raw, "<u4")[offsets[0] : offsets[-1]] if raw is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint32)
    bounds = (offsets - offsets[0]).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
    return total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds)), bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the task's documents each pair is linked."""
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        new, n = np.unique(_pairs_of(batch.column("steps"))[0], return_counts=True)
        every, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        pairs, counts = every, np.bincount(place, np.concatenate([counts, n]), len(every)).astype(np.int64)
    for at in range(0, len(pairs), 1 << 16):
        yield pa.RecordBatch.from_pydict({"pair": pairs[at : at + (1 << 16)], "n": counts[at : at + (1 << 16)]})


def _weigh(batches: Iterator[pa.RecordBatch], pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add what the pairs of one block contribute to each document."""
    for batch in batches:
        own, bounds = _pairs_of(batch.column("steps"))
        times = np.frombuffer(batch.column("times").buffers()[2] or b"", "<u4")
        shift = np.frombuffer(batch.column("times").buffers()[1], np.int32)[batch.column("times").offset] // 4
        times = times[shift : shift + len(own)].astype(np.int64)
        place = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
        known = pairs[place] == own if len(pairs) else np.zeros(len(own), bool)
        for name, value in {"n_best": best, "count_sum": counts}.items():
            added = np.concatenate([[0], np.cumsum(np.where(known, value[place], 0) * times if len(pairs) else times * 0)])
            at = batch.schema.get_field_index(name)
            batch = batch.set_column(at, batch.schema.field(at), pa.array(batch.column(name).to_numpy() + np.diff(added[bounds]), pa.int64()))
        yield batch


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
                     with_groups: bool = False, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Token groups and links of every text under two tokenizers.

    Returns per document ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair
    is in no fewer documents than any other pair of its A id), ``count_sum`` (the documents that
    hold a link's pair, summed over the links), ``groups_sha256`` and, on request, the ``groups``
    as text: ids of A and B for each group, ``a1,a2|b1;a3|b2,b3``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    numbers = [f"{c} bigint" for c in ("n_a", "n_b", "n_groups", "n_links")]
    schema = StructType([texts.schema["id"], *StructType.fromDDL(", ".join([*numbers, "groups_sha256 string, groups string, steps binary, times binary"])).fields])
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    folder = work_path(spark, "token-links", uuid.uuid4().hex)
    aligned = texts.mapInArrow(lambda batches: _align(batches, byte_path, piece_path, with_groups, arrow), schema)
    aligned.write.option("compression", "zstd").parquet(f"{folder}/documents")
    aligned = spark.read.parquet(f"{folder}/documents")
    b_ids = _piece_count(piece_path)
    counted = aligned.select("steps").mapInArrow(_count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counted.withColumn("a", F.floor(F.col("pair") / b_ids)).write.parquet(f"{folder}/pairs")
    counted = spark.read.parquet(f"{folder}/pairs")
    out = aligned.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    for low, high in _blocks(counted, block_pairs):
        table = counted.where(F.col("a").between(low, high)).select("pair", "n").toArrow()
        pairs, n = (table.column(c).to_numpy() for c in ("pair", "n"))
        order = np.argsort(pairs)
        pairs, n = pairs[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], np.diff(pairs // b_ids) > 0]))
        best = n == np.repeat(np.maximum.reduceat(n, first), np.diff(np.append(first, len(n))))
        shared = spark.sparkContext.broadcast((pairs, n, best.astype(np.int64)))
        out = out.mapInArrow(lambda batches, shared=shared: _weigh(batches, *shared.value), out.schema)
    columns = [F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return out.select(*columns, *(["groups"] if with_groups else []))


def _piece_count(path: str) -> int:
    return max(PieceTokenizer(path).bytes) + 1


def _blocks(counted: DataFrame, most: int) -> list[tuple[int, int]]:
    """Ranges of A ids with about ``most`` pairs each; an id's pairs stay together."""
    sizes = counted.groupBy("a").agg(F.count(F.lit(1)).alias("n")).orderBy("a").collect()
    blocks: list[list[int]] = []
    held = most
    for row in sizes:
        if held + row["n"] > most:
            blocks.append([row["a"], row["a"]])
            held = 0
        blocks[-1][1] = row["a"]
        held += row["n"]
    return [(low, high) for low, high in blocks]
