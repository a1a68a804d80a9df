"""Score texts with a byte model by context-tree weighting.

Texts are lower-cased (A to Z) and read byte by byte; each byte is predicted from the
``DEPTH`` bytes before it, bit by bit. Every context of zero to ``DEPTH`` bytes and every bit
prefix has a Krichevsky-Trofimov estimate, and context-tree weighting mixes the estimates of
all depths by how well each depth codes the training texts. A context that never occurred in
training leaves the prediction to the longest one that did. The end of a text is a symbol of
its own, so scores are log-probabilities of whole texts.

Beside it stands a unigram word model with additive smoothing.

Counts are taken over all training texts: rows whose ``crc32`` of the id, as text, is not
divisible by ten. Byte strings and words are summed by the partitions that own their keys;
texts then ask the owners for just the keys they hold, so no machine needs the whole model.
An owner holds all strings that share their last two context bytes, which is all that the
deeper mixing needs; the upper two depths are mixed from sums of bounded size.

Null texts count as empty. A null id counts as training. Repeated rows count, and are scored,
each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upshot.llm import exchange
from upshot.llm.words import LOWER, Texts, find_words, slices, word_hashes
from upshot.session import materialize

DEPTH = 6
SMOOTHING = 0.1
END = 255
U = np.uint64
#: A byte string's key holds its context, last byte first, then the predicted byte, then a zero
#: byte. The last two context bytes are spread over the owners by an odd factor, undone later.
PAIR_BITS = 16
SPREAD = 40503
GATHER = pow(SPREAD, -1, 1 << PAIR_BITS)
#: Lowest bits of a key: whether it is a word's, and, while counting, whether its text trains.
WORD, TRAINS = U(1), U(2)
END_WORD = WORD
#: Strings weighted in one vectorized step.
BLOCK = 1 << 18
COUNTS = -1


def byte_keys(texts: Texts) -> np.ndarray:
    """Key of every byte of lower-cased texts, and of the end of each, in order."""
    sizes = np.diff(texts.bounds)
    text = np.arange(len(sizes))
    # each text stands behind DEPTH zero bytes and before its end symbol
    padded = np.zeros(len(texts.data) + len(sizes) * (DEPTH + 1), np.uint8)
    padded[np.arange(len(texts.data)) + np.repeat(text * (DEPTH + 1) + DEPTH, sizes)] = texts.data
    padded[texts.bounds[1:] + (text + 1) * (DEPTH + 1) - 1] = END
    count = max(0, len(padded) - DEPTH)
    pairs = padded[DEPTH - 1 :][:count].astype(U) << U(8) | padded[DEPTH - 2 :][:count]
    keys = (pairs * U(SPREAD)) << U(64 - PAIR_BITS) | padded[DEPTH:].astype(U) << U(8)
    for back in range(3, DEPTH + 1):
        keys |= padded[DEPTH - back :][:count].astype(U) << U(8 * (8 - back))
    inside = np.ones(count, bool)
    inside[(texts.bounds[1:-1] + text[1:] * (DEPTH + 1))[:, None] + np.arange(-DEPTH, 0)] = False
    return keys[inside]


def word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Key of every word, and the number of words before each text."""
    words = find_words(texts)
    return word_hashes(texts.data, words) & ~(WORD | TRAINS) | WORD, words.firsts


def lowered(part: Texts) -> Texts:
    return Texts(part.first, LOWER[part.data], part.bounds)


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Start of each run of equal values."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    ordered = np.sort(np.concatenate([np.zeros(0, U), *parts]))
    return ordered[_runs(ordered)]


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    every = np.concatenate(keys or [np.zeros(0, U)])
    order = np.argsort(every)
    every, many = every[order], np.concatenate(counts or [np.zeros(0, np.int64)])[order]
    first = _runs(every)
    return every[first], np.add.reduceat(many, first) if len(first) else many


def _tally(part: Texts, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a slice of texts, with their counts in those that train."""
    part, flag = lowered(part), np.where(training, TRAINS, U(0))
    words, firsts = word_keys(part)
    every = np.sort(np.concatenate([
        byte_keys(part) | np.repeat(flag, np.diff(part.bounds) + 1), words | np.repeat(flag, np.diff(firsts)), END_WORD | flag]))
    first = _runs(every | TRAINS)
    return every[first] & ~TRAINS, np.add.reduceat((every >> U(1) & U(1)).astype(np.int64), first)


def _count_keys(texts: DataFrame, keys: list[int]) -> DataFrame:
    """A packet of each owner's keys and training counts, with its trained words and their sum."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            training = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text")):
                found.append(_tally(part, training[part.first : part.first + len(part)]))
                found = [_merge(*map(list, zip(*found)))] if len(found) > 8 else found
        if found:
            every, many = _merge(*map(list, zip(*found)))
            yield from exchange.send(0, every, keys, lambda x: exchange.squeeze(exchange.pack_both(every[x], many[x])), PAIR_BITS)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owner, _, payloads in exchange.by_owner(batches):
            every, many = _merge(*map(list, zip(*(exchange.unpack_both(exchange.expand(x)) for x in payloads))))
            words = many[every & WORD > 0].astype(np.int64)
            payload = exchange.squeeze(exchange.pack_both(every, many))
            yield pa.RecordBatch.from_pydict({"owner": [owner], "chunk": [COUNTS], "payload": [payload], "tokens": [int(words.sum())], "kinds": [int((words > 0).sum())]})

    sent = texts.select("text", "held_out").mapInArrow(count, exchange.PACKETS)
    return sent.repartition(len(keys), "owner").mapInArrow(total, f"{exchange.PACKETS}, tokens bigint, kinds bigint")


def _log_gamma_half(count: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function at ``count + 1/2``, by Stirling's series."""
    x = count + 0.5
    shift = np.zeros(len(x))
    for _ in range(8):
        low = x < 8
        shift -= np.where(low, np.log(x), 0)
        x = x + low
    return shift + (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3)


def _log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log-probability of a sequence with these counts."""
    total = _log_gamma_half(zeros + ones + 0.5)
    return _log_gamma_half(zeros) + _log_gamma_half(ones) - total - np.log(np.pi)


@dataclass
class Level:
    """Nodes of one context depth: counts, weight of the own estimate, and log-probability."""

    zeros: np.ndarray
    ones: np.ndarray
    own: np.ndarray
    weighted: np.ndarray

    @staticmethod
    def of(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> Level:
        block = _log_block(zeros, ones)
        if below is None:
            return Level(zeros, ones, np.ones(len(block)), block)
        both = np.logaddexp(block, below)
        return Level(zeros, ones, np.exp(block - both), both - np.log(2))

    def predict(self, node: np.ndarray, bit: np.ndarray, deeper: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Probability of each bit, given that of the next depth where that one was seen."""
        zeros, ones = self.zeros[node], self.ones[node]
        estimate = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
        own = np.where(seen, self.own[node], 1)
        return own * estimate + (1 - own) * deeper


def _bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit prefix (1 to 255) and bit of each of the eight steps of the predicted byte."""
    byte, step = (keys >> U(8) & U(255)).astype(np.int64)[:, None], np.arange(8)
    return ((1 << step) | byte >> (8 - step)).ravel(), (byte >> (7 - step) & 1).ravel().astype(bool)


def _names(keys: np.ndarray, prefix: np.ndarray, depth: int) -> np.ndarray:
    """Node of every bit at a context depth: the nearest ``depth`` bytes and the bit prefix."""
    return np.repeat(keys >> U(64 - 8 * depth) << U(8), 8) | prefix.astype(U)


def _cuts(keys: np.ndarray, bits: int) -> Iterator[slice]:
    """Blocks of about ``BLOCK`` sorted keys that never part keys with equal first ``bits``."""
    starts = np.append(_runs(keys >> U(64 - bits)), len(keys))
    edges = starts[np.searchsorted(starts, np.arange(0, len(keys), BLOCK))]
    edges = np.append(edges, len(keys))
    return (slice(a, b) for a, b in zip(edges[:-1], edges[1:]) if a < b)


def _deep_levels(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight depths DEPTH to 3; returns each bit's prediction, whether its depth-3 node was
    seen in training, and the weighted log-probability, for one bit of each depth-3 node."""
    prefix, bit = _bits(keys)
    weight = np.repeat(counts, 8).astype(float)
    below, nodes, chance, seen = None, None, np.full(len(bit), 0.5), np.zeros(len(bit), bool)
    for depth in range(DEPTH, 2, -1):
        node, names = pd.factorize(_names(keys, prefix, depth))
        sums = None
        if below is not None:
            parent = np.zeros(len(below.weighted), np.int64)
            parent[nodes] = node
            sums = np.bincount(parent, below.weighted, len(names))
        zeros, ones = (np.bincount(node, weight * x, len(names)) for x in (~bit, bit))
        level = Level.of(zeros, ones, sums)
        chance = level.predict(node, bit, chance, seen)
        below, nodes, seen = level, node, (zeros + ones)[node] > 0
    once = np.zeros(len(bit))
    first = np.zeros(len(below.weighted), np.int64)
    first[nodes] = np.arange(len(nodes))
    once[first] = below.weighted
    return chance, seen, once


def _weigh_pairs(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, Level, np.ndarray, np.ndarray]:
    """Weight depths DEPTH to 2 for whole pairs of last context bytes, in sorted order.

    Returns the names of the depth-2 nodes, that level, its prediction of every bit, and whether
    the bit's node was seen in training. However many strings share a pair, only their
    predictions are held at once.
    """
    chance, seen, sums = np.zeros(8 * len(keys)), np.zeros(8 * len(keys), bool), []
    for block in _cuts(keys, 24):
        at = slice(8 * block.start, 8 * block.stop)
        prefix, bit = _bits(keys[block])
        chance[at], seen[at], weighted = _deep_levels(keys[block], counts[block])
        node, names = pd.factorize(_names(keys[block], prefix, 2))
        weight = np.repeat(counts[block], 8).astype(float)
        sums.append(pd.DataFrame({"name": names} | {c: np.bincount(node, x, len(names)) for c, x in (("zeros", weight * ~bit), ("ones", weight * bit), ("weighted", weighted))}))
    nodes = pd.concat(sums).groupby("name").sum()
    level = Level.of(*(nodes[x].to_numpy() for x in ("zeros", "ones", "weighted")))
    for block in _cuts(keys, 24):
        at = slice(8 * block.start, 8 * block.stop)
        prefix, bit = _bits(keys[block])
        node = nodes.index.get_indexer(_names(keys[block], prefix, 2))
        chance[at] = level.predict(node, bit, chance[at], seen[at])
        seen[at] = (level.zeros + level.ones)[node] > 0
    return nodes.index.to_numpy(), level, chance, seen


def _last_byte(pairs: np.ndarray) -> np.ndarray:
    """The last context byte behind spread pairs."""
    return (pairs * U(GATHER) >> U(8) & U(255)).astype(np.int64)


def _upper_levels(counts: DataFrame) -> tuple[Level, Level]:
    """Depths 1 and 0, from at most 255 sums for each of 256 bytes."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch.column("payload").to_pylist():
                keys, many = exchange.unpack_both(exchange.expand(payload))
                strings = keys & WORD == 0
                keys, many = keys[strings], many[strings]
                for block in _cuts(keys, PAIR_BITS):
                    names, level, _, _ = _weigh_pairs(keys[block], many[block])
                    rows = pd.DataFrame({"last": _last_byte(names >> U(8)), "prefix": (names & U(255)).astype(np.int64), "zeros": level.zeros, "ones": level.ones, "weighted": level.weighted})
                    yield pa.RecordBatch.from_pandas(rows.groupby(["last", "prefix"], as_index=False).sum(), preserve_index=False)

    found = counts.select("payload").mapInArrow(sums, "last bigint, prefix bigint, zeros double, ones double, weighted double")
    nodes = found.groupBy("last", "prefix").agg(*(F.sum(x).alias(x) for x in ("zeros", "ones", "weighted"))).toPandas()
    top = np.zeros((3, 256 * 256))
    top[:, nodes["last"] * 256 + nodes["prefix"]] = nodes[["zeros", "ones", "weighted"]].to_numpy().T
    first = Level.of(*top)
    seen = np.where(first.zeros + first.ones > 0, first.weighted, 0)
    return first, Level.of(*(x.reshape(256, 256).sum(0) for x in (first.zeros, first.ones, seen)))


def _price(keys: np.ndarray, counts: np.ndarray, first: Level, root: Level) -> np.ndarray:
    """Log10 probability of the predicted byte of every string, and the plain count of every word."""
    values = counts.astype(np.float32)
    strings = np.flatnonzero(keys & WORD == 0)
    for block in _cuts(keys[strings], PAIR_BITS):
        own = keys[strings[block]]
        _, _, chance, seen = _weigh_pairs(own, counts[strings[block]])
        prefix, bit = _bits(own)
        node = np.repeat(_last_byte(own >> U(64 - PAIR_BITS)), 8) * 256 + prefix
        chance = first.predict(node, bit, chance, seen)
        chance = root.predict(prefix, bit, chance, (first.zeros + first.ones)[node] > 0)
        values[strings[block]] = np.log10(chance).reshape(-1, 8).sum(1)
    return values


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word-model and byte-model log10 probabilities of every text.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (words), ``score`` (bytes) and
    ``bits_per_byte``.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 10 == 0, F.lit(False))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), held_out.alias("held_out"))
    keys = exchange.sized_keys(texts)
    counts = materialize(_count_keys(texts, keys))
    tokens, kinds = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    first, root = _upper_levels(counts)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, held_out boolean, train_tokens bigint, n_tokens bigint, n_known bigint, base_score double, score double, bits_per_byte double"
    texts = exchange.deal(texts, keys, "id", "text")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for chunk, batch in exchange.by_chunk(batches):
            for part in slices(batch.column("text")):
                part = lowered(part)
                found.setdefault(chunk, [np.array([END_WORD])]).append(_distinct([byte_keys(part), word_keys(part)[0]]))
        for chunk, parts in found.items():
            own = _distinct(parts)
            yield from exchange.send(chunk, own, keys, lambda x, own=own: exchange.squeeze(exchange.pack(own[x])), PAIR_BITS)

    def answer(chunks: list[int], payloads: list[bytes]) -> Iterator[tuple[int, bytes]]:
        known, many = exchange.unpack_both(exchange.expand(payloads[chunks.index(COUNTS)]))
        values = _price(known, many, first, root)
        for chunk, payload in zip(chunks, payloads, strict=True):
            if chunk != COUNTS:
                wanted = exchange.unpack(exchange.expand(payload))
                yield chunk, wanted[:1].tobytes() + exchange.squeeze(values[np.searchsorted(known, wanted)].tobytes())

    norm = np.log10(tokens + SMOOTHING * (kinds + 1))

    def score(_: int, rows: pa.Table, got: list[bytes]) -> pa.Table:
        # Owners answer in the order of the keys asked, so a group's own sorted keys name the answers.
        got = sorted(got, key=lambda x: int.from_bytes(x[:8], "little"))
        values = np.concatenate([np.frombuffer(exchange.expand(x[8:]), np.float32) for x in got])
        read = []
        for part in slices(rows.column("text")):
            part = lowered(part)
            words, firsts = word_keys(part)
            codes, distinct = pd.factorize(np.concatenate([byte_keys(part), words]))
            read.append((part.bounds, firsts, codes.astype(np.int32), distinct))
        known = _distinct([np.array([END_WORD]), *(distinct for *_, distinct in read)])
        end = float(values[np.searchsorted(known, END_WORD)])
        out: dict[str, list[np.ndarray]] = {x: [] for x in ("n_tokens", "n_known", "base_score", "score", "bits_per_byte")}
        for bounds, firsts, codes, distinct in read:
            order, found = np.argsort(distinct), np.zeros(len(distinct))
            found[order] = values[np.searchsorted(known, distinct[order])]
            texts_in, sizes = len(bounds) - 1, np.diff(bounds) + 1
            every = found[codes]
            by_byte, seen = np.split(every, [int(sizes.sum())])
            text, n = np.repeat(np.arange(texts_in), np.diff(firsts)), np.diff(firsts) + 1
            out["n_tokens"].append(n)
            out["n_known"].append(np.bincount(text, seen > 0, texts_in).astype(np.int64) + (end > 0))
            out["base_score"].append(np.bincount(text, np.log10(seen + SMOOTHING), texts_in) + np.log10(end + SMOOTHING) - n * norm)
            out["score"].append(np.add.reduceat(by_byte, np.cumsum(sizes) - sizes))
            out["bits_per_byte"].append(-out["score"][-1] / np.log10(2) / sizes)
        columns = {name: np.concatenate(parts) for name, parts in out.items()}
        return pa.table({"id": rows.column("id"), "held_out": rows.column("held_out"), "train_tokens": np.full(len(rows), tokens), **columns})

    asked = texts.mapInArrow(ask, exchange.PACKETS).unionByName(counts.select("owner", "chunk", "payload"))
    scored = exchange.join_answers(texts, exchange.at_owners(asked, keys, answer), score, schema)
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
