"""Document quality rules with line labels from a linear-chain conditional random field.

Each line of a text is content or boilerplate. A two-state chain scores both labels from
simple counts of the line's characters and words and from the label of the line before;
Viterbi decoding picks the best sequence, and a document is kept if enough of its words lie
in content lines. Two plain rules reject a document beforehand: fewer than ``MIN_WORDS``
words, or more than ``MAX_REPEATED`` percent of its words in eight-word runs that occur twice.

The chain is trained on documents labelled good or bad as wholes. Lines of bad documents
start as boilerplate; each training round then lets the chain relabel them, so clean lines
inside bad documents become content. Training reads at most ``sample`` labelled documents
of each label, those with the smallest hashes of their ids.

Null texts count as empty and are rejected. Without documents of both labels every line is
content, and the plain rules alone decide. Repeated rows get equal results. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upshot.llm.words import SPACE, Texts, Words, covered, find_words, mix, slices, window_fits, window_hashes, word_hashes

MIN_WORDS, MAX_REPEATED, REPEAT_WINDOW, CONTENT_SHARE = 20, 30, 8, 0.5
SYMBOLS = b"#*$%&|<>"
TRAIN_DOCUMENTS, TRAIN_LINES, TRAIN_ROUNDS, TRAIN_STEPS = 1000, 64, 3, 150


def _bytes_in(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


IS_SYMBOL = _bytes_in(SYMBOLS)
IS_UPPER, IS_DIGIT, IS_MARK = (_bytes_in(bytes(x)) for x in (range(65, 91), range(48, 58), b"!?;:/\\_~^=+@[]{}"))
IS_CHARACTER = ~SPACE & ~_bytes_in(bytes(range(0x80, 0xC0)))  # first bytes of code points


def _sums(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set bytes between consecutive bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


@dataclass
class Lines:
    """Features of the lines of a slice of texts, and where each text's lines start."""

    features: np.ndarray
    words: np.ndarray
    firsts: np.ndarray


def line_features(texts: Texts, words: Words, hashes: np.ndarray) -> Lines:
    """Shares of character classes, words that repeat their predecessor, and lengths."""
    data = texts.data
    breaks = np.flatnonzero(data == 10) + 1
    bounds = np.sort(np.concatenate([texts.bounds, breaks]))
    firsts = np.searchsorted(breaks, texts.bounds) + np.arange(len(texts.bounds))
    # a break at the very end of a text opens an empty line that still belongs to it
    ended = np.searchsorted(breaks, texts.bounds, "right") - np.searchsorted(breaks, texts.bounds)
    firsts[1:] += ended[1:]
    characters = _sums(IS_CHARACTER[data], bounds)
    counts = np.diff(np.searchsorted(words.starts, bounds))
    size = np.maximum(characters, 1)
    shares = [_sums(table[data], bounds) / size for table in (IS_SYMBOL, IS_UPPER, IS_DIGIT, IS_MARK)]
    per_word = [_sums(table[data], bounds) / np.maximum(counts, 1) for table in (IS_SYMBOL, IS_MARK)]
    again = words.starts[1:][hashes[1:] == hashes[:-1]]
    per_word += [4 * per_word[0], np.diff(np.searchsorted(again, bounds)) / np.maximum(counts, 1)]
    mean = np.minimum(characters / np.maximum(counts, 1), 20) / 20
    columns = [np.ones(len(size)), *(np.sqrt(x) for x in shares), *(np.minimum(x, 1) for x in per_word), np.log1p(counts) / 4, mean]
    features = np.stack(columns, 1)
    return Lines(features, counts, firsts)


def _steps(firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each line number, the sequences that have such a line and the lines' positions."""
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    ascending = -sizes[order]
    for at in range(int(sizes.max(initial=0))):
        live = order[: np.searchsorted(ascending, -at)]
        yield live, firsts[live] + at


@dataclass
class LineChain:
    """Weights of the boilerplate label (1) against content (0), and of label changes."""

    weights: np.ndarray
    change: np.ndarray

    def decode(self, lines: Lines) -> np.ndarray:
        """Best label of every line: Viterbi over all texts side by side."""
        emit = lines.features @ self.weights
        best = np.zeros((len(lines.firsts) - 1, 2))
        back = np.zeros((len(emit), 2), np.int8)
        steps = list(_steps(lines.firsts))
        for at, (live, line) in enumerate(steps):
            if at:
                options = best[live][:, :, None] + self.change
                back[line] = options.argmax(1)
                best[live] = options.max(1)
            best[live, 1] += emit[line]
        labels = np.zeros(len(emit), np.int8)
        label = best.argmax(1)
        for live, line in reversed(steps):
            labels[line] = label[live]
            label[live] = back[line, label[live]]
        return labels

    def gradient(self, lines: Lines, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log-likelihood, by the forward-backward algorithm."""
        emit = np.stack([np.zeros(len(labels)), lines.features @ self.weights], 1)
        steps = list(_steps(lines.firsts))
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        for at, (_, line) in enumerate(steps):
            before = np.logaddexp.reduce(ahead[line - 1][:, :, None] + self.change, 1) if at else 0
            ahead[line] = before + emit[line]
        for _, line in reversed(steps[1:]):
            behind[line - 1] = np.logaddexp.reduce(self.change + (emit + behind)[line][:, None, :], 2)
        total = np.logaddexp.reduce(ahead + behind, 1)
        share = np.exp(ahead + behind - total[:, None])[:, 1]
        change = np.zeros((2, 2))
        for _, line in steps[1:]:
            pair = ahead[line - 1][:, :, None] + self.change + (emit + behind)[line][:, None, :] - total[line][:, None, None]
            change -= np.exp(pair).sum(0)
            np.add.at(change, (labels[line - 1], labels[line]), 1)
        return lines.features.T @ (labels - share), change


def train_chain(texts: pa.Array, good: np.ndarray) -> LineChain | None:
    """Fit the chain to whole-document labels; None unless both labels occur."""
    if good.all() or not good.any():
        return None
    parts, owner = [], []
    for part in slices(texts):
        words = find_words(part)
        lines = line_features(part, words, word_hashes(part.data, words))
        parts.append(lines)
        owner.append(np.repeat(np.arange(len(part)) + part.first, np.diff(lines.firsts)))
    document = np.concatenate(owner)
    position = np.arange(len(document)) - np.searchsorted(document, document)
    firsts = np.append(np.flatnonzero(position % TRAIN_LINES == 0), len(document))
    lines = Lines(np.concatenate([x.features for x in parts]), np.concatenate([x.words for x in parts]), firsts)
    bad = ~good[document]
    labels = bad.astype(np.int8)
    chain = LineChain(np.zeros(lines.features.shape[1]), np.zeros((2, 2)))
    for _ in range(TRAIN_ROUNDS):
        state = [(x, np.zeros_like(x), np.zeros_like(x)) for x in (chain.weights, chain.change)]
        for step in range(1, TRAIN_STEPS + 1):
            for (value, mean, square), slope in zip(state, chain.gradient(lines, labels), strict=True):
                slope = slope / len(labels) - 1e-4 * value
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        labels = np.where(bad, chain.decode(lines), 0).astype(np.int8)
        if not labels.any():
            return None
    return chain


def fit_line_chain(docs: DataFrame, labels: DataFrame, sample: int = TRAIN_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text") -> LineChain | None:
    """Train on up to ``sample`` documents of each ``quality`` label (1 good, 0 bad)."""
    known = labels.select(F.col(id_col).alias("id"), "quality").where("quality in (0, 1) and id is not null")
    picked = [known.where(F.col("quality") == x).orderBy(F.xxhash64("id"), "id").limit(sample) for x in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]).dropDuplicates(["id"]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(chosen, "id")
    table = rows.select("id", "text", "quality").toPandas().drop_duplicates("id").sort_values("id")
    return train_chain(pa.array(table["text"], pa.string()), table["quality"].to_numpy() == 1)


def _repeated_words(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Words of each text in windows that occur twice or more in it."""
    at = np.flatnonzero(window_fits(words, REPEAT_WINDOW))
    if not len(at):
        return np.zeros(len(words.counts), np.int64)
    codes, _ = pd.factorize(mix(window_hashes(hashes, REPEAT_WINDOW)[at], words.text_of[at].astype(np.uint64)))
    mask = covered(at[np.bincount(codes)[codes] > 1], REPEAT_WINDOW, len(hashes))
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.firsts))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _verdicts(part: Texts, chain: LineChain | None, content_share: float) -> dict[str, np.ndarray]:
    words = find_words(part)
    hashes, counts = word_hashes(part.data, words), words.counts
    repeated = _repeated_words(hashes, words)
    failed = (counts < MIN_WORDS) | (100 * repeated > MAX_REPEATED * counts)
    share = np.ones(len(part))
    if chain is not None:
        lines = line_features(part, words, hashes)
        content = np.concatenate([[0], np.cumsum(lines.words * (chain.decode(lines) == 0))])
        share = np.diff(content[lines.firsts]) / np.maximum(counts, 1)
    return {
        "n_words": counts,
        "word_chars": _sums(IS_CHARACTER[part.data], part.bounds),
        "n_symbols": _sums(IS_SYMBOL[part.data], part.bounds),
        "n_dup_lines": np.array([_repeated_lines(part.text(i)) for i in range(len(part))], np.int64),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "content_share": share,
        "kept": ~failed & (share >= content_share),
    }


VERDICT_FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
                  "base_failed boolean, content_share double, kept boolean")


def judge_quality(docs: DataFrame, chain: LineChain | None, content_share: float = CONTENT_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts behind the rules, the share of words in content lines, and the verdict ``kept``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                ids = batch.column("id").slice(part.first, len(part))
                yield pa.RecordBatch.from_pydict({"id": ids} | _verdicts(part, chain, content_share))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {VERDICT_FIELDS}"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, chain: LineChain | None, content_share: float = CONTENT_SHARE, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text the rules keep."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(text_col)):
                kept = _verdicts(part, chain, content_share)["kept"]
                yield batch.slice(part.first, len(part)).filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
