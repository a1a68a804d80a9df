"""Decontamination, tokenizer alignment and whitening against plain versions, on rows made up for the tests."""

import hashlib
import os
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from upshot.llm import whitening
from upshot.llm.fm_index import FmIndex, suffix_array
from upshot.llm.token_alignment import  group_ends


@pytest.mark.parametrize("seed", range(6))
def test_index_finds_every_occurrence(seed):
    rng = np.random.default_rng(seed)
    codes = np.append(rng.integers(1, 2 + seed, 300), 0)
    if seed == 1:
        codes = np.append(np.tile(codes[:20], 12), 0)
    order = suffix_array(codes)
    assert order.tolist() == sorted(range(len(codes)), key=lambda i: codes[i:].tolist())
    index = FmIndex(codes, 4)
    lengths = rng.integers(1, 6, 40)
    patterns = rng.integers(1, 3 + seed, (40, 5)) * (np.arange(5) < lengths[:, None])
    for pattern, n, low, high in zip(patterns, lengths, *index.search(patterns, lengths)):
        plain = [i for i in range(len(codes) - n) if (codes[i : i + n] == pattern[:n]).all()]
        assert sorted(index.locate(np.arange(low, max(low, high))).tolist()) == plain


ITEM = "One two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(1, ITEM), (1, ITEM), (20, "Short ITEM here"), (3, None), (4, ""), (None, "nameless words stay"), (5, "x " + ITEM.lower()), (6, "ähnlich, wörter 42!")]
    return spark.createDataFrame(rows, "item_id int, text string")


def test_run_skipping_finds_all_common_ends():
    rng = np.random.default_rng(2)
    for share in (0.0, 0.05, 0.5, 1.0):
        ends = np.cumsum(rng.integers(2, 5, 400))
        other = np.unique(np.where(rng.random(400) < share, ends - 1, ends))
        other[-1] = ends[-1]
        a, b = ends.tolist(), np.unique(other[rng.random(len(other)) >= share / 4].tolist() + [ends[-1]]).tolist()
        common = sorted(set(a) & set(b))
        last_a, last_b = group_ends(a, b)
        assert [a[i] for i in last_a] == common == [b[i] for i in last_b]
    assert [len(x) for x in group_ends([], [])] == [0, 0]


def _plain_alignment(left, right, text):
    """Groups and links of one text, token by token."""
    ids = left.encode(" " + text), right.encode(text)
    tokens = [[side.bytes[i] for i in own] for side, own in zip((left, right), ids)]
    if not text or any(b"".join(own) != (" " + text).encode() for own in tokens):
        return None
    spans = [[(sum(map(len, own[:i])), sum(map(len, own[: i + 1]))) for i in range(len(own))] for own in tokens]
    links = [(a, b) for a, (s, e) in zip(ids[0], spans[0]) for b, (t, f) in zip(ids[1], spans[1]) if s < f and t < e]
    groups, common = [], sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    for low, high in zip([0, *common], common):
        groups.append("|".join(",".join(str(i) for i, (_, e) in zip(own, at) if low < e <= high) for own, at in zip(ids, spans)))
    return ids, groups, links


def test_polynomial_and_roots_are_exact(spark):
    rng = np.random.default_rng(4)
    factor = rng.integers(-50, 50, (7, 5)).astype(object)
    matrix = factor @ factor.T
    polynomial = whitening.characteristic_polynomial(matrix, spark)
    # Newton's identities give the same coefficients from the traces of the powers.
    power, traces, plain = np.eye(7, dtype=object), [], [Fraction(1)]
    for k in range(1, 8):
        power = power @ matrix
        traces.append(int(np.trace(power)))
        plain.append(-sum(c * t for c, t in zip(reversed(plain), traces)) / k)
    assert polynomial == [int(c) for c in reversed(plain)]
    roots = whitening.largest_roots(polynomial, 7)
    assert len(roots) == 5 and [float(x) for x in roots] == pytest.approx(np.linalg.eigvalsh(matrix.astype(float))[::-1][:5].tolist())
    # (x - 3) ** 2 * (x - 1) * x
    assert whitening.largest_roots([0, -9, 15, -7, 1], 4) == [3, 3, 1]


def test_whitened_coordinates(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, [1, 0.5, 0.5, 2, 0], (300, 5)))]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0]), (302, [float("nan")] * 5), (303, [float("inf")] * 5), (304, [1.0]), (0, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("id", F.lit("x")).repartition(3)
    found = whitening.whiten(vectors, 8).collect()
    x = np.array([np.floor(64 * np.array((v + [0.0] * 5)[:5])) for i, v in rows if i < 300 or i == 304]).astype(int)
    n, variance = len(x), np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
    assert len(found) == 4 * n and {r.n for r in found} == {n} and all(r.identity_error < 1e-9 for r in found)
    assert [next(r.explained for r in found if r.component == k) for k in range(1, 5)] == pytest.approx((variance / variance.sum())[:4].tolist())
    exact = {i: int(((n * own - x.sum(axis=0)) ** 2).sum()) for (i, _), own in zip([r for r in rows if r[0] < 300 or r[0] == 304], x)}
    assert all(r.deviation == exact[r.vec_id] for r in found)
    # Distances of whitened rows equal their Mahalanobis distances, whatever the signs of the components.
    kept = (x - x.mean(axis=0))[:, :4]
    plain = (kept @ np.linalg.inv(np.cov(kept.T, bias=True)) * kept).sum(axis=1)
    squares = Counter()
    for r in found:
        squares[r.vec_id] += r.whitened**2
    assert squares[304] == pytest.approx(plain[[i for i, _ in rows if i < 300 or i == 304].index(304)])


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "vec_id bigint, embedding array<double>")
    for vectors in (same, same.limit(0), same.withColumn("embedding", F.lit(None).cast("array<double>"))):
        out = whitening.whiten(vectors)
        assert out.count() == 0 and out.columns[:2] == ["vec_id", "component"]
