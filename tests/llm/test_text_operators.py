"""Operators on whole texts against plain versions of what they compute."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from upshot.llm import exchange, simhash
from upshot.llm.context_model import score_texts
from upshot.llm.packing import plan_layout
from upshot.llm.quality import fit_line_chain, judge_quality
from upshot.llm.secrets import  redact, scan_secrets
from upshot.llm.substring_dedup import remove_repeats

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(frame, *columns):
    return Counter(tuple(row[c] for c in columns) for row in frame.collect())


def runs(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def under(words, size, repeated):
    mask = [False] * len(words)
    for i, run in enumerate(runs(words, size)):
        if run in repeated:
            mask[i : i + size] = [True] * size
    return mask


def test_repeats_of_an_even_window_are_found_behind_a_block_start(spark):
    texts = spark.createDataFrame([(1, "p a b c d q"), (2, "r a b c d s")], "doc_id bigint, text string")
    assert rows_of(remove_repeats(texts, window=4), "doc_id", "n_removed", "kept_text") == Counter([(1, 4, "p q"), (2, 4, "r s")])


def test_texts_without_ids_are_dealt_to_all_groups(spark):
    texts = spark.range(800).selectExpr("cast(null as bigint) as id", "concat('text ', id) as text")
    dealt = exchange.deal(texts, exchange.partition_keys(spark), "id", "text").groupBy("chunk").count().collect()
    assert len(dealt) == 8 and max(row["count"] for row in dealt) < 200


def plain_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    parts = [b" ".join(x) for x in runs(words, 3)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [64, 1])
def test_links_of_close_fingerprints_are_never_lost(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 62, 6).tolist()
    values = sorted({c ^ int(sum(1 << int(b) for b in rng.choice(62, n, replace=False))) for c in centres for n in (0, 1, 1, 2, 3, 4)})
    links = simhash.linked_prints(spark.createDataFrame([(v,) for v in values], "print bigint"))
    found = {row.node: row.root for row in simhash.connected(links).collect()}
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    assert {v: found.get(v, v) for v in values} == root


def test_copies_are_found_whatever_their_ids_are(spark):
    texts = ["a first text of some words", "another one that shares nothing", "and a third with its own content"]
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert rows_of(kept, "doc_id", "text") == Counter([(7, texts[0]), (7, texts[1]), (None, texts[2])])


def test_private_keys_are_redacted_whole(spark, scratch):
    # made-up lines in the shape of keys
    lines = ["MIIE" + "aB3+" * 15, "Qx/9" * 16, "shortEnd=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    keys = [
        "\n".join([begin, *lines, end]), "\r\n".join([begin, *lines, end]), "\\n".join([begin, *lines, end]), "\n".join([begin, headers, *lines, end]),
        "\n".join([begin, *lines]), "\n".join([begin, headers, *lines]), "\r\n".join([begin, *lines]), "\\n".join([begin, *lines]), begin,
    ]
    rows = [(i, f"before {key}\nand behind it - text") for i, key in enumerate(keys)]
    rows.append((len(rows), f"before {keys[4]}\nand {keys[0]}\nand behind it - text"))
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = scan_secrets(texts, scratch).join(texts, "doc_id")
    cleaned = {row.doc_id: row.t for row in found.select("doc_id", redact(found.text, found.spans).alias("t")).collect()}
    plain = "before [secret]\nand behind it - text"
    assert cleaned == {i: plain for i in range(len(keys))} | {len(keys): "before [secret]\nand [secret]\nand behind it - text"}


def test_layout_places_every_piece_once():
    rng = np.random.default_rng(3)
    for _ in range(50):
        counts = {int(x): int(rng.integers(1, 30)) for x in rng.integers(1, 65, 20)}
        layout, used = plan_layout(counts, 64), defaultdict(list)
        assert layout.placed == counts
        runs_of = defaultdict(list)
        for length, rank, sequence, each, offset in layout.runs:
            runs_of[length].append((rank, sequence, each, offset))
        for length, starts in runs_of.items():
            for number, (rank, sequence, each, offset) in enumerate(starts):
                end = starts[number + 1][0] if number + 1 < len(starts) else counts[length]
                for behind in range(end - rank):
                    used[sequence + behind // each].append((offset + behind % each * length, length))
        for parts in used.values():
            ends = [0, *(a + b for a, b in sorted(parts))]
            assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
        assert len(used) <= 1.5 * math.ceil(sum(k * v for k, v in counts.items()) / 64) + 1


def test_line_labels_separate_good_from_bad_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    trained_on = labels.where("doc_id % 2 = 0")
    verdicts = judge_quality(docs, fit_line_chain(docs, trained_on)).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    counts = {(row.quality, row.kept): row["count"] for row in verdicts.groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.02 * counts[1, True]
    assert counts.get((0, True), 0) <= 0.2 * counts[0, False]


def test_bytes_are_predicted_from_six_bytes_back(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "".join(rng.choice(["a.....x", "b.....y"], 60))) for i in range(100)]
    bits = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).where("held_out").selectExpr("avg(bits_per_byte)").first()[0]
    assert bits < 0.2  # one free choice in seven bytes is 0.14 bits a byte, two are 0.29
