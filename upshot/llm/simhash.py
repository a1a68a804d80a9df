"""Near-duplicate documents by SimHash fingerprints and a byte-position index.

A text's fingerprint takes a majority vote of each bit over the XXH64 hashes of its word
shingles. Documents link when their fingerprints differ in at most two bits, and components
of linked documents share the smallest id in them.

Two such fingerprints agree in at least six of their eight bytes. The inverted index posts
each distinct fingerprint under the bytes at six choices of four positions, picked so that
any two positions are left out together by at least one choice: every pair that agrees in
six bytes meets in a posting list. The shared positional bytes of each pair are then
tallied, pairs below the guaranteed six are dropped, and the bit distance is verified.
Members of crowded lists are linked through the fingerprints one bit away from them
instead: two fingerprints within two bits always share such a neighbour, and any two that
share one are within two bits, so no list is ever turned into all of its pairs.

Null and empty texts have no shingles and get fingerprint zero, linked like any other.
Texts with fewer words than a shingle hash their whole word sequence. Repeated rows get the
same component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from upshot.llm.components import connected
from upshot.session import materialize

MAX_BITS = 2
SEED = 42
#: Byte positions of the posting keys: each pair of positions is missing from one of them.
POSITIONS = ((0, 1, 2, 3), (0, 1, 4, 5), (0, 1, 6, 7), (2, 3, 4, 5), (2, 3, 6, 7), (4, 5, 6, 7))
#: Posting lists above this length link through shared one-bit neighbours.
CROWDED = 64
VOTES = 1 << 14


def text_fingerprint(text: bytes, shingle: int) -> int:
    """Majority vote of the bits of all shingle hashes, as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs: Iterator[bytes] = iter([b" ".join(words)])
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.array([xxh64_intdigest(run, SEED) for run in runs], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTES):
        part = hashes[at : at + VOTES].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``print``, the signed 64-bit fingerprint, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = [text_fingerprint(text.as_py() or b"", shingle) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, print bigint")


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def _posting(value: Column, choice: int) -> Column:
    key = F.lit(choice).cast("bigint")
    for position in POSITIONS[choice]:
        key = F.shiftleft(key, 8) + _byte(value, position)
    return key


def linked_prints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints ``print`` within two bits."""
    keys = F.explode(F.array(*(_posting(F.col("print"), i) for i in range(len(POSITIONS)))))
    posted = prints.select("print", keys.alias("posting"))
    lists = posted.groupBy("posting").agg(F.count("*").alias("size")).where("size > 1")
    posted = materialize(posted.join(lists, "posting"))

    small = posted.where(F.col("size") <= CROWDED)
    other = small.select("posting", F.col("print").alias("b"))
    pairs = small.select("posting", F.col("print").alias("a")).join(other, "posting").where("a < b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    tally = sum((F.when(_byte(differing, i) == 0, 1).otherwise(0) for i in range(8)), F.lit(0))
    pairs = pairs.where((tally >= 8 - MAX_BITS) & (F.bit_count(differing) <= MAX_BITS)).select("a", "b")

    crowded = posted.where(F.col("size") > CROWDED).select("print").distinct()
    flips = F.explode(F.array(F.lit(0).cast("bigint"), *(F.shiftleft(F.lit(1).cast("bigint"), i) for i in range(64))))
    near = crowded.select("print", flips.alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("near"))
    lowest = near.groupBy("near").agg(F.min("print").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(lowest, "near").where("print <> b").select(F.col("print").alias("a"), "b")
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row."""
    prints = materialize(fingerprints(docs, shingle, id_col, text_col))
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("lowest")))
    groups = connected(linked_prints(distinct.select("print")))
    member = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = member.groupBy("root").agg(F.min("lowest").alias("component_id"))
    labels = member.join(lowest, "root").select("print", "component_id")
    out = prints.join(labels, "print")
    return out.select(F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate component, with all its columns: the smallest id's.

    Rows are told apart by id and text, so different texts may share an id. A row without an
    id stays only where no row of its component has one.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256))
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), digest.alias("digest"))
    # All columns travel in one, so that none of them can clash with those added here.
    keyed = docs.select(F.struct("*").alias("columns"), row.alias("row"), F.col(text_col).alias("text"))
    kept = near_duplicates(keyed, shingle, "row", "text").select(F.col("component_id").alias("kept")).distinct()
    first = Window.partitionBy("kept").orderBy("kept")
    one = keyed.join(kept, F.col("row") == F.col("kept")).withColumn("copy", F.row_number().over(first)).where("copy = 1")
    return one.select("columns.*")
