"""WARC records of web pages, and a Merkle audit that locates damage between two replicas.

An archive is a sequence of WARC records at ascending offsets. Its hash tree has the records'
SHA-256 digests as leaves; each node above hashes an ordered range of ``FANOUT`` nodes with
the offsets it spans. The audit compares the roots of both replicas and goes down only into
branches that differ, so sound archives cost one comparison and a damaged record is found
along a single path. A record that one replica lacks shifts all behind it, so the records of
differing branches are matched by id and digest, not by place: only the lost one is reported.

Null URLs and bodies count as empty. Repeated pages are records of their own. Two empty tables
give an empty report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upshot.session import materialize

FANOUT = 16
RECORDS_PER_ARCHIVE = 2000
LINE = "\r\n"


def warc_record(record_id: Column, url: Column, body: Column, date: str = "1970-01-01T00:00:00Z") -> Column:
    """A WARC/1.1 resource record as bytes."""
    text = F.coalesce(body.cast("string"), F.lit(""))
    target = F.regexp_replace(F.coalesce(url.cast("string"), F.lit("")), r"\s", "%20")
    head = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: resource{LINE}WARC-Date: {date}{LINE}WARC-Record-ID: <urn:page:"),
        F.coalesce(record_id.cast("string"), F.lit("")), F.lit(f">{LINE}WARC-Target-URI: "), target,
        F.lit(f"{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.octet_length(text).cast("string"), F.lit(LINE * 2),
    )
    return F.concat(head, text, F.lit(LINE * 2)).cast("binary")


def archive_pages(pages: DataFrame, archives: int, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """``archive``, ``record_id`` and the bytes ``record`` of every page."""
    archive = F.pmod(F.xxhash64(id_col, url_col), F.lit(archives))
    return pages.select(archive.alias("archive"), F.col(id_col).alias("record_id"), warc_record(F.col(id_col), F.col(url_col), F.col(body_col)).alias("record"))


def leaves(records: DataFrame) -> DataFrame:
    """Digest, length and place of every record; the records themselves are not moved."""
    sized = records.select("archive", "record_id", F.octet_length("record").cast("bigint").alias("length"), F.unhex(F.sha2("record", 256)).alias("digest"))
    order = Window.partitionBy("archive").orderBy("record_id", "digest")
    before = F.coalesce(F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return sized.select("archive", (F.row_number().over(order) - 1).cast("bigint").alias("node"), "digest", before.alias("offset"), "length", "record_id")


def _parents(nodes: DataFrame) -> DataFrame:
    child = F.struct("node", "digest", "offset", "length")
    ranges = nodes.groupBy("archive", F.floor(F.col("node") / FANOUT).alias("node")).agg(F.array_sort(F.collect_list(child)).alias("children"))
    digests = F.concat_ws("|", F.transform("children", lambda x: F.concat_ws(":", F.hex(x["digest"]), x["offset"], x["length"])))
    length = F.aggregate("children", F.lit(0).cast("bigint"), lambda total, x: total + x["length"])
    return ranges.select("archive", "node", F.unhex(F.sha2(digests, 256)).alias("digest"), F.col("children")[0]["offset"].alias("offset"), length.alias("length"))


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """Hash trees of all archives, leaves first, up to the level of single roots."""
    levels = [materialize(leaves(records))]
    while (levels[-1].agg(F.max("node")).first()[0] or 0) > 0:
        levels.append(materialize(_parents(levels[-1])))
    return levels


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas, with their offsets and digests in both.

    Both tables have ``archive``, ``record_id`` and ``record``.
    """
    trees = [merkle_levels(first), merkle_levels(second)]
    height = max(map(len, trees))
    for tree in trees:
        while len(tree) < height:
            tree.append(_parents(tree[-1]))
    suspects: DataFrame | None = None
    for level in reversed(range(height)):
        sides = []
        for tree in trees:
            nodes = tree[level]
            if suspects is not None:
                branch = suspects.select("archive", F.col("node").alias("branch"))
                nodes = nodes.withColumn("branch", F.floor(F.col("node") / FANOUT)).join(branch, ["archive", "branch"], "left_semi")
            sides.append(nodes)
        if level:
            digests = [nodes.select("archive", "node", F.col("digest").alias(side)) for side, nodes in zip(("first", "second"), sides)]
            suspects = digests[0].join(digests[1], ["archive", "node"], "full").where(~F.col("first").eqNullSafe(F.col("second")))
    return _unmatched(*sides)


def _unmatched(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records without an equal one on the other side, beside the other version of the same id."""
    fields = ("record_id", "offset", "length", "digest", "node")

    def pair(a: DataFrame, b: DataFrame, *keys: str) -> DataFrame:
        """Both sides joined by archive, keys and place among the records that share them."""
        sides = []
        for side, nodes in (("first", a), ("second", b)):
            copy = F.row_number().over(Window.partitionBy("archive", *keys).orderBy("node"))
            sides.append(nodes.select(F.col("archive").alias(f"{side}_archive"), *(F.col(x).alias(f"{side}_{x}") for x in fields), copy.alias(f"{side}_copy")))
        same = (F.col(f"first_{x}").eqNullSafe(F.col(f"second_{x}")) for x in ("archive", *keys, "copy"))
        return sides[0].join(sides[1], reduce(Column.__and__, same), "full")

    equal = materialize(pair(first, second, "record_id", "digest").where("first_archive is null or second_archive is null"))
    left = [equal.where(f"{side}_archive is not null").select(F.col(f"{side}_archive").alias("archive"), *(F.col(f"{side}_{x}").alias(x) for x in fields)) for side in ("first", "second")]
    kind = F.when(F.col("second_archive").isNull(), "missing").when(F.col("first_archive").isNull(), "added").otherwise("differs")
    digests = [F.lower(F.hex(f"{side}_digest")).alias(f"{side}_sha256") for side in ("first", "second")]
    return pair(*left, "record_id").select(
        F.coalesce("first_archive", "second_archive").alias("archive"), F.coalesce("first_node", "second_node").alias("record"), kind.alias("finding"),
        *(f"{side}_{x}" for side in ("first", "second") for x in ("record_id", "offset", "length")), *digests)
