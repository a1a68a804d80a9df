"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads the documents that its predecessor kept and returns a table that is written
to the shared checkpoint folder before the next stage starts, so a lost executor costs a
stage at most.

Documents need the columns ``doc_id`` and ``text``; others pass through under any name, and
``n_chars`` follows the text where there is one. Null and empty texts fail the quality rules. Equal
rows are near duplicates, of which one stays. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upshot.llm.packing import pack_documents
from upshot.llm.quality import fit_line_chain, keep_good
from upshot.llm.queries import tokenizer_file
from upshot.llm.secrets import redact, scan_secrets
from upshot.llm.simhash import keep_one_of_each
from upshot.llm.substring_dedup import remove_repeats
from upshot.session import work_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keep_good(docs, fit_line_chain(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur more than once.

    Documents that lose all their words go.
    """
    cut = remove_repeats(docs, keep=docs.columns).where("n_removed < n_words or n_words = 0")
    kept = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("bigint")}
    changed = F.col("n_removed") > 0
    columns = [F.when(changed, kept[c]).otherwise(F.col(f"kept_columns.{c}")).alias(c) if c in kept else F.col(f"kept_columns.{c}") for c in docs.columns]
    return cut.select(*columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by a mark.

    Null texts stay null, and each of several equal rows is redacted.
    """
    found = scan_secrets(docs, work_path(spark, "secret-ledger", uuid.uuid4().hex)).where(F.size("spans") > 0)
    spans = found.dropDuplicates(["doc_id", "blob"]).select("doc_id", "blob", "spans")
    # All columns travel in one, so that none of them can clash with those of the scan.
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.unhex(F.sha2("row.text", 256)) == F.col("blob"))
    text = redact(F.col("row.text"), F.col("spans"))
    redacted = {"text": text, "n_chars": F.char_length(text).cast("bigint")}
    columns = [F.when(F.col("spans").isNotNull(), redacted[c]).otherwise(F.col("row")[c]).alias(c) if c in redacted else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.join(spans, same, "left").select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece with its place in a training sequence."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
