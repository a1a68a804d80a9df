"""Corpus queries: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upshot.llm.context_model import score_texts
from upshot.llm.decontamination import find_contamination
from upshot.llm.html_text import extract_text, fit_extractor
from upshot.llm.packing import pack_documents
from upshot.llm.quality import fit_line_chain, judge_quality
from upshot.llm.secrets import joined_spans, scan_secrets, span_count
from upshot.llm.sentencepiece_codec import PieceModel, decode_ids, encode_texts
from upshot.llm.simhash import near_duplicates
from upshot.llm.substring_dedup import remove_repeats
from upshot.llm.token_alignment import align_tokenizers
from upshot.llm.vector_search import nearest
from upshot.llm.whitening import whiten
from upshot.session import work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by kind and position, from a ledger started by this scan."""
    found = scan_secrets(_table(spark, data_dir, "documents"), work_path(spark, "secret-ledger", uuid.uuid4().hex))
    base = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))
    counts = [span_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of at most 4096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict on every document, by a line chain trained on ``labels``."""
    docs = _table(spark, data_dir, "documents")
    return judge_quality(docs, fit_line_chain(docs, _table(spark, data_dir, "labels")))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat in runs of 35 or more, and a digest of the rest."""
    return remove_repeats(_table(spark, data_dir, "documents")).drop("kept_text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a word model and a byte context model."""
    return score_texts(_table(spark, data_dir, "documents"))


def vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding against all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, data_dir, "pages")
    return extract_text(pages, fit_extractor(pages))


def sentencepiece_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    model = PieceModel.read(tokenizer_file("piece_bpe_32k.model"))
    encoded = encode_texts(_table(spark, data_dir, "documents"), model)
    same = decode_ids(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), same.alias("round_trip"), "ids")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside benchmark passages of ten words, and the items they come from."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer cover each document."""
    return align_tokenizers(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its 32 leading components, each scaled to variance 1."""
    return whiten(_table(spark, data_dir, "embeddings"))
