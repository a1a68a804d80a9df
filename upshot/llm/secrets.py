"""Secret scans of versioned texts with an incremental ledger of scanned contents.

Every text version is addressed by the SHA-256 of its content. The ledger, a Parquet folder,
remembers which contents were scanned under which version of the rules; a scan reads only
contents that are new to the current rules, once each however many paths hold them, appends
their findings, and joins the findings back to every path. Only texts in which some rule can
match are moved between machines; the others are entered as scanned without findings.

Rules follow leftmost, non-overlapping matching, each kind on its own. Null texts count as
empty and have no findings. Repeated rows each get the findings of their content. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upshot.session import materialize, path_exists

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    A match goes on over what ``rest`` matches directly behind it.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False
    rest: str = ""


#: A private key behind its first line: up to its last line or, where that is missing, its
#: headers, all base64 lines and a shorter last one. Line breaks may be written as escapes.
KEY_BREAK = r"""(?:\s|\\[nrt]|[>"'#*|,])"""
KEY_BODY = (
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:{KEY_BREAK}++(?:Proc-Type|DEK-Info):[^\r\n\\]*)*(?:{KEY_BREAK}++[A-Za-z0-9+/]{{16,}}={{0,2}})*"
    rf"(?:(?={KEY_BREAK}*?(?:\n|\\n)){KEY_BREAK}*+[A-Za-z0-9+/]+={{0,2}}(?=[^\S\n]*(?:\n|\\[nr]|[\"']|\Z)))?)"
)

#: Assigned credentials, access key ids, long hexadecimal strings and private keys.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", rest=KEY_BODY),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name for the rules that changes whenever any of them does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_spans(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[dict]:
    """Spans in code points, end exclusive, by start and then in the order of the rules."""
    found = [
        (match.start(), order, match.end(), rule.kind)
        for order, (rule, pattern) in enumerate(rules)
        for match in pattern.finditer(text)
        if match.end(rule.group) - match.start(rule.group) >= rule.least
    ]
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(rule, re.compile(f"(?:{rule.pattern}){rule.rest}", re.A | (re.I if rule.any_case else 0))) for rule in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [find_spans(text.as_py(), compiled) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(spans, kind)], ["blob", "spans"])

    return texts.select("blob", "text").mapInArrow(run, f"blob binary, spans {SPANS}")


def scan_secrets(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``blob`` (content address) and ``spans`` of every row of ``versions``.

    ``ledger_path`` is a folder shared by all executors; it is created by the first scan. A
    scan that was stopped half-way is repeated by the next one.
    """
    spark, ledger = versions.sparkSession, f"{ledger_path.rstrip('/')}/rules={rules_version(rules)}"
    # With a declared schema, a ledger that a stopped scan left without files reads as an empty one.
    seen = spark.read.schema(f"blob binary, spans {SPANS}")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = versions.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    possible = reduce(Column.__or__, (F.col("text").rlike(("(?i)" if rule.any_case else "") + rule.pattern) for rule in rules))
    unseen = texts.groupBy("blob").agg(F.min("id").alias("holder"), F.bool_or(possible).alias("possible"))
    if path_exists(spark, ledger):
        unseen = unseen.join(seen.parquet(ledger).select("blob"), "blob", "left_anti")
    unseen = materialize(unseen)
    holders = unseen.where("possible").select("holder", F.col("blob").alias("new"))
    new = texts.where(possible).join(holders, F.col("id").eqNullSafe(F.col("holder")) & (F.col("blob") == F.col("new")))
    clean = unseen.where("not possible").select("blob", F.array().cast(SPANS).alias("spans"))
    _scan(new, rules).unionByName(clean).write.mode("append").parquet(ledger)
    found = seen.parquet(ledger).where(F.size("spans") > 0).dropDuplicates(["blob"])
    spans = F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    return texts.select("id", "blob").join(found, "blob", "left").select(F.col("id").alias(id_col), "blob", spans)


def span_count(spans: Column, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("bigint")


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def step(done: Column, span: Column) -> Column:
        kept = F.substr(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], kept, F.lit(mark))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    def close(done: Column) -> Column:
        return F.concat(done["out"], F.substr(text, (done["at"] + 1).cast("int")))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, close)).otherwise(text)
