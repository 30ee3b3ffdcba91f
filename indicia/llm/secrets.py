"""Secret scans over every version of every file, each distinct content scanned once per rule.

A ledger in a shared folder records which contents (blobs, named by their SHA-256) were scanned by
which version of which rule, and what was found.  A scan looks only at pairs of blob and rule that
the ledger lacks, then joins the findings back to all paths that hold the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicia.session import load, work_dir


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and not overlapping; those whose ``group`` has fewer
    than ``least`` characters are dropped.  Raise ``version`` whenever the rest changes."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?"
                      "([A-Za-z0-9+/_.=-]+)", group=2, least=8),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, "[0-9a-f]{32,}"),
)
RULES = (*BASE_RULES, Rule("pem", 1, "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"))

_LEDGER = ("blob string, scanned array<string>, "
           "findings array<struct<start: long, rank: int, end: long, kind: string, rule: string>>")


def _read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger so far; empty if none was written yet."""
    try:
        return spark.read.schema(_LEDGER).parquet(ledger_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def _matches(rule: Rule, rank: int, wanted: Column) -> Column:
    """Array of (rank, at, gap, length, part): each match, with the text between it and the one before."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    size = lambda found: F.transform(found, lambda x: F.length(x).cast("long"))
    pieces = F.arrays_zip(
        size(F.split(text, rule.pattern, -1)).alias("gap"),
        size(F.regexp_extract_all(text, pattern, F.lit(0))).alias("length"),
        size(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("part"))
    listed = F.transform(pieces, lambda x, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("at"), x["gap"].alias("gap"), x["length"].alias("length"),
        x["part"].alias("part")))
    return F.when(wanted & text.rlike(rule.pattern), listed)


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for distinct blobs (blob, text, todo: ids of the rules to apply).

    Positions count code points.  They come from the lengths of matches and of the text between
    them, summed over the exploded matches, so a text with very many matches takes linear time.
    """
    found = F.concat(*(F.coalesce(_matches(rule, rank, F.array_contains("todo", rule.id)), F.array())
                       for rank, rule in enumerate(rules)))
    rows = blobs.select("blob", "todo", F.explode_outer(found).alias("m")).select("blob", "todo", "m.*")
    before = Window.partitionBy("blob", "rank").orderBy("at")
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(before)
    known = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.id).alias("rule"),
                               F.lit(r.least).alias("least")) for r in rules))
    rule = F.get(known, F.col("rank"))
    kept = F.when(F.col("length").isNotNull() & (F.col("part") >= rule["least"]), F.struct(
        (F.col("end") - F.col("length")).alias("start"), F.col("rank").cast("int").alias("rank"),
        F.col("end").alias("end"), rule["kind"].alias("kind"), rule["rule"].alias("rule")))
    return (rows.withColumn("end", end).groupBy("blob")
            .agg(F.first("todo").alias("scanned"), F.collect_list(kept).alias("findings")))


def scan_versions(versions: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what is new in ``versions`` (path, text), and return (path, blob, findings) for all of it.

    findings: array of (start, rank, end, kind, rule) by start, then by the order of the rules.
    A null text counts as empty.  A path may occur in many rows, one per version.  Equal texts are
    scanned once, wherever they lie.  New ledger rows are written before the findings are joined
    back; a scan that stopped half-way is simply run again.
    """
    spark = versions.sparkSession
    ids = F.array(*(F.lit(rule.id) for rule in rules))
    text = F.coalesce(F.col("text"), F.lit(""))
    named = versions.select("path", F.sha2(text, 256).alias("blob"))
    distinct = (versions.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
                .groupBy("blob").agg(F.first("text").alias("text")))
    done = (_read_ledger(spark, ledger_dir).select("blob", F.explode("scanned").alias("rule"))
            .groupBy("blob").agg(F.collect_set("rule").alias("done")))
    unseen = (distinct.join(done, "blob", "left")
              .withColumn("todo", F.array_except(ids, F.coalesce("done", F.array().cast("array<string>"))))
              .filter(F.size("todo") > 0))
    scan_blobs(unseen, rules).write.mode("append").parquet(ledger_dir)

    current = F.filter("findings", lambda x: F.array_contains(ids, x["rule"]))
    findings = (_read_ledger(spark, ledger_dir).select("blob", current.alias("findings"))
                .filter(F.size("findings") > 0).groupBy("blob")
                .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings")))
    empty = F.array().cast("array<struct<start: long, rank: int, end: long, kind: string, rule: string>>")
    return named.join(findings, "blob", "left").select(
        "path", "blob", F.coalesce("findings", empty).alias("findings"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans as kind:start:end, and a digest of the
    base rules' spans."""
    versions = load(spark, source_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(versions, work_dir(spark, "secret-ledger"))
    base = F.filter("findings", lambda x: x["rank"] < len(BASE_RULES))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        F.col("path").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"))
