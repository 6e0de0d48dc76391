"""Secret scans with an incremental ledger of content blobs.

A text is a blob under its SHA-256.  The ledger holds one row for each blob and
rule version that has been scanned, with the spans found.  A scan looks up the
blobs of all versions of all paths, applies to each unseen blob only the rules
whose version the ledger lacks, and joins the findings back to every path that
holds the blob.  Copies are thus scanned once, and a new rule or a new commit
costs only what is new.  All steps are DataFrame expressions.

Null texts count as empty; an empty text has no spans.  Positions are code
points, ends exclusive.  Matches of a rule are leftmost and do not overlap;
those shorter than the rule asks are dropped after matching.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.scratch import written


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` has no groups but the value, ``least`` is the value's (else the match's) length."""

    kind: str
    pattern: str
    least: int
    version: int = 1
    has_value: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        has_value=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    # Shorter runs can never count, so the engine need not return every letter a to f.
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
RULES = (*BASE_RULES, Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1))

LEDGER = "blob string, kind string, version int, spans array<struct<start:bigint,end:bigint>>"


def blob_id(text: Column) -> Column:
    """Content address of a text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(texts: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows for the (blob, rule version) pairs of ``texts`` (column ``text``) that ``ledger`` lacks."""
    spark = texts.sparkSession
    versions = texts.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = versions.groupBy("blob").agg(F.first("text").alias("text"))
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    if ledger is None:
        blobs = blobs.withColumn("due", wanted)
    else:
        # One ledger row per blob, so that blobs with nothing due drop out before their text is scanned.
        seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
        blobs = (
            blobs.join(seen, "blob", "left")
            .withColumn("due", F.when(F.col("seen").isNull(), wanted).otherwise(F.array_except(wanted, "seen")))
            .where(F.size("due") > 0)
            .drop("seen")
        )
    blobs = blobs.withColumn("due", F.col("due.kind"))
    # For each rule that occurs: the gaps before the matches, and the matches.
    hits = []
    for rule in rules:
        # Anchored where the last match ended, or the rest after it would be searched from every position.
        pattern = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
        occurs = F.array_contains("due", rule.kind) & F.col("text").rlike(rule.pattern)
        matches = F.regexp_extract_all("text", pattern, 2)
        values = F.regexp_extract_all("text", pattern, 3) if rule.has_value else matches
        hits.append(
            F.when(
                occurs,
                F.struct(
                    F.lit(rule.kind).alias("kind"),
                    F.lit(rule.least).alias("least"),
                    F.arrays_zip(
                        F.transform(F.regexp_extract_all("text", pattern, 1), F.length).alias("gap"),
                        F.transform(matches, F.length).alias("size"),
                        F.transform(values, F.length).alias("value"),
                    ).alias("found"),
                ),
            )
        )
    upto = F.sum(F.col("col.gap") + F.col("col.size")).over(Window.partitionBy("blob", "kind").orderBy("pos"))
    spans = (
        blobs.select("blob", F.explode(F.array_compact(F.array(*hits))).alias("hit"))
        .select("blob", "hit.kind", "hit.least", F.posexplode("hit.found"))
        .withColumn("end", upto)
        .where(F.col("col.value") >= F.col("least"))
        .groupBy("blob", "kind")
        .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("col.size")).alias("start"), "end"))).alias("spans"))
    )
    # Blobs without a secret are entered too, or they would be scanned again.
    pairs = blobs.select("blob", F.explode("due").alias("kind"))
    versions_of = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
    nothing = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return pairs.join(spans, ["blob", "kind"], "left").select(
        "blob", "kind", versions_of[F.col("kind")].alias("version"), F.coalesce("spans", nothing).alias("spans")
    ).to(spark.createDataFrame([], LEDGER).schema)


def findings_by_path(paths: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``paths`` (which has a column ``blob``) with ``found``: all spans by start, then rule order."""
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    spans = (
        ledger.where(F.size("spans") > 0)
        .where(F.array_contains(current, F.struct("kind", "version")))
        .select("blob", "kind", F.explode("spans").alias("span"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", order[F.col("kind")].alias("rule"), "span.end", "kind"))).alias("found"))
    )
    return paths.join(spans, "blob", "left")


def scan_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``blob`` and ``found`` for every document, scanned against a new ledger."""
    ledger = written(scan_unseen(docs, rules), "secret-ledger")
    return findings_by_path(docs.select("doc_id", blob_id(F.col("text")).alias("blob")), ledger, rules)


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document the secrets found in its whole text: counts by kind, a digest of the base spans, all spans."""
    found = scan_documents(spark.read.parquet(f"{root}/documents.parquet"))
    base = [r.kind for r in BASE_RULES]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.coalesce("found", F.array().cast("array<struct<start:bigint,rule:int,end:bigint,kind:string>>"))
    found = found.withColumn("found", spans)

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        "blob",
    )
