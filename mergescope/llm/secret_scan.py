"""Finding secrets in every version of every file, scanning no content twice.

Texts are addressed by the SHA-256 of their content. A ledger records which contents have
been scanned under which version of the rules, with what was found. A scan takes only
contents that the ledger lacks for the current rules, once each however many documents
hold them, appends its findings, and then joins the ledger back to all documents.

Everything runs as DataFrame operations. Positions of matches come from splitting a text
at a rule's pattern: the lengths of the gaps and the matches, added up, give every start.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.llm.text import read_documents
from mergescope.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the fewest characters that a group of it must have."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0


# Runs of hexadecimal digits and access keys take all they can, so a least length inside
# the pattern drops the same matches as a check afterwards, without listing each short run.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

FINDINGS = "array<struct<start:int,place:int,end:int,kind:string>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name for exactly these rules, so that a ledger never takes findings of others for theirs."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _matches(text: Column, rule: Rule, place: int) -> Column:
    """Matches of a rule, left to right: their start and end in characters, the rule's place and kind."""
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    lengths = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    checked = (F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
               if rule.at_least else lengths)
    found = F.arrays_zip(gaps.alias("gap"), lengths.alias("length"), checked.alias("checked"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FINDINGS).alias("found"))

    def step(so_far: Column, match: Column) -> Column:
        begin = so_far["at"] + match["gap"]
        end = begin + match["length"]
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = match["checked"] >= rule.at_least
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(counts, F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"]).alias("found"))

    return F.when(F.rlike(text, F.lit(rule.pattern)), F.aggregate(found, start, step, lambda done: done["found"])).otherwise(
        F.array().cast(FINDINGS))


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All matches of all rules in a text, by start, then in the order of the rules."""
    return F.array_sort(F.concat(*[_matches(text, rule, place) for place, rule in enumerate(rules)]))


def _addressed(docs: DataFrame) -> DataFrame:
    content = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id"), content.alias("text"), F.sha2(content, 256).alias("blob"))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows (blob, rules, found); empty before the first scan."""
    try:
        return spark.read.schema(f"blob string, rules string, found {FINDINGS}").parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"blob string, rules string, found {FINDINGS}")


def scan_new_contents(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, version: str | None = None) -> None:
    """Scan the contents that the ledger lacks for these rules, and append them to it."""
    version = version or rules_version(rules)
    addressed = _addressed(docs)
    known = read_ledger(docs.sparkSession, ledger).where(F.col("rules") == version).select("blob")
    # One document stands for each new content. Joined on the document too, a content that
    # many documents hold doesn't gather in one task.
    new = (addressed.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(known, "blob", "left_anti")
           .select(F.col("blob").alias("new_blob"), F.col("doc_id").alias("new_id")))
    texts = addressed.join(new, (F.col("blob") == F.col("new_blob")) & F.col("doc_id").eqNullSafe(F.col("new_id")))
    found = texts.select("blob", F.lit(version).alias("rules"), find_secrets(F.col("text"), rules).alias("found"))
    found.write.mode("append").parquet(ledger)


def secrets_by_document(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                        version: str | None = None) -> DataFrame:
    """(doc_id, found) for every input row, scanning only what the ledger doesn't know.

    Null texts count as empty and have no findings; repeated rows and copies each get the
    findings of their content; a null doc_id stays null. An empty table gives an empty
    result.
    """
    version = version or rules_version(rules)
    scan_new_contents(docs, ledger, rules, version)
    known = read_ledger(docs.sparkSession, ledger).where((F.col("rules") == version) & (F.size("found") > 0))
    # Rows with the same id and content, and scans that ran at once, can repeat an entry.
    known = known.select("blob", "found").distinct()
    return _addressed(docs).select("doc_id", "blob").join(known, "blob", "left").select(
        "doc_id", F.coalesce("found", F.array().cast(FINDINGS)).alias("found"))


def _spans(found: Column) -> Column:
    one = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    return F.array_join(F.transform(found, one), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, from a new ledger: counts per kind, and where they are."""
    found = secrets_by_document(read_documents(spark, root), scratch_path(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("found", lambda x: x["place"] < len(BASE_RULES))
    return found.select("doc_id", *[count(rule.kind) for rule in BASE_RULES],
                        F.sha2(_spans(base), 256).alias("base_sha256"), _spans(F.col("found")).alias("spans"))
