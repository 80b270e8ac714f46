"""Incremental search for credentials in texts.

Every version of a text is addressed by its content hash. A ledger in the
shared folder records which rule versions have been run over which content and
what they found; only content or rules that it does not hold are scanned, and
copies of one text are scanned once. Findings are joined back to every row that
holds the content. Everything is DataFrame functions, and positions are code
points, with the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muleguard.llm.tables import fresh_name, read_table
from muleguard.session import work_path


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern``; those whose ``group`` is shorter than ``least`` do not count."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]+", 0, 24),
)
#: Formats that carry their own mark: private key blocks and prefixed host tokens.
EXTRA_RULES = (
    Rule("pem", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("prefixed", 1, r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
)
RULES = BASE_RULES + EXTRA_RULES

LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<start: int, rank: int, end: int, rule: string>>"
REPLACEMENT = "[REMOVED]"
#: Findings replaced in one stretch of a text.
TOGETHER = 256


def content_key(text: Column) -> Column:
    """Null and empty texts have the same content."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(text: str, rule: Rule, rank: int) -> Column:
    """The rule's matches in order, each with the length of the text since the one
    before; the text between matches and the matches alternate."""
    q = lambda s: "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    found = F.expr(f"""
        transform(
            arrays_zip(slice(split({text}, {q(rule.pattern)}, -1), 1, size(regexp_extract_all({text}, {q(rule.pattern)}, 0))),
                       regexp_extract_all({text}, {q(rule.pattern)}, 0),
                       regexp_extract_all({text}, {q(rule.pattern)}, {rule.group})),
            (x, i) -> named_struct('rank', {rank}, 'i', i, 'gap', length(x.`0`), 'size', length(x.`1`),
                                   'counts', length(x.`2`) >= {rule.least}, 'rule', {q(rule.key)}))""")
    # Runs of one character class match as a whole, so a length bound finds the same matches sooner.
    hint = rule.pattern[:-1] + f"{{{rule.least},}}" if rule.kind == "hex" else rule.pattern
    return F.when(F.col(text).rlike(hint), found).otherwise(F.array())


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger, or None where none has been written yet; other errors are raised."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_unseen(texts: DataFrame, ledger_path: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> None:
    """Runs each rule over the content it has not been run over, and appends the outcome to the ledger."""
    spark, keys = texts.sparkSession, F.array(*[F.lit(r.key) for r in rules])
    blobs = (texts.select(F.coalesce(F.col(text), F.lit("")).alias("content"))
             .withColumn("blob", content_key(F.col("content")))
             .groupBy("blob").agg(F.first("content").alias("content")))
    ledger = read_ledger(spark, ledger_path)
    if ledger is None:
        blobs = blobs.withColumn("todo", keys)
    else:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        todo = F.array_except(keys, F.coalesce(F.col("seen"), F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left").withColumn("todo", todo).where(F.size("todo") > 0)
    each = [F.when(F.array_contains("todo", r.key), _matches("content", r, i)).otherwise(F.array())
            for i, r in enumerate(rules)]
    # A match ends where the lengths up to it add up to. The rows lie together by blob already, so this moves nothing.
    upto = Window.partitionBy("blob", "x.rank").orderBy("x.i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("x.gap") + F.col("x.size")).over(upto).cast("int")
    span = F.struct((F.col("end") - F.col("x.size")).alias("start"), "x.rank", "end", "x.rule")
    (blobs.select("blob", F.col("todo").alias("rules"), F.explode_outer(F.concat(*each)).alias("x")).withColumn("end", end)
     .groupBy("blob").agg(F.first("rules").alias("rules"), F.sort_array(F.collect_list(F.when(F.col("x.counts"), span))).alias("spans"))
     .write.mode("append").parquet(ledger_path))


def with_findings(rows: DataFrame, ledger_path: str, text: str = "text", into: str = "spans",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds to every row what the ledger holds about its content, in text order (none: an empty array)."""
    ledger = rows.sparkSession.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    current = F.filter("spans", lambda s: s["rule"].isin([r.key for r in rules]))
    found = (ledger.where(F.size("spans") > 0).withColumn("spans", current)
             .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("found"))
             # What two scans found alike stands side by side.
             .withColumn("found", F.filter("found", lambda x, i: ~x.eqNullSafe(F.get("found", i - 1)))))
    key, held = fresh_name(rows, "content_key"), fresh_name(rows, "found")
    joined = rows.withColumn(key, content_key(F.col(text))).join(found.toDF(key, held), key, "left")
    return joined.select(*rows.columns, F.coalesce(F.col(held), F.array()).alias(into))


def redact(text: str, spans: str) -> Column:
    """The text with each found span, or run of overlapping spans, replaced.

    Spans are taken ``TOGETHER`` at a time, each such part with its own stretch of
    the text, so that a position is never sought from the start of a long text.
    """
    return F.expr(f"""
        concat(
            array_join(transform(
                transform(sequence(0, (size({spans}) - 1) div {TOGETHER}), c -> named_struct(
                    'at', coalesce(array_max(slice({spans}.end, 1, int(c * {TOGETHER}))), 0),
                    'upto', array_max(slice({spans}.end, 1, int((c + 1) * {TOGETHER}))),
                    'spans', slice({spans}, int(c * {TOGETHER} + 1), {TOGETHER}))),
                p -> aggregate(p.spans,
                    named_struct('at', p.at, 'out', '', 'text', substring({text}, p.at + 1, p.upto - p.at)),
                    (s, x) -> named_struct(
                        'at', greatest(s.at, x.end),
                        'out', CASE WHEN x.start >= s.at
                            THEN concat(s.out, substring(s.text, s.at - p.at + 1, x.start - s.at), '{REPLACEMENT}') ELSE s.out END,
                        'text', s.text),
                    s -> s.out)), ''),
            substring({text}, array_max({spans}.end) + 1, length({text})))""")


def remove_secrets(docs: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """Replaces credentials in the column ``text``; all rows and columns stay.

    ``n_chars``, where present, follows the new text. Null and empty texts and
    texts without findings stay as they are; repeated rows change alike; an empty
    table gives an empty result.
    """
    path = ledger_path or work_path(docs.sparkSession, "secret-ledger")
    scan_unseen(docs, path)
    spans = fresh_name(docs, "spans")
    found = with_findings(docs, path, into=spans)
    hit = F.size(spans) > 0
    clean = found.withColumn("text", F.when(hit, redact("text", spans)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(hit, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def _listed(spans: Column) -> Column:
    name = lambda s: F.concat_ws(":", F.element_at(F.split(s["rule"], "@"), 1), s["start"], s["end"])
    return F.array_join(F.transform(spans, name), ",")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every credential in the table ``documents``: counts by kind, all spans, and a digest of the base kinds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    ledger = work_path(spark, "secret-ledger")
    scan_unseen(docs, ledger)
    found = with_findings(docs, ledger).drop("text")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    count = lambda i: F.size(F.filter("spans", lambda s: s["rank"] == i)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
