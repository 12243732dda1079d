"""Incremental secret scanning over every stored version of a set of files.

Each version's content is addressed by its SHA-256, and a ledger remembers
which (content, rule version) pairs were scanned and what they held.  A run
scans only pairs the ledger lacks, one copy of each content, then joins the
findings back to every path that holds it.  A new rule, or a raised version of
a rule, rescans old content for that rule alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caregap.config import new_run_folder
from caregap.llm.common import id_and_text

SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {SPANS}"


@dataclass(frozen=True)
class Rule:
    """One kind of secret.

    ``group`` of a match must hold ``min_length`` characters or more, or the
    match is dropped.  ``hints`` are lower-case strings of which a text must
    hold one, in either case, to be worth searching; none means always search.
    """

    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    min_length: int = 1
    ignore_case: bool = False
    hints: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


# Assigned credentials, cloud access keys, long hexadecimal strings and
# private-key headers, in the order in which spans at one place are listed.
DEFAULT_RULES = (
    Rule("assign",
         r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, min_length=6, ignore_case=True,
         hints=("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20, hints=("akia",)),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", hints=("-----begin",)),
)


def find_spans(text: str, rules: Iterable[tuple[Rule, re.Pattern]]) -> list[dict]:
    """Leftmost non-overlapping matches of each rule, in code points, end exclusive."""
    lowered = text.lower()
    return [
        {"kind": rule.kind, "start": m.start(), "end": m.end()}
        for rule, pattern in rules
        if not rule.hints or any(hint in lowered for hint in rule.hints)
        for m in pattern.finditer(text)
        if m.end(rule.group) - m.start(rule.group) >= rule.min_length
    ]


def scan_versions(
    versions: DataFrame,
    ledger_path: str | None = None,
    rules: tuple[Rule, ...] = DEFAULT_RULES,
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """One row per version: ``path_col`` and ``secrets``, its spans by place.

    Appends what it scans to the ledger at ``ledger_path`` (a new one in the
    shared work folder when None).  A null text counts as empty; null or
    repeated paths keep one output row per input row; an empty table gives an
    empty result.  Other columns of ``versions`` are ignored.
    """
    spark = versions.sparkSession
    texts = id_and_text(versions, path_col, text_col).withColumn(
        "blob", F.unhex(F.sha2("text", 256))
    )
    addressed = texts.select("doc_id", "blob")
    wanted = F.array(*[F.lit(rule.key) for rule in rules])

    first_paths = addressed.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    if ledger_path is None:
        ledger_path = new_run_folder(spark, "secret_ledger")
        unseen = first_paths.withColumn("todo", wanted)
    else:
        seen = (
            _read_ledger(spark, ledger_path)
            .groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done"))
        )
        unseen = first_paths.join(seen, "blob", "left").select(
            "blob", "doc_id",
            F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))).alias("todo"),
        ).where(F.size("todo") > 0)

    # One copy of each content goes to the scan: by its path, which spreads
    # evenly however many copies there are.
    todo = unseen.withColumnRenamed("blob", "todo_blob").withColumnRenamed("doc_id", "todo_path")
    picked = texts.join(
        todo, texts.doc_id.eqNullSafe(todo.todo_path) & (texts.blob == todo.todo_blob)
    ).select("blob", "todo", "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(rule, rule.compiled()) for rule in rules]
        for batch in batches:
            todo_rules = batch.column("todo").to_pylist()
            found = [
                find_spans(text.as_py(), [c for c in compiled if c[0].key in keys])
                for text, keys in zip(batch.column("text"), todo_rules)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("todo"), pa.array(found, FOUND)],
                ["blob", "rules", "findings"],
            )

    picked.mapInArrow(scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)

    current = _read_ledger(spark, ledger_path).select(
        "blob", F.explode("findings").alias("found"), "rules"
    ).where(F.exists("rules", lambda key: F.array_contains(wanted, key)
                     & (F.substring_index(key, "@", 1) == F.col("found.kind"))))
    order = F.array(*[F.lit(rule.kind) for rule in rules])
    by_blob = current.groupBy("blob").agg(
        F.array_sort(F.collect_set(F.struct(
            F.col("found.start").alias("start"),
            F.array_position(order, F.col("found.kind")).alias("rank"),
            F.col("found.end").alias("end"),
            F.col("found.kind").alias("kind"),
        ))).alias("spans")
    )
    spans = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                    s["end"].alias("end")))
    return addressed.join(by_blob, "blob", "left").select(
        F.col("doc_id").alias(path_col),
        F.coalesce(spans, F.array().cast(SPANS)).alias("secrets"),
    )


FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _read_ledger(spark, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)
