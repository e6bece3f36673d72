"""Incremental secret scanning of all file versions, with a ledger to avoid rescanning content with the same rule."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode_outer

from swellframe.functions.sql import let, literal, quote_all
from swellframe.llm.corpus import TEXT, repartition_small_input
from swellframe.llm.scaling import (
    BitmapFilter,
    join_salted_groups,
    add_salt,
    aggregate_salted,
    eager_shuffle_cleanup,
    stored,
    materialize_with_aggregates,
)
from swellframe.operators.aggregate import grouped
from swellframe.sources.files import Files

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_LEDGER_SCHEMA = f"blob string, rule string, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A rule that detects one ``kind`` of secret as the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not produce empty matches. A match is reported only if its capture ``group`` has at least
    ``min_chars`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger. It changes whenever the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identifiable by their published formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"://[^\s:/@]{1,128}:[^\s/@]{3,128}@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """A table in ``folder`` with one row per scanned (content hash, rule version) pair.

    Each row holds the complete result of its scan, so interrupted and repeated runs are safe: a pair is either
    recorded in full or scanned again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def entries(self) -> DataFrame:
        """Read the ledger: ``blob`` (SHA-256 of a text), ``rule`` (a `Rule.version`) and the matched ``spans``."""
        if not Files(self._spark, self._folder).exists(self._folder):
            return self._spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{_LEDGER_SCHEMA}>>)) LIMIT 0"
            )
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def scan(
        self,
        versions: DataFrame,
        paths: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Scan each ``text`` in ``versions`` and return the row's ``paths`` columns, ``blob`` hash and ``findings``.

        A finding is ``(kind, start, end)`` in code points, end-exclusive. Findings are sorted by start, then by rule
        order. Only (text, rule) pairs missing from the ledger are scanned, and their results are appended to it.

        Null text is treated as empty, and very long text is scanned whole. Null and duplicate paths are passed through,
        one output row per input row. Other columns are ignored, and empty input produces empty output.
        """
        texts = repartition_small_input(versions).selectExpr(
            f"struct({', '.join(quote_all(paths))}) AS _path", f"{TEXT} AS text"
        )
        texts = texts.selectExpr("*", "xxhash64(_path) AS _holder")
        content_hashes = add_salt(
            stored(texts.selectExpr("_path", "_holder", "sha2(text, 256) AS blob")),
            "_holder",
        )
        self._record_unseen(texts, content_hashes, rules)

        blob_findings = aggregate_salted(content_hashes, ["blob"], {}).join(
            self._findings(rules), "blob"
        )
        return join_salted_groups(
            content_hashes, blob_findings, ["blob"], "left"
        ).selectExpr("_path.*", "blob", "coalesce(findings, array()) AS findings")

    def _record_unseen(
        self, texts: DataFrame, content_hashes: DataFrame, rules: Sequence[Rule]
    ) -> None:
        """Scan one copy of each blob with the rules not yet applied to it, and append the results to the ledger."""
        versions_sql = f"array({', '.join(literal(rule.version) for rule in rules)})"
        applied_rules = grouped(
            self.entries(), ["blob"], {"_seen": "collect_set(rule)"}
        )
        blobs = grouped(content_hashes, ["blob"], {"_holder": "min(_holder)"}).join(
            applied_rules, "blob", "left"
        )
        pending_blobs = blobs.selectExpr(
            "blob",
            "_holder",
            f"array_except({versions_sql}, coalesce(_seen, array())) AS _rules",
        )
        pending_blobs, metrics = materialize_with_aggregates(
            pending_blobs.where("size(_rules) > 0"), n_blobs="count(1)"
        )
        if not metrics["n_blobs"]:
            return
        contents = (
            BitmapFilter(pending_blobs, "_holder")
            .passing(texts)
            .selectExpr("_holder", "sha2(text, 256) AS blob", "text")
        )
        # An explicit partition count keeps Spark from coalescing partitions that are small but expensive to scan.
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        contents = contents.repartition(n_partitions, "blob", "_holder").join(
            pending_blobs, ["blob", "_holder"]
        )
        with eager_shuffle_cleanup(self._spark):
            _scan_contents(
                contents.dropDuplicates(["blob", "_holder"]), rules
            ).write.mode("append").parquet(self._folder)

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the ``findings`` for each blob that matches at least one of the ``rules``."""
        versions_sql = f"array({', '.join(literal(rule.version) for rule in rules)})"
        kinds_sql = f"array({', '.join(literal(rule.kind) for rule in rules)})"
        spans = self.entries().selectExpr(
            "blob",
            f"int(array_position({versions_sql}, rule)) AS place",
            "inline(spans)",
        )
        sorted_spans_sql = "sort_array(collect_set(struct(start, place, end)))"
        finding_sql = f"struct(element_at({kinds_sql}, span.place) AS kind, span.start AS start, span.end AS end)"
        return grouped(
            spans.where("place > 0"),
            ["blob"],
            {"findings": f"transform({sorted_spans_sql}, span -> {finding_sql})"},
        )


def _scan_contents(contents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the ``text`` of each ``blob`` with its ``_rules`` and return the resulting ledger rows."""
    when_clauses = " ".join(
        f"WHEN rule = {literal(rule.version)} AND text RLIKE {literal(rule.pattern)} THEN {_matches_sql(rule)}"
        for rule in rules
    )
    scans = contents.selectExpr(
        "blob",
        f"inline(transform(_rules, rule -> struct(rule, CASE {when_clauses} END AS found)))",
    )
    matches = scans.select(
        "blob", "rule", posexplode_outer("found").alias("place", "match")
    )
    end_sql = (
        "sum(match.gap + match.length) OVER (PARTITION BY blob, rule ORDER BY place)"
    )
    span_sql = "IF(match.counts, struct(end - match.length AS start, end), NULL)"
    return grouped(
        matches.selectExpr("*", f"{end_sql} AS end"),
        ["blob", "rule"],
        {"spans": f"collect_list({span_sql})"},
    )


def _matches_sql(rule: Rule) -> str:
    """Build SQL for a rule's matches in ``text``. Spark gives no offsets, so each includes the preceding ``gap``."""
    pattern = literal(rule.pattern)
    length_check_sql = f"length(checked[n]) >= {rule.min_chars}"
    match_sql = f"struct(length(gaps[n]) AS gap, length(whole) AS length, {length_check_sql} AS counts)"
    return let(
        f"transform(regexp_extract_all(text, {pattern}, 0), (whole, n) -> {match_sql})",
        gaps=f"split(text, {pattern}, -1)",
        checked=f"regexp_extract_all(text, {pattern}, {rule.group})",
    )
