"""Incremental secret scanning across all document versions, deduplicated by content hash.

Each text is keyed by its SHA-256, so duplicates and unchanged versions map to a single blob. A
ledger records the rule versions applied to each blob and their findings. A run scans only the
(blob, rule version) pairs missing from the ledger, then joins all findings back to every row that
contains the blob. The ledger stores offsets, never the secrets themselves.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.texts import map_batches, sanitize_text
from tallyhouse.operators.lookup import lookup_join, prefilter_by_keys
from tallyhouse.schema import to_struct_type
from tallyhouse.session import default_settings
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import (
    SHUFFLE_CLEANUP_SETTINGS,
    discarding_steps,
    materialize,
    materialize_result,
)

LEDGER_SCHEMA = {
    "blob": "binary",
    "rule_versions": "array<string>",
    "findings": "array<struct<rule_version: string, start: bigint, end: bigint>>",
}
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost non-overlapping matches of ``pattern``.

    A match is dropped if capture group ``group`` is shorter than ``min_length``. The pattern must
    be valid in both Python and RE2. Character classes and case folding use ASCII semantics.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the ``[start, end)`` offsets of each finding, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Credential assignments, cloud access key IDs and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus other publicly documented credential formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})*"
        r"(?:\s+[A-Za-z0-9+/=]{0,15}\s*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule(
        "service_token",
        r"\b(?:gh[oprsu]_|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretRule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("url_login", r"//[^\s/:@]+:[^\s/@]+@"),
)


@dataclass(frozen=True)
class SecretLedger:
    """Scan results stored as Parquet at ``path``, filtered to the current ``rules`` on read.

    The ledger is append-only, and each row stores a blob with its rule versions and their findings.
    An interrupted or repeated run therefore neither loses nor duplicates findings.
    """

    spark: SparkSession
    path: str
    rules: Sequence[SecretRule] = DEFAULT_RULES

    def update(self, versions_df: DataFrame) -> int:
        """Scan ``text`` for unrecorded (blob, rule version) pairs and return the pair count."""
        texts_df = versions_df.select(
            _content_hash().alias("blob"), sanitize_text("text").alias("text")
        )
        current_versions = F.lit([rule.version for rule in self.rules])
        scanned_versions = F.flatten(F.collect_set("rule_versions")).alias("met")
        pending_versions = F.coalesce(
            F.array_except(current_versions, "met"), current_versions
        ).alias("rule_versions")
        with default_settings(self.spark, SHUFFLE_CLEANUP_SETTINGS), discarding_steps(
            self.spark
        ):
            pending_df = materialize(
                texts_df.select("blob")
                .distinct()
                .join(
                    self._table.read().groupBy("blob").agg(scanned_versions),
                    "blob",
                    "left",
                )
                .select("blob", pending_versions)
                .where(F.array_size("rule_versions") > 0)
            )
            pair_count = (
                pending_df.agg(F.sum(F.array_size("rule_versions"))).first()[0] or 0
            )
            if pair_count:
                blobs_df = prefilter_by_keys(
                    texts_df, pending_df, ["blob"]
                ).dropDuplicates(["blob"])
                self._table.append(
                    _scan_blobs(blobs_df.join(pending_df, "blob"), self.rules)
                )
        return pair_count

    def with_findings(
        self, versions_df: DataFrame, output_col: str = "findings"
    ) -> DataFrame:
        """Add a column of the spans (``kind``, ``start``, ``end``) recorded for each row's text.

        Spans are sorted by start, then by rule order. An existing ``output_col`` is replaced.
        """
        keyed_df = versions_df.select(
            _content_hash().alias("blob"), F.struct("*").alias("row")
        )
        findings_df = materialize_result(self.spark, self._current_findings)
        spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
        joined_df = lookup_join(keyed_df, findings_df, ["blob"], nulls_match=False)
        return joined_df.select(
            F.col("row").withField(output_col, spans).alias("row")
        ).select("row.*")

    def scan(self, versions_df: DataFrame, output_col: str = "findings") -> DataFrame:
        """Run :meth:`update`, then return the result of :meth:`with_findings`.

        Texts are never truncated. A null text is treated as empty and has no findings. Other
        columns, such as path and revision, pass through unchanged, preserving nulls and duplicate
        rows. Empty input produces empty output and leaves the ledger unchanged.
        """
        self.update(versions_df)
        return self.with_findings(versions_df, output_col)

    @property
    def _table(self) -> ParquetTable:
        return ParquetTable(self.spark, self.path, LEDGER_SCHEMA)

    def _current_findings(self) -> DataFrame:
        rule_versions = F.lit([rule.version for rule in self.rules])
        kinds = F.lit([rule.kind for rule in self.rules])
        spans = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "place", "end"))),
            lambda span: F.struct(
                F.element_at(kinds, span["place"]), span["start"], span["end"]
            ),
        )
        return (
            self._table.read()
            .select("blob", F.inline("findings"))
            .withColumn(
                "place",
                F.array_position(rule_versions, F.col("rule_version")).cast("int"),
            )
            .where("place > 0")
            .groupBy("blob")
            .agg(spans.cast(SPANS_TYPE).alias("spans"))
        )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each group of overlapping spans with ``REDACTED``. Spans must be sorted by start.

    Each text is processed in a single pass, regardless of the number of spans. Null texts and texts
    without spans are returned unchanged.
    """

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and _redact_spans(text, spans) for text, spans in pairs], pa.string()
        )

    text_to_redact = F.when(F.array_size(spans) > 0, F.make_valid_utf8(text))
    return F.coalesce(F.arrow_udf(redact_batch, "string")(text_to_redact, spans), text)


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return REDACTED.join([*parts, text[cursor:]])


def _content_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's ``text`` with its pending ``rule_versions`` and return ledger rows."""
    schema = to_struct_type(LEDGER_SCHEMA)
    findings_type = to_arrow_schema(schema).field("findings").type

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, pending = batch["text"], batch["rule_versions"]
            pending_rows = pc.list_parent_indices(pending)
            pending_versions = pending.flatten()
            findings = [[] for _ in range(len(batch))]
            for rule in rules:
                version = rule.version
                rows = pending_rows.filter(pc.equal(pending_versions, version))
                # Vectorized RE2 filters out most texts; Python is needed to get the match offsets.
                candidate_rows = rows.filter(
                    pc.match_substring_regex(texts.take(rows), rule.pattern)
                )
                for row in np.asarray(candidate_rows).tolist():
                    findings[row] += [
                        (version, *span) for span in rule.spans(texts[row].as_py())
                    ]
            findings_array = pa.array(findings, findings_type)
            yield pa.record_batch(
                [batch["blob"], pending, findings_array], list(LEDGER_SCHEMA)
            )

    return map_batches(blobs_df, scan_batches, schema)
