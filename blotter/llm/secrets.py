"""Incremental secret scanning that scans each distinct text at most once per rule version.

A text is identified by its SHA-256 (``blob``) and a rule by the hash of its definition
(``version``). The ledger records which versions have scanned which blobs, along with the findings.
After a new snapshot, file rename or rule change, only new (blob, version) pairs are scanned.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.errors import InputError
from blotter.llm.expressions import (
    let,
    prefix_scan,
    slice_text_blocks,
    split_text_blocks,
)
from blotter.operators.joins import join_lookup, prefilter_by_keys
from blotter.sources import filesystem
from blotter.sources.scratch import materialize

FINDINGS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
_LEDGER_SCHEMA = """
    blob BINARY, versions ARRAY<STRING>,
    spans ARRAY<STRUCT<version: STRING, start: INT, end: INT>>"""


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as the leftmost, non-overlapping matches of a Java regex.

    A match is reported if its ``group`` has at least ``min_length`` characters, and its span covers
    the whole match. The pattern must not match the empty string. If every match contains a fixed
    substring, set it as ``clue`` to skip the regex on texts that do not contain it.
    """

    kind: str
    pattern: str
    clue: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: Column) -> Column:
        """Return each finding's ``version``, ``start`` and exclusive ``end``, in code points."""

        def extract(group: int) -> Column:
            return F.regexp_extract_all(text, F.lit(self.pattern), group)

        def build_span(end: Column, match: Column) -> Column:
            start = end - F.length(match)
            version = F.lit(self.version)
            return F.struct(
                version.alias("version"), start.alias("start"), end.alias("end")
            )

        def locate_matches(matches: Column) -> Column:
            # Spark does not return match offsets, so derive them from the gaps left by a split.
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(matches))
            strides = F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
            spans = F.zip_with(
                prefix_scan(strides, lambda a, b: a + b), matches, build_span
            )
            valid_spans = F.zip_with(
                spans,
                extract(self.group) if self.group else matches,
                lambda span, secret: F.when(F.length(secret) >= self.min_length, span),
            )
            return F.when(F.size(matches) > 0, F.array_compact(valid_spans))

        return F.coalesce(
            F.when(text.contains(self.clue), let(extract(0), locate_matches)), F.array()
        )


# Credential assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", clue="AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The published formats of some widely used credentials.
FORMAT_RULES = (
    # Match through the END line, including headers, indentation and escapes. The search stops at
    # the next double dash to stay linear. A truncated key matches to the end of its Base64 lines.
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:[^-]*+(?:-[^-]++){0,32}+-----END [A-Z ]+-----|[A-Za-z0-9+/=\\\r\n]*+)",
        clue="PRIVATE KEY",
    ),
    SecretRule(
        "github", r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{22,}", clue="_"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", clue="xox"),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", clue=".eyJ"
    ),
    SecretRule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", clue="://"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class ScanLedger:
    """A record of completed scans, stored as Parquet in ``folder``. Holds offsets, never secrets.

    Methods accept any DataFrame with a ``text`` column, such as a full file revision history. Null
    is treated as empty text. Each ledger row is self-contained, so an interrupted update is
    completed by the next one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise InputError(
                "A scan needs at least one rule, and one rule for each kind."
            )
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._versions = F.lit([rule.version for rule in rules])
        filesystem.make_folder(spark, folder)

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the rule ``versions`` and ``spans`` found."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def update(self, df: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count."""
        texts = df.select(
            _content_hash().alias("blob"), F.coalesce("text", F.lit("")).alias("text")
        )
        pending = materialize(self._unseen(texts.select("blob").distinct()))
        num_pairs = pending.selectExpr("coalesce(sum(size(versions)), 0)").first()[0]
        if num_pairs:
            # Deduplication runs map-side first, so a frequent blob does not skew downstream tasks.
            blobs = prefilter_by_keys(texts, pending, ["blob"]).dropDuplicates(["blob"])
            rule_spans = [
                F.when(
                    F.array_contains("versions", rule.version),
                    rule.spans(F.col("text")),
                )
                for rule in self._rules
            ]
            spans = F.flatten(F.array_compact(F.array(*rule_spans)))
            scanned = blobs.join(pending, "blob").select(
                "blob", "versions", spans.alias("spans")
            )
            scanned.write.parquet(self._folder, mode="append")
        return num_pairs

    def scan(self, df: DataFrame) -> DataFrame:
        """Update the ledger and return every row as a ``record`` struct with its ``findings``.

        Findings hold the ``kind``, ``start`` and ``end`` of each match of the current rules, sorted
        by start offset and then by rule order. Duplicate rows are preserved.
        """
        self.update(df)
        records = df.select(
            _content_hash().alias("blob"), F.struct("*").alias("record")
        )
        return join_lookup(
            records, materialize(self._findings()), ["blob"], "left"
        ).select(
            "record",
            F.coalesce("findings", F.array().cast(FINDINGS_TYPE)).alias("findings"),
        )

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        previous_scans = prefilter_by_keys(self.entries(), blobs, ["blob"])
        seen_versions = previous_scans.groupBy("blob").agg(
            F.expr("flatten(collect_list(versions)) AS seen")
        )
        missing_versions = F.array_except(self._versions, F.coalesce("seen", F.array()))
        return (
            blobs.join(seen_versions, "blob", "left")
            .select("blob", missing_versions.alias("versions"))
            .filter("size(versions) > 0")
        )

    def _findings(self) -> DataFrame:
        kinds = F.lit([rule.kind for rule in self._rules])
        findings = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
            lambda span: F.struct(F.element_at(kinds, span.rule), span.start, span.end),
        )
        return (
            self.entries()
            .select("blob", F.inline("spans"))
            .withColumn(
                "rule", F.array_position(self._versions, F.col("version")).cast("int")
            )
            .filter("rule > 0")
            .groupBy("blob")
            .agg(findings.cast(FINDINGS_TYPE).alias("findings"))
        )


def redacted(text: Column, findings: Column, mask: str = "[SECRET]") -> Column:
    """Replace each finding in ``text`` with ``mask``. Overlapping findings share one mask."""

    def apply_masks(blocks: Column, max_ends: Column) -> Column:
        def mask_finding(finding: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            prefix = slice_text_blocks(blocks, previous_end, finding.start)
            return F.when(finding.start >= previous_end, F.concat(prefix, F.lit(mask)))

        suffix = F.substr(F.array_join(blocks, ""), F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(findings, mask_finding), ""), suffix)

    running_max_ends = prefix_scan(findings.end, F.greatest)
    masked = let(
        split_text_blocks(text),
        lambda blocks: let(running_max_ends, partial(apply_masks, blocks)),
    )
    return F.when(F.size(findings) > 0, masked).otherwise(text)


def _content_hash() -> Column:
    return F.expr("unhex(sha2(coalesce(text, ''), 256))")
