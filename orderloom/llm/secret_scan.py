"""Incrementally scan every version of every document for secrets.

Texts are identified by content hash, and rules by a digest of their definition. A ledger records
the rule versions applied to each blob and their findings. Each run scans only the (blob, rule
version) pairs missing from the ledger, so copied, moved and reverted files are not rescanned, and
only new or edited rules are backfilled. Findings are then joined back to every path with that blob.

The ledger stores positions, never the secrets themselves. Each run's rows are appended atomically.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.llm.blobs import join_lookup, content_hash, select_representative_rows
from orderloom.llm.execution import eager_shuffle_cleanup, stage
from orderloom.llm.spans import SPAN_TYPE, sort_spans, mask_spans, find_matches
from orderloom.operators.frames import empty_frame, unique_column_name
from orderloom.storage.store import Table, TableStore

LEDGER = Table("corpus", "secret_ledger")
PLACEHOLDER = "[REDACTED]"
_LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    f"findings array<struct<rule_version: string, span: {SPAN_TYPE}>>"
)


@dataclass(frozen=True)
class Rule:
    """Reports the leftmost non-overlapping matches of ``pattern`` that also match ``check``."""

    kind: str
    pattern: str
    check: str = ""

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule's definition changes."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()
        return f"{self.kind}-{digest[:12]}"

    def findings(self, text: Column) -> Column:
        """Return the rule's findings in the ledger's format, or null if ``pattern`` has no match."""
        valid_matches = F.filter(
            find_matches(text, self.pattern),
            lambda match: match["value"].rlike(self.check),
        )
        rule_findings = F.transform(
            valid_matches,
            lambda match: F.struct(
                F.lit(self.version).alias("rule_version"),
                F.struct(F.lit(self.kind), match["start"], match["end"])
                .cast(SPAN_TYPE)
                .alias("span"),
            ),
        )
        return F.when(text.rlike(self.pattern), rule_findings)


# Credential assignments with values of at least 12 characters, cloud access key ids, and long
# hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]++""",
        check=r"""^[^:=]++[:=] *+["']?+.{12}""",
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}+"),
    Rule("hex", "[0-9a-f]{16,}+"),
)
# Additional well-known formats: PEM private keys, JSON web tokens, passwords in URLs, HTTP
# authorization headers, and tokens with a known prefix.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+"
        "(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
    Rule("authorization", r"Bearer [\w.~+/-]{20,}+=*+", check=r"\d"),
    Rule("prefixed_token", r"(?=[gsx])\b(?:gh[opsu]_|sk_live_|xox[abp]-)[\w-]{20,}+"),
)


def update_ledger(
    versions: DataFrame,
    store: TableStore,
    rules: Sequence[Rule] = RULES,
    path: str = "doc_id",
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger; return the scanned blob count.

    ``versions`` has a ``text`` column and the column named by ``path``, with any number of rows per
    path.
    """
    applied_versions = F.flatten(F.collect_list("rule_versions"))
    scan_history_df = (
        _read_ledger(store).groupBy("blob").agg(applied_versions.alias("met"))
    )
    active_versions = F.array(*(F.lit(rule.version) for rule in rules))
    pending_df = stage(
        versions.groupBy(content_hash("text").alias("blob"))
        .agg(F.min(path).alias("path"))
        .join(scan_history_df, "blob", "left")
        .withColumn(
            "rule_versions",
            F.array_except(active_versions, F.coalesce("met", F.array())),
        )
        .where(F.size("rule_versions") > 0)
        .drop("met")
    )
    if pending_df.isEmpty():
        return 0
    findings = (
        F.when(
            F.array_contains("rule_versions", rule.version),
            rule.findings(F.col("text")),
        )
        for rule in dict.fromkeys(rules)
    )
    scanned_df = select_representative_rows(
        versions.select(F.col(path).alias("path"), "text"), pending_df, "path"
    ).select(
        content_hash("text").alias("blob"),
        "rule_versions",
        F.flatten(F.array_compact(F.array(*findings))).alias("findings"),
    )
    with eager_shuffle_cleanup(store.spark):
        return store.append(LEDGER, scanned_df)


def with_secrets(
    versions: DataFrame,
    store: TableStore,
    rules: Sequence[Rule] = RULES,
    path: str = "doc_id",
    name: str = "secrets",
) -> DataFrame:
    """Update the ledger and add a column with the spans that ``rules`` find in each row's text.

    Spans are sorted by start, then by rule order; spans from different rules may overlap. Findings
    from inactive rule versions remain in the ledger but are not returned. A null or empty text has
    no spans. All rows are preserved, including duplicates and rows with null paths; only an
    existing column called ``name`` is overwritten.
    """
    update_ledger(versions, store, rules, path)
    blob_spans_df = (
        _read_ledger(store)
        .select("blob", F.inline("findings"))
        .where(F.col("rule_version").isin([rule.version for rule in rules]))
        .groupBy("blob")
        .agg(sort_spans(F.collect_set("span"), [rule.kind for rule in rules]))
    )
    joined_df = join_lookup(
        versions, content_hash("text"), stage(blob_spans_df.toDF("blob", "spans")), name
    )
    return joined_df.withColumn(name, F.coalesce(name, F.array()))


def redact_secrets(
    versions: DataFrame, store: TableStore, length_column: str | None = None, **options
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``text`` with ``PLACEHOLDER``.

    All rows are preserved, and rows without secrets are unchanged. If ``length_column`` exists, it
    is updated with the new length of each redacted text.
    """
    spans_column = unique_column_name("_secrets", versions)
    redacted_text = mask_spans(
        F.col("text"), F.col(spans_column), lambda span: F.lit(PLACEHOLDER)
    )
    redacted_df = with_secrets(
        versions, store, name=spans_column, **options
    ).withColumn("text", redacted_text)
    if length_column in versions.columns:
        length = F.when(F.size(spans_column) > 0, F.length("text")).otherwise(
            F.col(length_column)
        )
        redacted_df = redacted_df.withColumn(length_column, length)
    return redacted_df.drop(spans_column)


def _read_ledger(store: TableStore) -> DataFrame:
    return store.read_or_empty(
        LEDGER, empty_frame(store.spark, StructType.fromDDL(_LEDGER_SCHEMA))
    )
