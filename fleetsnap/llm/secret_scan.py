"""Detect and redact credentials. A trigram index selects candidate documents, and each rule's regex verifies them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, getbit, posexplode, transform

from fleetsnap.llm.documents import (
    as_strings,
    chunks,
    extend_schema,
    map_batches,
    unwrap_documents,
)
from fleetsnap.llm.trigram_index import build_index, candidates
from fleetsnap.llm.trigram_query import build_trigram_query

_RESULT_SCHEMA = (
    "secrets array<struct<kind: string, start: bigint, end: bigint>>, redacted string"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on a Python regex, matched with ``re.ASCII``.

    A match is reported only if its capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield self.kind, *match.span()


# Credential assignments, access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credentials identifiable by a standard format or a well-known prefix.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer +[A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule(
        "prefixed_token",
        r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})",
    ),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def _redact(
    text: str, secrets: Sequence[tuple[str, int, int]], placeholder: str
) -> str:
    parts, cursor = [], 0
    for _, start, end in secrets:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _verify_candidates(
    rules: Sequence[SecretRule], placeholder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        secrets, redacted_texts = [], []
        for text, candidate_flags in zip(
            as_strings(chunk["text"]), chunk["proposed"].to_pylist()
        ):
            spans = (
                span
                for rule, is_candidate in zip(rules, candidate_flags)
                if is_candidate
                for span in rule.spans(text)
            )
            secrets.append(sorted(spans, key=lambda span: span[1]))
            redacted_texts.append(
                _redact(text, secrets[-1], placeholder) if secrets[-1] else None
            )
        yield [*chunk.drop_columns("proposed").columns, secrets, redacted_texts]


def search_index(
    index: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Return the index's wrapped documents with ``secrets`` and ``redacted``. New rules can reuse a stored index."""
    masks = array(
        *(candidates(build_trigram_query(rule.pattern)) for rule in rules)
    ).cast("array<bigint>")
    exploded_df = index.select("documents", masks.alias("masks")).select(
        "masks", posexplode("documents")
    )
    flagged_df = exploded_df.select(
        "col.*",
        transform("masks", lambda mask: getbit(mask, "pos") == 1).alias("proposed"),
    )
    verified_df = map_batches(
        flagged_df,
        partial(_verify_candidates, rules, placeholder),
        extend_schema(flagged_df.drop("proposed"), _RESULT_SCHEMA),
    )
    return verified_df.withColumn("redacted", coalesce("redacted", "text"))


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Return ``documents`` with their ``secrets`` and a ``redacted`` text that replaces them with ``placeholder``.

    Each secret is ``(kind, start, end)``, with offsets in code points and an exclusive end. Each rule reports its
    leftmost non-overlapping matches, and the list is sorted by start, then by rule order. Overlapping secrets are
    replaced by a single placeholder. A rule with no required trigram is run on every document.

    A null or empty text has no secrets and is returned unchanged. Texts are scanned in full regardless of length. Every
    input row produces an output row, even if its id is null or duplicated.
    """
    return unwrap_documents(
        search_index(build_index(documents), rules, placeholder),
        documents.columns,
        ["secrets", "redacted"],
    )
