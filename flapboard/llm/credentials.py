"""Detect and redact secrets, along with their associated identifiers and endpoints.

Strong rules produce findings on their own. Weak rules match values that are common in clean text,
such as usernames, high-entropy strings and URLs. These are reported only when a complementary
credential part appears nearby in the same scope: a paragraph or a config file section. Scopes never
span documents, so the interval join between parts runs within each row, without a shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from flapboard.llm.tasks import Columns, with_computed_columns, sanitize_text


class CredentialPart(Enum):
    """The part of a credential that a span represents."""

    IDENTIFIER = "identifier"
    SECRET = "secret"
    ENDPOINT = "endpoint"


_COMPLEMENTS = {
    CredentialPart.IDENTIFIER: (CredentialPart.SECRET,),
    CredentialPart.SECRET: (CredentialPart.IDENTIFIER, CredentialPart.ENDPOINT),
    CredentialPart.ENDPOINT: (CredentialPart.SECRET,),
}


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule that extracts its last capture group, or the full match if it has no groups.

    Matches are leftmost and non-overlapping. Spans that are shorter than ``min_length`` or fail
    ``accepts`` are dropped. The pattern must be valid in both Python and RE2.
    """

    kind: str
    part: CredentialPart
    pattern: str
    min_length: int
    is_weak: bool = True
    accepts: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator["Span"]:
        """Yield the candidate spans that this rule matches in ``text``."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start >= self.min_length and self.accepts(text[start:end]):
                yield Span(start, end, self, match.start())


class Span(NamedTuple):
    """A candidate's code point offsets (end exclusive) and the start offset of its full match."""

    start: int
    end: int
    rule: DetectionRule
    match_start: int


def looks_random(value: str) -> bool:
    """Check for digits, mixed case and Shannon entropy of at least four bits per character."""
    frequencies = [count / len(value) for count in Counter(value).values()]
    has_all_classes = all(
        any(map(predicate, value))
        for predicate in (str.isdigit, str.islower, str.isupper)
    )
    return has_all_classes and -sum(freq * log2(freq) for freq in frequencies) >= 4


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT_PATTERN = f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)"
_ACCOUNT_KEY_PATTERN = (
    "user(?:_?name|_?id)?|login|(?:client|account|app|key)_?id|access_?key"
)
_HOST_PATTERN = rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?:\w+://)?([\w.-]*\w(?::\d+)?)"

RULES = (
    DetectionRule(
        "assign", CredentialPart.SECRET, _SECRET_ASSIGNMENT_PATTERN, 6, is_weak=False
    ),
    DetectionRule(
        "access", CredentialPart.IDENTIFIER, "AKIA[A-Z0-9]+", 20, is_weak=False
    ),
    DetectionRule("hex", CredentialPart.SECRET, "[0-9a-f]{24,}", 24, is_weak=False),
    DetectionRule(
        "account",
        CredentialPart.IDENTIFIER,
        rf"(?i)(?:{_ACCOUNT_KEY_PATTERN}){_ASSIGNMENT_PATTERN}([\w.@-]*\w)",
        3,
    ),
    DetectionRule(
        "url_user", CredentialPart.IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@", 1
    ),
    DetectionRule(
        "url_password", CredentialPart.SECRET, r"://[^\s:/@]*:([^\s/@]+)@", 1
    ),
    DetectionRule(
        "passphrase",
        CredentialPart.SECRET,
        rf"""(?i)(?:\b|_)(?:pwd|pass|passphrase){_ASSIGNMENT_PATTERN}([^\s"';]+)""",
        4,
    ),
    DetectionRule(
        "random",
        CredentialPart.SECRET,
        "[A-Za-z0-9+/_-]{20,}={0,2}",
        20,
        accepts=looks_random,
    ),
    DetectionRule(
        "url", CredentialPart.ENDPOINT, r"""://(?:[^\s/@]*@)?([^\s"'<>@]*[\w/=-])""", 4
    ),
    DetectionRule("host", CredentialPart.ENDPOINT, _HOST_PATTERN, 4),
)

# Matches a blank line, or the line break before a ``[section]`` header or a ``---`` separator.
_SCOPE_END_PATTERN = re.compile(r"\n(?=[ \t]*(?:\[[^\[\]\n]+\][ \t]*|---[ \t]*)?\r?\n)")
_SLICE_BYTES = 1 << 22


def scan_secrets(
    docs: DataFrame,
    reach: int = 200,
    rules: Sequence[DetectionRule] = RULES,
    text: str = "text",
) -> DataFrame:
    """Scan each full text and add a ``secrets`` array, sorted by start offset and then rule order.

    Each finding has a ``kind``, a ``part``, and ``start`` and ``end`` (exclusive) code point
    offsets. It is ``linked`` if a complementary part is within ``reach`` characters in the same
    scope. Null and empty texts have no findings. All rows are preserved, including duplicates, and
    an existing ``secrets`` column is overwritten.

    ``start`` is the offset of the value to redact. ``match_start`` includes any matched prefix,
    such as ``token=``.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        secrets = [[] for _ in range(len(texts))]
        for row_idx, _, findings in _iter_findings(texts, rules, reach):
            for (start, end, rule, match_start), linked in findings:
                secrets[row_idx].append(
                    (rule.kind, rule.part.value, start, end, linked, match_start)
                )
        return [secrets]

    fields = (
        "kind string, part string, start int, end int, linked boolean, match_start int"
    )
    return with_computed_columns(
        docs,
        sanitize_text(text),
        scan_batch,
        f"secrets array<struct<{fields}>>",
        _SLICE_BYTES,
    )


def redact_secrets(
    docs: DataFrame,
    reach: int = 200,
    rules: Sequence[DetectionRule] = RULES,
    mask: str = "[REDACTED]",
    text: str = "text",
) -> DataFrame:
    """Add ``redacted`` (text with findings replaced by ``mask``) and ``n_secrets`` (their count).

    Overlapping or adjacent findings are merged into one mask. Null texts and texts with no findings
    are unchanged. All rows are preserved, including duplicates, and existing output columns are
    overwritten.
    """
    redact_batch = partial(_redact, rules=rules, reach=reach, mask=mask)
    redacted_df = with_computed_columns(
        docs,
        sanitize_text(text),
        redact_batch,
        "redacted string, n_secrets int",
        _SLICE_BYTES,
    )
    return redacted_df.withColumn("redacted", coalesce("redacted", text))


def _redact(
    texts: pa.Array, rules: Sequence[DetectionRule], reach: int, mask: str
) -> Columns:
    redacted = [None] * len(texts)
    counts = [0] * len(texts)
    for row_idx, text, findings in _iter_findings(texts, rules, reach):
        chunks, cursor = [], 0
        for span, _ in findings:
            if span.start > cursor or not chunks:
                chunks += text[cursor : span.start], mask
            cursor = max(cursor, span.end)
        redacted[row_idx], counts[row_idx] = "".join(chunks) + text[cursor:], len(
            findings
        )
    return redacted, counts


def _iter_findings(
    texts: pa.Array, rules: Sequence[DetectionRule], reach: int
) -> Iterator[tuple[int, str, list[tuple[Span, bool]]]]:
    """Yield the row index, text and findings for each row with at least one finding.

    RE2 acts as a fast prefilter; only matching rules are rerun in Python to extract offsets.
    """
    rule_matches = np.array(
        [pc.match_substring_regex(texts, rule.pattern) for rule in rules]
    )
    for row_idx in np.flatnonzero(rule_matches.any(axis=0)):
        text = texts[row_idx].as_py()
        spans = [
            span
            for i in np.flatnonzero(rule_matches[:, row_idx])
            for span in rules[i].spans(text)
        ]
        spans.sort(key=lambda span: span.start)
        candidates = zip(spans, _has_nearby_complement(spans, text, reach), strict=True)
        findings = [
            (span, linked)
            for span, linked in candidates
            if linked or not span.rule.is_weak
        ]
        if findings:
            yield row_idx, text, findings


def _has_nearby_complement(spans: list[Span], text: str, reach: int) -> list[bool]:
    """Flag each span that has a complementary part within ``reach`` characters in its scope.

    ``spans`` must be sorted by start offset. The semi-join uses binary search to avoid enumerating
    pairs in texts with many candidates. Overlapping spans do not count as complements.
    """
    scope_ends = [match.start() for match in _SCOPE_END_PATTERN.finditer(text)]
    scopes = [bisect_right(scope_ends, span.start) for span in spans]
    starts = defaultdict(list)
    ends = defaultdict(list)
    for span, scope in zip(spans, scopes, strict=True):
        starts[scope, span.rule.part].append(span.start)
        ends[scope, span.rule.part].append(span.end)
    for positions in ends.values():
        positions.sort()
    return [
        any(
            _any_in_range(starts[scope, part], span.end, span.end + reach)
            or _any_in_range(ends[scope, part], span.start - reach, span.start)
            for part in _COMPLEMENTS[span.rule.part]
        )
        for span, scope in zip(spans, scopes, strict=True)
    ]


def _any_in_range(sorted_values: list[int], lower: int, upper: int) -> bool:
    return bisect_left(sorted_values, lower) < bisect_right(sorted_values, upper)
