"""Secret scanning that links the parts of a credential: identifier, secret and endpoint.

Strong patterns are reported on their own. Weak ones, such as a user name, a host or a
random-looking string, are mostly harmless and are reported only if linked to a complementary part.

Each secret has an interval that extends to its neighbouring secrets or to the ends of its scope.
Identifiers and endpoints are range-joined to these intervals, so each matches at most two secrets.
"""

import re
from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from pulsegrid.llm.documents import rowwise_arrow_udf, stored, text_or_empty

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialRule(NamedTuple):
    """A detection rule for one kind of credential part.

    A match is accepted if its last group, or the whole match if there are no groups, has at least
    ``min_length`` characters. Every match contains one of the ``cues``, so they serve as a
    prefilter: the regex is skipped for texts that contain none of them.
    """

    name: str
    role: str
    weak: bool
    pattern: str
    cues: tuple[str, ...] = ("",)
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;]+)"""
_ASSIGNMENT_OPERATORS = (":", "=")

CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        False,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_OPERATORS,
        min_length=6,
    ),
    CredentialRule("access", IDENTIFIER, False, r"AKIA[A-Z0-9]{16,}", ("AKIA",)),
    CredentialRule("hex", SECRET, False, r"[0-9a-f]{24,}"),
    CredentialRule(
        "session_access", IDENTIFIER, True, r"\bASIA[A-Z0-9]{16}\b", ("ASIA",)
    ),
    CredentialRule(
        "account",
        IDENTIFIER,
        True,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:user|client|app|key|account)[_ ]?s?id)"
        rf"{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "passphrase",
        SECRET,
        True,
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|secret|key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        _ASSIGNMENT_OPERATORS,
        min_length=4,
    ),
    CredentialRule(
        "url_login", SECRET, True, r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)", ("://",)
    ),
    CredentialRule(
        "random",
        SECRET,
        True,
        r"(?<![\w+/-])(?=[\w+/-]{32})(?=[\w+/-]*\d)(?=[\w+/-]*[A-Z])(?=[\w+/-]*[a-z])[\w+/-]+=*",
    ),
    CredentialRule(
        "url",
        ENDPOINT,
        True,
        r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>,;]*[\w/]""",
        ("://",),
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        True,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "socket", ENDPOINT, True, r"\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b", (":",)
    ),
)

# A scope ends at a blank line, a section header such as [prod], or a --- separator.
_SCOPE_END_PATTERN = r"\n[ \t\r]*(?=\n|\[[^\]\n]+\]|---)"
_PARTS_SCHEMA = "array<struct<start: int, rank: int, end: int, scope: int>>"
# Range join bin size. Intervals are joined on the bins they overlap, not on their whole scope.
_CHUNK_CHARS = 512


def scan_secrets(
    docs: DataFrame, rules: tuple[CredentialRule, ...] = CREDENTIAL_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start, then by order in ``rules``.

    A finding has ``kind``, ``role``, ``start`` and ``end`` in code points (end exclusive), ``weak``
    and ``linked``. A secret is linked to each identifier or endpoint that starts in its interval.
    ``partner`` is the ``start``, ``end`` and ``kind`` of the nearest linked part (the earlier one
    on a tie), and ``distance`` is the number of characters between the two. Weak parts are reported
    only if linked. Links have no maximum distance; filter on ``distance`` to be stricter.

    Each row is scanned in full and independently, so null ids and duplicate rows are preserved and
    never linked to each other. Null and empty texts have no findings. Other columns are ignored.
    Empty input gives an empty result.
    """
    find_parts_udf = rowwise_arrow_udf(
        lambda text: _find_parts(text, rules), _PARTS_SCHEMA
    )
    scanned_df = docs.select("doc_id", find_parts_udf(text_or_empty()).alias("parts"))
    scanned_df = stored(
        scanned_df.withColumn("row", monotonically_increasing_id()), "secret-parts"
    )
    rank = col("rank")
    parts_df = scanned_df.select("row", inline("parts")).withColumns(
        {
            "kind": lit([rule.name for rule in rules])[rank],
            "role": lit([rule.role for rule in rules])[rank],
            "weak": lit([rule.weak for rule in rules])[rank],
        }
    )
    link_columns = (
        col("link.partner").dropFields("rank").alias("partner"),
        "link.distance",
    )
    finding = struct(
        "start", "rank", "end", "kind", "role", "weak", "linked", *link_columns
    )
    sorted_findings = sort_array(collect_list(finding))
    findings_df = (
        parts_df.join(_nearest_links(parts_df), ["row", "start", "rank"], "left")
        .withColumn("linked", isnotnull("link"))
        .where("linked OR NOT weak")
        .groupBy("row")
        .agg(
            transform(sorted_findings, lambda x: x.dropFields("rank")).alias("findings")
        )
    )
    return scanned_df.join(findings_df, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _nearest_links(parts_df: DataFrame) -> DataFrame:
    """Return each linked part's nearest partner and its distance as a ``link`` struct."""
    scope_window = Window.partitionBy("row", "scope")
    is_secret = col("role") == SECRET
    ordered_window = scope_window.orderBy("start", "rank")
    part = struct("start", "rank", "end", "kind")
    bins_expr = f"explode(sequence(low DIV {_CHUNK_CHARS}, high DIV {_CHUNK_CHARS}))"
    intervals_df = (
        parts_df.withColumns(
            {
                "low": F.min("start").over(scope_window),
                "high": F.max("start").over(scope_window),
            }
        )
        .where(is_secret)
        .select(
            "row",
            part.alias("secret"),
            coalesce(lag("start").over(ordered_window), "low").alias("low"),
            coalesce(lead("start").over(ordered_window) - 1, "high").alias("high"),
        )
        .withColumn("stretch", expr(bins_expr))
    )
    non_secrets_df = parts_df.where(~is_secret).select(
        "row", part.alias("other"), expr(f"start DIV {_CHUNK_CHARS} AS stretch")
    )
    return (
        intervals_df.join(non_secrets_df, ["row", "stretch"])
        .where("other.start BETWEEN low AND high")
        .selectExpr(
            "row",
            "greatest(secret.start - other.end, other.start - secret.end, 0) AS distance",
            "stack(2, secret, other, other, secret) AS (own, partner)",
        )
        .groupBy("row", "own.start", "own.rank")
        .agg(F.min(struct("distance", "partner")).alias("link"))
    )


def _find_parts(
    text: str, rules: tuple[CredentialRule, ...]
) -> list[tuple[int, int, int, int]]:
    """Return (start, rule index, end, scope) for each part, skipping duplicate weak matches."""
    parts, seen = [], set()
    for rank, rule in enumerate(rules):
        if not any(cue in text for cue in rule.cues):
            continue
        for match in re.finditer(rule.pattern, text, re.ASCII):
            is_duplicate = rule.weak and (rule.role, match.end()) in seen
            if len(match[match.re.groups]) >= rule.min_length and not is_duplicate:
                seen.add((rule.role, match.end()))
                parts.append((match.start(), rank, match.end()))
    scope_ends = (
        [match.end() for match in re.finditer(_SCOPE_END_PATTERN, text)]
        if parts
        else []
    )
    return [
        (start, rank, end, bisect_right(scope_ends, start))
        for start, rank, end in parts
    ]
