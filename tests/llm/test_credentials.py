"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import random
import re

from pulsegrid.llm.credentials import SECRET, CredentialRule, scan_secrets
from pulsegrid.llm.queries import secret_findings
from pulsegrid.sources.tables import write_table
from tests.llm.corpus import collect_by_doc_id, make_documents

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "MadeUp/0" * 5
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def plain_spans(text):
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_PATTERNS.items())
        for match in filter(is_valid, re.finditer(pattern, text))
    )
    return [span for _, _, span in matches]


def test_strong_patterns_match_reference_regex_search(spark, tmp_path):
    fragments = (
        "Token,API_KEY,paſſword,=,: ,', ,\n,🙂,AKIA,0123456789,abcdef,ABCDEF,x".split(
            ","
        )
    )
    texts = [
        "".join(random.Random(seed).choices(fragments, k=300)) for seed in range(80)
    ]
    write_table(make_documents(spark, texts), str(tmp_path), "documents")
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, map(plain_spans, texts), strict=True):
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in REFERENCE_PATTERNS)


def test_weak_matches_require_complementary_match_in_scope(spark):
    cases = {
        RANDOM_KEY: [],
        f"{ACCESS_ID}\n{RANDOM_KEY}": ["access", "random"],
        f"{ACCESS_ID}{' ' * 200}{RANDOM_KEY}": ["access", "random"],
        f"{RANDOM_KEY}{' ' * 201}{ACCESS_ID}": ["random", "access"],
        f"{ACCESS_ID}\n\n{RANDOM_KEY}": ["access"],
        "[a]\nuser=kim\n[b]\npwd=made-up": [],
        "user=kim host=db.example.com": [],
        f"pwd=made-up {RANDOM_KEY}": [],
        "user=kim host=db.example.com pwd=made-up": ["account", "host", "passphrase"],
        "see https://example.com/docs": [],
        "postgres://kim:made-up@db.example.com/shop": ["url", "url_login"],
        "10.0.0.1:5432 password=made-up": ["socket", "assign"],
    }
    assert collect_by_doc_id(
        scan_secrets(make_documents(spark, cases)), "findings.kind"
    ) == list(cases.values())


def test_matches_link_within_long_section_but_not_across_sections(spark):
    # Synthetic configuration file.
    settings = "retries = 3\n" * 500
    texts = [f"[a]\nuser=kim\n{settings}pwd=made-up\n[b]\npin=0000", "pwd=made-up"]
    actual = collect_by_doc_id(
        scan_secrets(make_documents(spark, texts)), "findings.kind"
    )
    assert actual == [["account", "passphrase"], []]


def test_matches_link_to_own_secret_without_crossing_another(spark):
    text = "user=kim pwd=made-up-1        user=lee pwd=made-up-2 pin=0000"
    (findings,) = collect_by_doc_id(
        scan_secrets(make_documents(spark, [text])), "findings"
    )
    assert [
        (text[f.start : f.end], text[slice(*f.partner[:2])], f.distance)
        for f in findings
    ] == [
        ("user=kim", "pwd=made-up-1", 1),
        ("pwd=made-up-1", "user=kim", 1),
        ("user=lee", "pwd=made-up-2", 1),
        ("pwd=made-up-2", "user=lee", 1),
    ]


def test_links_match_brute_force(spark):
    rules = CredentialRule("s", SECRET, True, "s"), CredentialRule(
        "i", "identifier", True, "i"
    )
    fragments = ["s", "i", ".", "." * 300, "\n\n"]
    weights = [4, 4, 4, 4, 1]
    texts = [
        "".join(random.Random(seed).choices(fragments, weights, k=seed))
        for seed in range(60)
    ]

    def reference_links(text):
        match_positions = [pos for pos, char in enumerate(text) if char in "si"]
        for current in match_positions:
            gaps = {
                other: text[min(current, other) + 1 : max(current, other)]
                for other in match_positions
            }
            candidates = [
                (len(gap), other)
                for other, gap in gaps.items()
                if text[other] != text[current] and "s" not in gap and "\n" not in gap
            ]
            yield from [(current, *min(candidates))] if candidates else []

    actual = scan_secrets(make_documents(spark, texts), rules)
    links_expr = (
        "transform(findings, f -> (f.start, f.distance, f.partner.start AS other))"
    )
    assert collect_by_doc_id(actual, links_expr) == [
        list(reference_links(text)) for text in texts
    ]
