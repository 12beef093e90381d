import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from skyledger.llm.queries import secret_scan
from skyledger.llm.secrets import BASE_KINDS, find_secrets, redact, secrets_by_document
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus, sort_rows

# All credentials in this module are fake.
ACCESS_KEY = "AKIA" + "Q7ZX2MB4TR8WN5KD"
OWN_KEY = "AKIA" + "J3VH9PC6LG1YS0UF"
HEX = "9f3a7c1e5b2d8046fa17c3e9"
OPAQUE = "x7Kq2Vn9Zp4Lm8Rt3Ws6"
PASSWORD = "correcthorsebattery9"

PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def find_base_spans(text):
    matches = [
        (match.start(1), rank, match.end(1), kind)
        for rank, (kind, (pattern, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def hash_base_spans(spans):
    return sha256(
        ",".join(
            span for span in spans.split(",") if span.startswith(BASE_KINDS)
        ).encode()
    ).hexdigest()


def scan_for_secrets(documents):
    return find_secrets(documents, owner=F.col("source"), repository=F.col("lang"))


def test_base_spans_match_reference_regexes(spark):
    rng = Random(0)
    parts = [
        "token",
        "API_key",
        "paſſword",
        "=",
        " = ",
        ":",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "AKIA",
        ACCESS_KEY,
    ]
    parts += [HEX, HEX[:23], ACCESS_KEY[:19], "token=token = abcdefgh"]
    rows = [(n, "".join(rng.choices(parts, k=14))) for n in range(300)] + EDGE_CASE_ROWS
    rows += [
        (7, f"é secret: {HEX} " * 3000),
        (None, f"passwd={HEX}"),
        (None, f"passwd={HEX}"),
    ]
    result = secrets_by_document(scan_for_secrets(make_corpus(spark, rows))).collect()
    actual = [
        (
            row.doc_id,
            [(s.kind, s.start, s.end) for s in row.secrets if s.kind in BASE_KINDS],
        )
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_base_spans(text)) for doc_id, text in rows
    )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        (f'token = "{HEX}"', (1, 0, 1), "assign:0:33,hex:9:33"),
        (
            f"😀 API_Key': {ACCESS_KEY} é passwd=abcdef",
            (2, 1, 0),
            "assign:2:32,access:12:32,assign:35:48",
        ),
        ("token=short my_secret:  abcdef", (1, 0, 0), "assign:15:30"),
        (f"{HEX}apikey=abcdef", (1, 0, 1), "hex:0:25,opaque:0:31,assign:24:37"),
        (
            "token=abcdef ftp://app:Tr0ub4dor!x@db.example",
            (1, 0, 0),
            "assign:0:12,url_password:23:34",
        ),
        ("password = short", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    make_corpus(spark, [(n, case[0]) for n, case in enumerate(cases)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = secret_scan(spark, str(tmp_path)).select(
        "doc_id", "n_assign", "n_access", "n_hex", "spans", "base_sha256"
    )
    assert sort_rows(report.collect()) == [
        (n, *counts, spans, hash_base_spans(spans))
        for n, (_, counts, spans) in enumerate(cases)
    ]


def test_ownership_distinguishes_copied_examples_from_live_credentials(spark):
    rows = [
        (n, f"{ACCESS_KEY} and {OPAQUE[::-1]}", f"repo{n}", ["ana", "ben", None][n % 3])
        for n in range(5)
    ]
    rows += [
        (10 + n, f"{OWN_KEY} and {OPAQUE}", f"repo{n % 6}", "ana") for n in range(40)
    ]
    rows += [
        (60, f"password={PASSWORD}", "app", "ben"),
        (61, f"log in with {PASSWORD}.", "notes", "ben"),
        (62, "api_key = YOUR_KEY_HERE", "docs", "ben"),
        (63, "postgres://app:Tr0ub4dor!x@db.example/main", "app", "ben"),
        (
            64,
            "see /articles/2024/some-long-title-here and user_name_0123456",
            "app",
            "ben",
        ),
    ]
    findings = scan_for_secrets(make_corpus(spark, rows)).filter(
        F.col("doc_id").isin(0, 10, *range(60, 65))
    )
    assert sort_rows(
        findings.select(
            "doc_id", "kind", "n_owners", "n_repositories", "verdict"
        ).collect()
    ) == [
        (0, "access", 3, 5, "copied"),
        (0, "opaque", 3, 5, "copied"),
        (10, "access", 1, 6, "live"),
        (10, "opaque", 1, 6, "live"),
        (60, "assign", 1, 2, "live"),
        (61, "opaque", 1, 2, "live"),
        (62, "assign", 1, 1, "placeholder"),
        (63, "url_password", 1, 1, "live"),
        (64, None, None, None, None),
    ]


def test_copied_loose_matches_are_reported_and_redacted_if_they_look_random(spark):
    template = "postgres://app:{}@db.example {} -----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----"
    template += " ftp://app:changeme@db.example /articles/2024/some-long-title-here"
    text = template.format(
        "Tr0ub4dor!x", OPAQUE, "MIIEvQIBADANBg\nkqhkiG9w0BAQEF\nAASCBKcwggSjAg"
    )
    documents = make_corpus(
        spark, [(n, text, f"repo{n}", f"owner{n % 3}") for n in range(5)]
    )
    findings = scan_for_secrets(documents)
    assert sort_rows(
        findings.select("doc_id", "kind", "verdict").collect()
    ) == sort_rows(
        (n, kind, "copied")
        for n in range(5)
        for kind in ("url_password", "opaque", "private_key")
    )
    assert [row.text for row in redact(documents, findings).collect()] == [
        template.format(*["<EXAMPLE_SECRET>"] * 3)
    ] * 5


def test_redaction_replaces_exactly_the_secrets(spark):
    filler = "😀 ü " * 700
    cases = [
        (1, f'token = "{HEX}" é {OWN_KEY}', 'token = "<SECRET>" é <SECRET>'),
        (1, "another text under that id", "another text under that id"),
        (None, f"secret=xx{HEX}yy!", "secret=<SECRET>!"),
        (None, f"secret=xx{HEX}yy!", "secret=<SECRET>!"),
        (2, f"{HEX} {filler}" * 50, f"<SECRET> {filler}" * 50),
        (3, "password: changeme", "password: <PLACEHOLDER>"),
        (4, None, None),
        (5, "", ""),
    ]
    documents = make_corpus(spark, [case[:2] for case in cases])
    redacted = redact(documents, scan_for_secrets(documents))
    assert redacted.columns == documents.columns
    assert sort_rows(redacted.select("doc_id", "text", "edits").collect()) == sort_rows(
        (doc_id, expected, "extra") for doc_id, _, expected in cases
    )


def test_empty_table_has_no_secrets(spark):
    assert secrets_by_document(scan_for_secrets(make_corpus(spark, []))).collect() == []
