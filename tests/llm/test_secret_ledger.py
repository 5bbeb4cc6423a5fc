import hashlib
import re

from placegraph.llm import queries
from placegraph.llm.secret_ledger import BASE_RULES, RULES, Ledger, Rule
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    make_edge_case_documents,
    sample,
)
from tests.support.tables import sample_dir

# All credentials in this file are synthetic.
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HEX_KEY = "0123456789abcdef" * 2
TEXTS = [
    f"é😀 PassWord = 'hunter22' and {ACCESS_KEY}, {ACCESS_KEY[:-1]} {HEX_KEY[:23]} {HEX_KEY[:24]}",
    f'api_key":"{HEX_KEY}" apikey=short token=token = swallowed ſecret=unicodes',
    "f" * 200_000,
]


def find_base_secrets(text):
    assignment_pattern = (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, lambda match: len(match[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in filter(is_valid, re.finditer(pattern, text or "", re.ASCII))
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_findings_match_reference_regex_search(spark, tmp_path):
    documents = [*enumerate(TEXTS * 2), *make_edge_case_documents()]
    rows = (
        Ledger(spark, str(tmp_path), BASE_RULES)
        .scan(make_documents_df(spark, documents))
        .collect()
    )
    actual = ((row.doc_id, tuple(map(tuple, row.secrets))) for row in rows)
    assert row_multiset(actual) == row_multiset(
        (doc_id, find_base_secrets(text)) for doc_id, text in documents
    )
    assert {row.digest for row in rows} == {"digest"}


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    def make_history_df(*versions):
        return spark.createDataFrame(versions, "path string, commit int, text string")

    initial_versions = [
        ("a", 1, ACCESS_KEY),
        ("b", 1, ACCESS_KEY),
        ("a", 2, "pin 1234"),
    ]
    ledger = Ledger(spark, str(tmp_path))
    assert ledger.update(make_history_df(*initial_versions)) == 2 * len(RULES)
    assert ledger.update(make_history_df(*initial_versions)) == 0
    full_history_df = make_history_df(
        *initial_versions, ("c", 3, ACCESS_KEY), ("b", 3, HEX_KEY)
    )
    (tmp_path / "scan-interrupted").mkdir()
    assert ledger.update(full_history_df) == len(RULES)

    revised_ledger = Ledger(
        spark, str(tmp_path), [BASE_RULES[1], Rule("hex", r"pin [0-9]+")]
    )
    assert revised_ledger.update(full_history_df) == 3
    rows = revised_ledger.scan(full_history_df).collect()
    assert {(row.path, row.commit): list(map(tuple, row.secrets)) for row in rows} == {
        ("a", 1): [("access", 0, 20)],
        ("b", 1): [("access", 0, 20)],
        ("c", 3): [("access", 0, 20)],
        ("a", 2): [("hex", 0, 8)],
        ("b", 3): [],
    }


def test_redaction_masks_all_secret_formats_and_preserves_other_text(spark, tmp_path):
    secrets = [
        f"token={HEX_KEY}",
        "ghp_" + "Example0" * 5,
        "xoxb-" + "0-example" * 3,
        "sk_live_" + "Example0" * 3,
        "AIza" + "Example" * 5,
        "eyJexample00.eyJexample00.example00",
        "://user:example@",
        "-----BEGIN RSA PRIVATE KEY-----\nRXhhbXBsZQ==\n",
    ]
    documents_df = make_documents_df(
        spark,
        [
            *((n, f"é {s} z") for n, s in enumerate(secrets)),
            *make_edge_case_documents(),
        ],
    )
    redacted_df = Ledger(spark, str(tmp_path)).redact(documents_df)
    assert redacted_df.columns == documents_df.columns
    expected = [
        *((n, "é [REDACTED] z") for n in range(len(secrets))),
        *make_edge_case_documents(),
    ]
    assert row_multiset(row[:2] for row in redacted_df.collect()) == row_multiset(
        expected
    )


def test_empty_table_has_no_findings(spark, tmp_path):
    assert (
        Ledger(spark, str(tmp_path)).scan(make_documents_df(spark, [])).collect() == []
    )


def test_report_matches_reference_regex_search_on_sample_data(spark):
    expected = []
    for doc_id, text in sample("documents", "doc_id", "text", size="sf0.01"):
        spans = find_base_secrets(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert row_multiset(
        queries.secret_findings(spark, sample_dir("sf0.01")).collect()
    ) == row_multiset(expected)
