import hashlib
import random
import re

from placegraph.llm import queries
from placegraph.llm.personal_data import (
    BootstrapConfig,
    find_mentions,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    make_edge_case_documents,
    sample,
)
from tests.support.session import executed_plan

# All addresses and numbers in this file are synthetic.
TEXTS = [
    "é😀 a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 300.1.1.1.1 001.02.3.0000255 1.2.3.4@example.org",
    "4111 1111-1111 1111, 4111111111111112 +1 (555) 010-0199. +12345678 +4111111111111 z",
    "1" * 100_000 + " +" + "2 " * 50_000 + "a." * 50_000,
    "a@example.org " * 5000,
]


def find_seed_matches(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value):
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    text = text or ""
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool, "@"),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda v: max(map(int, v.split("."))) <= 255,
            r"\d\.\d",
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card, ""),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
            "",
        ),
    ]
    return [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(
                pattern, text if re.search(prefilter, text) else ""
            )
            if is_valid(match[0])
        ]
        for kind, pattern, is_valid, prefilter in rules
    ]


def test_seed_findings_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"0123456789..  -+@(a_",
        "4111111111111111",
        "1.2.3",
        "+1 555 010",
        "b.c",
        "é",
    ]
    random_texts = ["".join(rng.choices(fragments, k=200)) for _ in range(150)]
    texts = enumerate(TEXTS + random_texts, 1000)
    documents = [
        *sample("documents", "doc_id", "text"),
        *texts,
        (1000, TEXTS[0]),
        *make_edge_case_documents(),
    ]
    expected = []
    for doc_id, text in documents:
        matches = find_seed_matches(text)
        digest = hashlib.sha256(",".join(sum(matches, [])).encode()).hexdigest()
        expected.append((doc_id, *map(len, matches), digest))

    make_documents_df(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data_findings(spark, str(tmp_path)).collect()
    assert row_multiset(row[:-1] for row in rows) == row_multiset(expected)


def test_bootstrapping_learns_patterns_from_seeds_and_finds_new_identifiers(spark):
    texts = [
        *(f"Call me on +1 202 555 01{n:02} today" for n in range(30)),
        # These numbers have no country code, so they can only be detected from context.
        *(f"Call me on 555-01{n:02} today" for n in range(8)),
        # This context never occurs with a seed, so it is learned from numbers found via the first context.
        *(f"Pager: 555-01{n:02}" for n in range(8)),
        "Pager: 555-0777",
        *(f"Order number 7000{n:02} shipped" for n in range(20)),
        *["Order number +1 202 555 0199 shipped"] * 50,
    ]
    documents_df = make_documents_df(spark, enumerate(texts))

    def find_bootstrapped_matches(iterations):
        return {
            (span.kind, texts[row.doc_id][span.start : span.end])
            for row in find_personal_data(
                documents_df, BootstrapConfig(iterations)
            ).collect()
            for span in row.spans
            if not span.seed
        }

    first_iteration_matches = {("phone", f"555-01{n:02}") for n in range(8)}
    assert find_bootstrapped_matches(1) == first_iteration_matches
    assert find_bootstrapped_matches(2) == first_iteration_matches | {
        ("phone", "555-0777")
    }
    assert not re.search(
        "EvalPython|InArrow|InPandas", executed_plan(find_mentions(documents_df))
    )


def test_empty_table_has_no_personal_data(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_redaction_masks_only_seed_and_bootstrapped_matches(spark):
    seed_docs = [(n, f"é ring me on +1 202 555 01{n:02}") for n in range(12)]
    other_docs = [(20, "so ring me on 555-0199 😀"), (21, "Write to ada@example.org.")]
    documents_df = make_documents_df(
        spark, [*seed_docs, *other_docs, *make_edge_case_documents()]
    )
    redacted_df = redact_personal_data(documents_df, BootstrapConfig(iterations=1))
    assert redacted_df.dtypes == documents_df.dtypes
    assert row_multiset(row[:2] for row in redacted_df.collect()) == row_multiset(
        [
            *((n, "é ring me on [PHONE]") for n, _ in seed_docs),
            (20, "so ring me on [PHONE] 😀"),
            (21, "Write to [EMAIL]."),
            *make_edge_case_documents(),
        ]
    )
