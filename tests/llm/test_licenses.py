import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placegraph.llm import queries
from placegraph.llm.license_markup import Automaton, read_templates
from placegraph.llm.license_texts import TEMPLATES
from placegraph.llm.licenses import scan_licenses
from placegraph.llm.words import hash_words
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sample,
)

NESTED_OPTIONAL_AUTOMATON = Automaton(
    "a b <<beginOptional>> c <<beginOptional>> a <<endOptional>> <<endOptional>> "
    '<<var;name="x";words=1-2>> <<var;name="y";match="b b|c">> <<beginOptional>> a <<endOptional>>'
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abc", max_size=8))
def test_automaton_matches_equivalent_regex(suffix):
    letters = "ab" + suffix
    lengths = (n for n in range(11) if re.fullmatch("ab(ca?)?..?(bb|c)a?", letters[:n]))
    assert NESTED_OPTIONAL_AUTOMATON.longest_match(hash_words(letters)) == min(
        max(lengths, default=0), len(letters)
    )


@pytest.mark.parametrize(
    "markup",
    [
        "a",
        "a b <<beginOptional>> c",
        "a b <<endOptional>>",
        'a <<var;name="x";words=1-2>> b',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template"):
        Automaton(markup)


def test_replaceable_regions_may_vary_but_mandatory_wording_may_not(spark):
    def render_template(label):
        markup = next(markup for name, markup in TEMPLATES if name == label)
        markup = re.sub('<<var;name="holder".*?>>', "The Made-Up Company", markup)
        return re.sub("<<.*?>>", "", markup)

    cases = [
        (render_template("mit").replace('"', "”").replace("\n", "\n// "), {"mit"}),
        (render_template("mit").replace("(including the next paragraph)", ""), {"mit"}),
        (render_template("mit").replace("free of charge", "for a fee"), set()),
        (render_template("mit")[:-30], set()),
        (render_template("bsd-2-clause"), {"bsd-2-clause"}),
        (generate_text(1, 90_000) + render_template("bsd-3-clause"), {"bsd-3-clause"}),
        ("Licensed under CC BY-NC-SA 4.0.", {"cc-by-nc-sa-4.0"}),
        (
            "It is licensed under the GNU General Public License, version 3.",
            {"gpl-3.0"},
        ),
        ("We considered the Apache License.", set()),
        ("All", set()),
        ("rights reserved", set()),
    ]
    rows = sorted(
        scan_licenses(
            make_documents_df(spark, enumerate(text for text, _ in cases))
        ).collect()
    )
    assert [{match.label for match in row.licenses} for row in rows] == [
        c[1] for c in cases
    ]
    assert [row.score for row in rows[-4:]] == [1, 0.5, 0, 0]
    [notice] = rows[7].licenses
    assert (notice.word, cases[7][0][notice.start : notice.end]) == (
        2,
        cases[7][0][6:-1],
    )


def test_report_matches_reference_phrase_search(spark, tmp_path):
    phrases = {
        "mit": b"mit license",
        "apache": b"apache license",
        "gpl": b"general public license",
    }
    documents = [
        *sample("documents", "doc_id", "text"),
        (
            -1,
            "MIT_license, mit\nLicense émit license “MIT License” General-Public-License apache",
        ),
        *make_edge_case_documents(),
    ]
    expected = []
    for doc_id, text in documents:
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        label_by_offset = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        labels = ",".join(sorted({*label_by_offset.values()}))
        expected.append(
            (doc_id, len(words), len(label_by_offset), *offset_bounds, labels)
        )

    make_documents_df(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.license_findings(spark, str(tmp_path)).collect()
    assert row_multiset(row[:6] for row in rows) == row_multiset(expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in rows
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "expression", [r"ab?|c", r"(?:a|b\s+c)(\sa)?", r"((a|b)c?)?", r"a\s*b"]
)
def test_expanded_region_accepts_same_text_as_its_regex(expression):
    automaton = Automaton(f'x y <<var;name="n";original="a";match="{expression}">> z')
    for letters in product("abc ", repeat=5):
        words = "".join(letters).split()
        accepted = automaton.longest_match(hash_words(["x", "y", *words, "z"])) > 0
        assert accepted == bool(re.fullmatch(expression, " ".join(words)))


def test_reads_spdx_templates_from_directory(spark, tmp_path):
    # This license is synthetic test data.
    (tmp_path / "Tea-1.0.template.txt").write_text(
        '<<beginOptional;name="title">>Tea License<<endOptional>>\n'
        '<<var;name="copyright";original="Copyright <year> <owner>";match=".{0,5000}">>\n'
        'You may brew this <<var;name="work";original="work";match="works?|software">> if\n'
        '<<var;name="bullet";original="1.";match=".{0,10}">> you thank\n'
        '<<var;name="owner";original="the owner";match=".+">> in writing.'
    )
    grant = "You may brew this software if (a) you thank Made-Up Ltd. in writing"
    texts = [
        f"Tea License\nCopyright 2001 Nobody\n{grant}.",
        grant.replace("software", "song"),
        grant.replace("(a)", "and only if"),
        grant.replace("thank", "pay"),
    ]
    templates = read_templates(str(tmp_path))
    first_row, *other_rows = sorted(
        scan_licenses(make_documents_df(spark, enumerate(texts)), templates).collect()
    )
    assert [(m.label, texts[0][m.start : m.end]) for m in first_row.licenses] == [
        ("tea-1.0", grant)
    ]
    assert [row.licenses for row in other_rows] == [[], [], []]
