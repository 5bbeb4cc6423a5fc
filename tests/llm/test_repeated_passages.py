import hashlib
import re

import pytest

from placegraph.llm import queries
from placegraph.llm.repeated_passages import remove_repeats
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sample,
)


def brute_force_deduplicate_passages(documents, window):
    """Yield the ID, size in bytes, removed spans and retained bytes for each document."""
    seen = set()
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\x01" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"\x01+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@pytest.mark.parametrize("window", [100, 20])
def test_deduplication_matches_brute_force_with_many_blocks_and_skewed_anchors(
    spark, window
):
    passage = generate_text(1, 60)
    phrase = generate_text(2, 60)[: window * 3 // 4]
    ascii_passage = passage.encode("ascii", "ignore").decode()
    documents = [
        *(
            (n, f"{generate_text(n, 25)}{phrase}{generate_text(-n - 500, 25)}")
            for n in range(100, 500)
        ),
        *(
            (n, generate_text(n, 9) + passage + generate_text(n + 50, 9))
            for n in range(10, 20)
        ),
        (1, ascii_passage[: 2 * window]),
        (2, ascii_passage[: window - 1]),
        (3, ascii_passage[:window]),
        (4, ascii_passage[window : 2 * window] + ascii_passage[:window]),
        (5, generate_text(5, 40) * 3),
        (6, "ab" * 200),
        (7, generate_text(7, 60)[: window // 2]),
        (8, generate_text(7, 60)[window // 2 : window]),
        (9, generate_text(7, 60)[:window]),
        *(row for row in make_edge_case_documents() if window == 100 or row[0] != 9006),
    ]
    rows = remove_repeats(
        make_documents_df(spark, documents), window, 150, block_bytes=40_000
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    ]
    assert row_multiset(actual) == row_multiset(
        brute_force_deduplicate_passages(documents, window)
    )


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    expected = (
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_deduplicate_passages(
            sample("documents", "doc_id", "text"), 100
        )
    )
    assert row_multiset(
        queries.repeated_passages(spark, small_dir).collect()
    ) == row_multiset(expected)


def test_handles_empty_table_and_rejects_invalid_window(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="window"):
        remove_repeats(make_documents_df(spark, []), window=256)
