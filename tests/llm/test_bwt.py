import os
import tempfile

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from placegraph.llm.arrays import to_byte_buffers
from placegraph.llm.bwt import MAX_LCP, build_index, pass_files


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00é", max_size=14), min_size=1, max_size=9),
    st.integers(1, 40),
)
@example(["a" * 300, "a" * 280], 200)
def test_index_matches_naive_suffix_sort(texts, chunk_cells):
    strings = [text.encode() for text in texts]
    suffixes = sorted(
        (string[start:], string_id, string[start - 1] + 1 if start else 0)
        for string_id, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    with tempfile.TemporaryDirectory() as shared:
        with pass_files(f"file://{shared}/columns") as files:
            index = build_index(*to_byte_buffers(pa.array(texts)), files, chunk_cells)
        assert not os.listdir(shared)

    assert list(zip(index.lengths, index.strings, index.bwt, strict=True)) == [
        (len(suffix), string_id, symbol) for suffix, string_id, symbol in suffixes
    ]
    shared = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert index.lcp.tolist() == [0, *(min(length, MAX_LCP) for length in shared)]
