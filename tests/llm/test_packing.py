import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from placegraph.llm.packing import (
    pack_best_fit,
    measure_documents,
    pack,
    build_sequences,
    training_sequences,
)
from placegraph.llm.tokens import token_ids, word_tokens
from tests.llm.support import (
    row_multiset,
    write_byte_vocabulary,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

ITEM_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"


def assert_valid_packing(rows, capacity, max_per_source):
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.bin_offset, row.n_tokens)):
        assert row.bin_offset == sum(chunk.n_tokens for chunk in bins[row.bin_id])
        bins[row.bin_id].append(row)
    for chunks in bins.values():
        assert (
            sum(chunk.n_tokens for chunk in chunks) == chunks[0].bin_tokens <= capacity
        )
        for column, limit in (("source", max_per_source), ("cluster", 1)):
            counts = Counter(
                chunk[column] for chunk in chunks if chunk[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return len(bins)


def test_best_fit_skips_tighter_bins_that_violate_constraints():
    sizes = [8, 7, 6, 5, 2]
    sources = ["a", "b", "c", "d", "a"]
    clusters = [0, 1, 2, 3, 1]
    bins, offsets = pack_best_fit(sizes, sources, clusters, capacity=10, per_source=2)
    assert (bins[-1], offsets[-1]) == (bins[0], 8)
    bins, offsets = pack_best_fit(
        sizes + [10] * 3, sources + [None] * 3, clusters + [None] * 3, 10, 1
    )
    assert (bins[4], offsets[4]) == (bins[2], 6)


def test_packing_is_valid_and_efficient_with_skewed_sources(spark):
    rng = random.Random(0)
    items = [
        (
            n,
            "hot" if n % 3 == 0 else f"s{n % 17}",
            n % 900,
            int(rng.lognormvariate(4.5, 1)) + 1,
        )
        for n in range(6000)
    ]
    rows = pack(
        spark.createDataFrame(items, ITEM_SCHEMA), capacity=512, shard_size=1500
    ).collect()
    num_bins = assert_valid_packing(rows, 512, 2)
    packed_tokens = Counter()
    for row in sorted(rows, key=lambda row: row.piece):
        assert row.token_start == packed_tokens[row.doc_id] == 512 * row.piece
        packed_tokens[row.doc_id] += row.n_tokens
    assert packed_tokens == {doc_id: length for doc_id, _, _, length in items}
    assert packed_tokens.total() / (512 * num_bins) > 0.98


def test_duplicates_never_share_a_bin_and_invalid_lengths_count_as_zero(spark):
    items = [
        *((n, None, 7, 1) for n in range(300)),
        (None, None, None, None),
        (1, "a", None, -5),
    ]
    rows = pack(
        spark.createDataFrame(items, ITEM_SCHEMA), capacity=8, shard_size=100
    ).collect()
    assert assert_valid_packing(rows, 8, 2) == 300
    assert Counter(row.n_tokens for row in rows) == {1: 300, 0: 2}


def test_edge_case_documents_are_packed_without_token_loss(spark):
    documents = [*make_edge_case_documents(), (1, "Same  words"), (2, "same\nWORDS")]
    rows = pack(measure_documents(make_documents_df(spark, documents))).collect()
    assert_valid_packing(rows, 2048, 2)
    expected = sum(len((text or "").encode().split()) + 1 for _, text in documents)
    assert sum(row.n_tokens for row in rows) == expected
    assert len({row.cluster for row in rows if row.doc_id in (1, 2)}) == 1
    assert pack(measure_documents(make_documents_df(spark, []))).collect() == []


def test_documents_round_trip_through_sequences(spark):
    documents = [(n, generate_text(n, 7 * n)) for n in range(20)]
    documents_df = make_documents_df(spark, documents)
    placements_df = pack(measure_documents(documents_df), capacity=50)
    bins = dict(build_sequences(documents_df, placements_df, end="$").collect())
    restored = defaultdict(list)
    for row in sorted(placements_df.collect(), key=lambda row: row.piece):
        restored[row.doc_id] += bins[row.bin_id][
            row.bin_offset : row.bin_offset + row.n_tokens
        ]
    assert row_multiset(restored.values()) == row_multiset(
        [*text.split(), "$"] for _, text in documents
    )


def test_token_id_sequences_contain_every_document_chunk(spark, tmp_path):
    vocabulary_path = write_byte_vocabulary(tmp_path)
    capacity = 1000
    documents = [*make_edge_case_documents(), (1, "no <|endoftext|> here")]
    rows = training_sequences(
        make_documents_df(spark, documents), token_ids(vocabulary_path), capacity
    ).collect()
    assert all(sum(row.lengths) == len(row.tokens) <= capacity for row in rows)
    actual = [
        (doc_id, *row.tokens[end - length : end])
        for row in rows
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        )
    ]

    tokenizer = Tokenizer.from_file(vocabulary_path)
    expected = []
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = True
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "").ids, 256]
        assert len(ids) == len((text or "").encode()) + 1
        expected += [
            (doc_id, *ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
    assert row_multiset(actual) == row_multiset(expected)
    assert (
        training_sequences(make_documents_df(spark, []), word_tokens()).collect() == []
    )


def test_rejects_vocabulary_without_end_token(tmp_path):
    with pytest.raises(ValueError, match="no token"):
        token_ids(write_byte_vocabulary(tmp_path), end="</s>")
