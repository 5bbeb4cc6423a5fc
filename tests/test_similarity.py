"""Check that the partition count scales with text volume to keep task size bounded."""

import random

from placegraph.operators import similarity
from tests.support.tables import assert_same_rows, create_dataframe

SHOW_SCHEMA = {
    "id": "string",
    "town_id": "bigint",
    "title": "string",
    "description": "string",
}


def test_words_per_task_bounds_partition_size(spark, monkeypatch):
    # Synthetic vocabulary and show titles.
    rng = random.Random(1)
    vocabulary = [a + b for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    show_rows = [
        (f"s{n}", n % 20, " ".join(rng.choices(vocabulary, k=20))) for n in range(240)
    ]
    shows_df = create_dataframe(spark, SHOW_SCHEMA, show_rows)
    expected_df = similarity.similar_shows(shows_df)
    partition_counts = []
    original_stage = similarity.stage

    def spy_stage(vectors_df):
        partition_counts.append(vectors_df.rdd.getNumPartitions())
        return original_stage(vectors_df)

    monkeypatch.setattr(similarity, "stage", spy_stage)
    assert_same_rows(
        similarity.similar_shows(shows_df, words_per_task=200), expected_df
    )
    assert expected_df.count() > len(show_rows)
    assert min(partition_counts) >= 240 * 20 / 200
