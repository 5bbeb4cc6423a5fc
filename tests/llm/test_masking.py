import random

from pyspark.sql.functions import col

from placegraph.llm.masking import masked_text

MASKING_INPUT_SCHEMA = "number long, text string, spans array<struct<start: long, end: long, mask: string>>"


def reference_mask_spans(text, spans):
    parts, cursor = [], 0
    for start, end, mask in sorted(
        spans or [], key=lambda span: (span[0], -span[1], span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def test_masked_text_matches_reference(spark):
    rng = random.Random(0)
    cases = [(None, None), (None, []), ("", []), ("kept", None)]
    cases.append(
        ("é😀 " * 100_000, [(start, start + 4, "#") for start in range(0, 300_000, 15)])
    )
    for _ in range(300):
        text = "".join(rng.choices("ab é😀\ufeff\ufffe\x00\n", k=20))
        bounds = (sorted(rng.sample(range(21), 2)) for _ in range(rng.randrange(5)))
        cases.append(
            (
                text,
                [
                    (start, min(end, start + 6), f"<{n}>")
                    for n, (start, end) in enumerate(bounds)
                ],
            )
        )
    cases_df = spark.createDataFrame(
        [(n, *case) for n, case in enumerate(cases)], MASKING_INPUT_SCHEMA
    )
    actual = cases_df.select(
        "number", masked_text(col("spans"), lambda span: span["mask"])
    ).collect()
    assert [text for _, text in sorted(actual)] == [
        reference_mask_spans(*case) for case in cases
    ]
