"""Helpers for building small test corpora. All text, credentials and PII are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from tests.support.tables import sample_dir

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row digest score spans secrets kind group node list learned tree found count".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences and paragraphs of synthetic words, some with non-ASCII characters."""
    rng = random.Random(seed)
    syllables = "ka lo mi né su tar vo wi ße ul".split()
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    return "".join(
        "".join(syllables[int(d)] for d in n) + rng.choice(separators) for n in word_ids
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, empty and very long texts, duplicate rows and a reused ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, "one"),
        (9005, "\x00 😀 İß\r\n"),
        (9006, generate_text(9006, 60_000)),
        (9007, "x" * 150_000),
        (9008, generate_text(9008, 40)),
        (9008, generate_text(9008, 40)),
        (9008, generate_text(9009, 40)),
        (None, generate_text(9010, 40)),
        (None, None),
        (-(2**62), generate_text(9011, 30)),
    ]


def make_documents_df(
    spark: SparkSession, documents: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with a null `source` and extra columns to test name conflicts."""
    documents = list(documents)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
            "text": pa.array([text for _, text in documents], pa.string()),
            "source": pa.nulls(len(documents), pa.string()),
            **{
                name: pa.array([name] * len(documents), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def write_byte_vocabulary(output_dir: Path) -> str:
    """Write a byte-level tokenizer file with end-of-text token ID 256 and truncation enabled."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(alphabet)}, [])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    tokenizer.add_special_tokens(["<|endoftext|>"])
    tokenizer.enable_truncation(16)
    tokenizer.save(str(output_dir / "bytes.json"))
    return str(output_dir / "bytes.json")


def sample(table_name: str, *columns: str, size: str = "sf0.001") -> list[tuple]:
    table = pq.read_table(
        f"{sample_dir(size)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))


def row_multiset(rows: Iterable[Iterable]) -> Counter:
    return Counter(map(tuple, rows))
