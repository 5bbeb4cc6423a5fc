"""Column expressions that tokenize a `text` column for training sequences.

An end token is appended to every text, so null or empty text yields only that token.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_append, lit, regexp_extract_all

from placegraph.llm.corpus import apply_text_udf, sanitized_text


def word_tokens(end: str = "<|end|>") -> Column:
    """Split the text on ASCII whitespace and append the end token."""
    words = regexp_extract_all(sanitized_text(), lit(r"[^\x20\x09-\x0D]+"), lit(0))
    return array_append(words, end)


def token_ids(vocabulary_file: str, end: str = "<|endoftext|>") -> Column:
    """Encode the text as token ids using a JSON vocabulary. Requires the `tokenizers` library.

    The file is loaded on the driver and serialized with the tasks. Its truncation and padding
    settings are ignored. Special tokens that appear literally in a text are encoded as ordinary
    text, so a document cannot inject an early end token.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    end_id = tokenizer.token_to_id(end)
    if end_id is None:
        raise ValueError(f"The vocabulary {vocabulary_file} has no token {end}.")
    return apply_text_udf(partial(_encode, tokenizer, end_id), "array<int>")


def _encode(tokenizer, end_id: int, texts: pa.Array) -> pa.Array:
    tokenizer.encode_special_tokens = (
        True  # this setting does not survive task serialization
    )
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array(
        [[*encoding.ids, end_id] for encoding in encodings], pa.list_(pa.int32())
    )
