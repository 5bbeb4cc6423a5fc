"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on token labels, taken from annotated spans or inferred from document labels by
weak supervision: a token is labelled toxic if its word or prefix explains the document's toxic
label. Training uses a bounded sample; inference covers every token of every text. Document scores
are derived from the token marginals.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from placegraph.llm.arrays import (
    BYTE_MASKS,
    HASH_MULTIPLIER,
    uint64_windows,
    run_offsets,
    hash_windows,
    list_column,
    mix64,
    parent_indices,
    struct_column,
)
from placegraph.llm.corpus import (
    SPANS_TYPE,
    doc_id,
    split_batches,
    apply_text_udf,
    sanitized_text,
)
from placegraph.llm.crf import NULL_MODEL, ChainModel, fit, forward_backward
from placegraph.llm.words import Words, split_at_punctuation
from placegraph.operators.relational import repartition_small_scan

# Token features, in order: the word, its byte prefixes (approximate stems) and its neighbours.
_STEM_BYTES = (4, 5, 7)
_CUE_TEMPLATES = 1 + len(_STEM_BYTES)

# Minimum toxic document frequency of a candidate cue, and its minimum lift over clean documents.
_MIN_CUE_DOCUMENTS = 2
_MIN_CUE_LIFT = 8
# A token is labelled toxic if its cues' combined probability reaches this threshold. Each cue is
# smoothed with a pseudocount of clean documents: 2, plus 1 per 200 toxic documents in the sample.
_MIN_CUE_STRENGTH = 0.25
_CUE_SMOOTHING = 2
_CUE_SMOOTHING_PER_TOXIC = 0.005
_CUE_ITERATIONS = 12

_SKETCH_SIZE = 6
_SNIPPET_TOKENS = 16

# Marginals below this are treated as noise. Accumulating them would make any long text look toxic.
_EVIDENCE_FLOOR = 0.1

_MODEL_SCHEMA = (
    "features array<long>, weights array<double>, bias double, coupling double"
)


class SamplingConfig(NamedTuple):
    """Training sample limits. Sampling is hash-based, so training is deterministic.

    Attributes:
        documents: Maximum number of documents per class (toxic and clean).
        text_bytes: Maximum total text size per class. Texts over a tenth of this are skipped.
        tokens: Maximum number of tokens used to fit the CRF, sampled in short snippets.
    """

    documents: int = 2000
    text_bytes: int = 4 << 20
    tokens: int = 200_000


def train_from_spans(
    annotated: DataFrame, config: SamplingConfig = SamplingConfig()
) -> ChainModel:
    """Train a CRF on `text` and its toxic `spans` (`start` and exclusive `end`, in code points).

    Texts with null or empty spans are treated as clean.
    """
    is_toxic = coalesce(F.size("spans") > 0, lit(False)).alias("toxic")
    rows = annotated.select(
        sanitized_text(), is_toxic, "spans", xxhash64("text", "spans").alias("key")
    )
    keys = rows.select("key", "toxic").distinct()
    texts = rows.join(
        _sample_keys_per_class(keys, col("key"), config.documents), keys.columns
    )
    return _train(texts.dropDuplicates(keys.columns), _fit_to_spans, config)


def train_from_labels(
    documents: DataFrame, labels: DataFrame, config: SamplingConfig = SamplingConfig()
) -> ChainModel:
    """Train a CRF on the documents that have a row in `labels` (`doc_id`, `toxic` as 0 or 1).

    Null labels and IDs are ignored, and conflicting labels resolve to toxic. Without toxic
    training examples, the model predicts no spans.
    """
    labelled = (
        labels.select(doc_id(), (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents.select(doc_id()), "doc_id", "left_semi")
    )
    sampled_keys = _sample_keys_per_class(
        labelled, xxhash64("doc_id"), config.documents
    )
    texts = documents.select(doc_id(), sanitized_text()).join(sampled_keys, "doc_id")
    return _train(texts.drop("doc_id"), _fit_to_labels, config)


def score_toxicity(model: ChainModel) -> Column:
    """Return a struct with the toxicity `score` (0 to 1) and toxic `spans` of the `text` column.

    A span is a run of tokens with marginals of at least 0.5, given as code point offsets. The score
    is the probability that at least one token reaching `_EVIDENCE_FLOOR` is toxic, falling back to
    the largest marginal. Null texts and texts without words score 0.
    """
    return apply_text_udf(partial(_tag, model), f"score double, spans {SPANS_TYPE}")


def score_documents(documents: DataFrame, model: ChainModel) -> DataFrame:
    """Return `doc_id`, `score` and `spans` for each document. See `score_toxicity`."""
    texts = repartition_small_scan(documents.select(doc_id(), "text"))
    return texts.select("doc_id", score_toxicity(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    documents: DataFrame, model: ChainModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows with a toxicity score below `threshold`, preserving all columns."""
    return documents.filter(score_toxicity(model)["score"] < threshold)


def _tokenize(texts: pa.Array) -> Words:
    return split_at_punctuation(pc.utf8_lower(texts))


def _transition_mask(offsets: np.ndarray) -> np.ndarray:
    has_previous = np.ones(offsets[-1] + 1, bool)
    has_previous[offsets] = False
    return has_previous[:-1]


def _extract_features(words: Words) -> np.ndarray:
    has_previous = _transition_mask(words.offsets)
    lengths = words.ends - words.starts
    prefixes = uint64_windows(words.data)[words.starts]
    templates = [
        words.hashes,
        *(prefixes & BYTE_MASKS[np.minimum(lengths, size)] for size in _STEM_BYTES),
        np.roll(words.hashes, 1) * has_previous,
        np.roll(words.hashes * has_previous, -1),
    ]
    salts = mix64(np.arange(1, len(templates) + 1, dtype=np.uint64) * HASH_MULTIPLIER)
    return np.array(templates) ^ salts[:, None]


def _tag(model: ChainModel, texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    has_previous = _transition_mask(words.offsets)
    doc_indices = parent_indices(words.offsets)
    emissions = model.emissions(_extract_features(words))
    marginals = forward_backward(emissions, has_previous, model.coupling).marginals

    max_marginal = np.zeros(len(texts))
    clean_prob = np.ones(len(texts))
    np.maximum.at(max_marginal, doc_indices, marginals)
    is_evidence = marginals >= _EVIDENCE_FLOOR
    np.multiply.at(clean_prob, doc_indices[is_evidence], 1 - marginals[is_evidence])

    is_toxic = marginals >= 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & has_previous
    is_start = is_toxic & ~continues_span
    is_end = is_toxic & ~np.roll(continues_span, -1)
    span_docs, starts, ends = words.locate(
        np.flatnonzero(is_start), np.flatnonzero(is_end)
    )
    spans = list_column(span_docs, len(texts), struct_column(start=starts, end=ends))
    return struct_column(score=np.maximum(max_marginal, 1 - clean_prob), spans=spans)


def _sample_keys_per_class(keys: DataFrame, order: Column, limit: int) -> DataFrame:
    """Sample up to `limit` keys per class and broadcast them to avoid shuffling the texts."""
    toxic, clean = (keys.filter(col("toxic") == label) for label in (True, False))
    return broadcast(
        toxic.orderBy(order).limit(limit).union(clean.orderBy(order).limit(limit))
    )


def _train(
    rows: DataFrame,
    fit_fn: Callable[[pa.Table, int], ChainModel],
    config: SamplingConfig,
) -> ChainModel:
    """Apply the sampling limits to `rows` (`text`, `toxic`) and fit the model in a single task."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches).sort_by("rank").sort_by("toxic")
            model = fit_fn(table, config.tokens)
            model = model._replace(features=model.features.view(np.int64))
            yield pa.record_batch(
                {name: [value] for name, value in model._asdict().items()}
            )

    size = octet_length("text")
    rank = row_number().over(Window.partitionBy("toxic").orderBy(xxhash64("text")))
    cumulative_bytes = F.sum(size).over(Window.partitionBy("toxic").orderBy("rank"))
    model_rows = (
        rows.filter(size <= config.text_bytes // 10)
        .withColumn("rank", rank)
        .filter(col("rank") <= config.documents)
        .withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= config.text_bytes)
        .repartition(1)
        .mapInArrow(fit_partition, _MODEL_SCHEMA)
        .collect()
    )
    if not model_rows:
        return NULL_MODEL
    [(features, weights, *scalar_params)] = model_rows
    return ChainModel(
        np.array(features, np.int64).view(np.uint64), np.array(weights), *scalar_params
    )


def _fit_to_spans(rows: pa.Table, max_tokens: int) -> ChainModel:
    words = _tokenize(rows["text"])
    token_indices = np.arange(len(words.hashes))
    _, starts, ends = words.locate(token_indices, token_indices)
    tags = np.zeros(len(token_indices), bool)
    for doc_idx, spans in enumerate(rows["spans"].to_pylist()):
        tokens = slice(*words.offsets[doc_idx : doc_idx + 2])
        for span in spans or []:
            if span and None not in (span["start"], span["end"]):
                tags[tokens] |= (starts[tokens] < span["end"]) & (
                    ends[tokens] > span["start"]
                )
    return _fit_snippets(_extract_features(words), words.offsets, tags, max_tokens)


def _fit_to_labels(rows: pa.Table, max_tokens: int) -> ChainModel:
    rows = _drop_near_duplicates(rows)
    words = _tokenize(rows["text"])
    is_toxic = rows["toxic"].to_numpy()
    features = _extract_features(words)
    tags = _infer_token_labels(
        features[:_CUE_TEMPLATES], parent_indices(words.offsets), is_toxic
    )
    return _fit_snippets(features, words.offsets, tags, max_tokens)


def _drop_near_duplicates(rows: pa.Table) -> pa.Table:
    """Drop near-duplicates within each class, which would make all their words look predictive."""
    seen, keep_mask = set(), []
    for batch in split_batches(rows.to_batches()):
        words = _tokenize(batch["text"])
        for doc_idx, label in enumerate(batch["toxic"].to_pylist()):
            shingles = hash_windows(
                words.hashes[slice(*words.offsets[doc_idx : doc_idx + 2])], 3
            )
            sketch = {
                (label, min_hash)
                for min_hash in np.sort(shingles)[:_SKETCH_SIZE].tolist()
            }
            keep_mask.append(2 * len(sketch & seen) < max(len(sketch), 1))
            seen |= sketch
    return rows.filter(pa.array(keep_mask, pa.bool_()))


def _infer_token_labels(
    features: np.ndarray, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Infer token labels from document labels with a noisy-OR model fitted by EM.

    Words that merely co-occur with the true toxic cues are explained away and lose their weight.
    """
    candidates = [
        _select_candidate_cues(template, doc_indices, is_toxic) for template in features
    ]
    cues, doc_freq = (np.concatenate(part) for part in zip(*candidates, strict=True))
    order = np.argsort(cues)
    pseudocount = _CUE_SMOOTHING + _CUE_SMOOTHING_PER_TOXIC * np.count_nonzero(is_toxic)
    cues = cues[order]
    smoothed_freq = doc_freq[order] + pseudocount
    is_cue = pc.is_in(features.ravel(), value_set=pa.array(cues)).to_numpy(
        zero_copy_only=False
    )
    templates, tokens = np.nonzero(
        is_cue.reshape(features.shape) & is_toxic[doc_indices]
    )
    token_cues = np.searchsorted(cues, features[templates, tokens])
    cue_idx, doc_idx = np.unique([token_cues, doc_indices[tokens]], axis=1)

    cue_prob = np.bincount(cue_idx, minlength=len(cues)) / smoothed_freq
    for _ in range(_CUE_ITERATIONS):
        doc_prob = -np.expm1(
            np.bincount(doc_idx, np.log1p(-cue_prob[cue_idx]), len(is_toxic))
        )
        cue_prob = (
            np.bincount(cue_idx, cue_prob[cue_idx] / doc_prob[doc_idx], len(cues))
            / smoothed_freq
        )
    token_prob = -np.expm1(
        np.bincount(tokens, np.log1p(-cue_prob[token_cues]), len(doc_indices))
    )
    return token_prob >= _MIN_CUE_STRENGTH


def _select_candidate_cues(
    features: np.ndarray, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic documents and their document frequencies."""
    encoded = pa.array(features).dictionary_encode()
    keys = np.sort(encoded.indices.to_numpy().astype(np.int64) << 32 | doc_indices)
    feature_idx, doc_idx = np.divmod(keys[run_offsets(keys)[:-1]], 1 << 32)
    doc_freq = np.bincount(feature_idx)
    toxic_freq = np.bincount(feature_idx, is_toxic[doc_idx])
    clean_rate = (doc_freq - toxic_freq) / max(np.count_nonzero(~is_toxic), 1)
    expected = clean_rate * np.count_nonzero(is_toxic)
    is_candidate = (toxic_freq >= _MIN_CUE_DOCUMENTS) & (
        toxic_freq >= _MIN_CUE_LIFT * expected
    )
    return encoded.dictionary.to_numpy()[is_candidate], doc_freq[is_candidate]


def _fit_snippets(
    features: np.ndarray, offsets: np.ndarray, tags: np.ndarray, max_tokens: int
) -> ChainModel:
    """Fit the CRF on sampled snippets, using up to a third of the token budget for toxic ones."""
    snippet_ids = np.arange(len(tags)) // _SNIPPET_TOKENS
    has_tags = np.bincount(snippet_ids, tags) > 0
    rng = np.random.default_rng(0)
    max_snippets = max_tokens // _SNIPPET_TOKENS
    positives = rng.permutation(np.flatnonzero(has_tags))[: max_snippets // 3]
    negatives = rng.permutation(np.flatnonzero(~has_tags))[
        : max_snippets - len(positives)
    ]
    is_sampled = np.isin(snippet_ids, np.concatenate([positives, negatives]))
    has_previous = _transition_mask(offsets) & np.roll(is_sampled, 1)
    return fit(features[:, is_sampled], has_previous[is_sampled], tags[is_sampled])
