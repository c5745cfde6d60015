"""Text quality classification using a support vector machine with naive Bayes features (NBSVM).

Following Wang and Manning (2012), each text is represented by binary n-gram features, scaled by
their log-count ratio between high- and low-quality texts. Features include word unigrams and
bigrams as well as word-shape n-grams, which generalise to languages and words unseen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, least, lit, octet_length

from logstencil.llm.filters.linear_svm import fit_linear_svm, fit_sigmoid, sigmoid
from logstencil.llm.support import arrays
from logstencil.llm.support.frames import (
    sample_by_hash,
    deduplicate_by_key,
    select_document_texts,
    prefix_sum,
)
from logstencil.llm.support.words import TokenizedBatch, all_ngrams
from logstencil.operators.lookups import broadcast_if_small
from logstencil.runtime.scratch import materialize

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 4)
# Long texts contain every shape somewhere, so require this minimum frequency per word.
_MIN_SHAPE_SHARE = 0.05
# Shape n-grams hash to feature indices below this value, and word n-grams to the rest.
_NUM_SHAPE_FEATURES = NUM_FEATURES // 8

# Character class by byte: lowercase or non-ASCII, uppercase, digit, or else the byte itself.
_BYTE_CLASSES = np.minimum(np.arange(256, dtype=np.uint64), 0x80)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = 0x80
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights for the ``NUM_FEATURES`` hashed n-gram features, plus a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each text's decision value from the output of :func:`extract_ngram_features`."""
        products = (
            _normalize_features(features, counts, self.ratios) * self.weights[features]
        )
        return (
            np.bincount(arrays.parent_indices(counts), products, len(counts))
            + self.bias
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_example_bytes: int = 48 << 20,
    cost: float = 1.0,
    smoothing: float = 0.5,
) -> QualityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (``doc_id, quality``).

    Log-count ratios are computed over all labelled documents. The SVM is fitted on a deterministic
    random sample of at most ``max_examples`` untruncated texts. Sampling stops early on reaching
    ``max_example_bytes``; each text counts at most ``NUM_FEATURES`` bytes towards that limit.

    Null and other label values are ignored, and conflicting labels resolve to 1. With only one
    class, every text scores as that class; with no labelled texts, every text scores 0.5.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    )
    examples = materialize(
        select_document_texts(documents).join(broadcast_if_small(doc_labels), "doc_id")
    )
    ratios = _compute_log_count_ratios(examples, smoothing)
    sample, sample_labels = _sample_features(examples, max_examples, max_example_bytes)
    vectors = [
        (row, _normalize_features(row, np.array([len(row)]), ratios)) for row in sample
    ]
    weights, bias = fit_linear_svm(vectors, sample_labels, NUM_FEATURES, cost)
    margins = np.array([weights[row] @ values + bias for row, values in vectors])
    slope, intercept = fit_sigmoid(margins, sample_labels)
    return QualityModel(ratios, slope * weights, slope * bias + intercept)


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` per document, where ``score`` is the probability of high quality.

    Null, empty and blank texts have no n-grams, so their score depends only on the bias. Rows with
    a null id are dropped, and rows are deduplicated by id. Long texts are not truncated, extra
    columns are ignored regardless of name, and empty input returns an empty result.
    """
    score = _build_score_column(documents.sparkSession, model)
    return select_document_texts(documents).select("doc_id", score.alias("score"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Deduplicate documents by id and keep those scoring at least ``min_score``, with all columns."""
    return deduplicate_by_key(documents).filter(
        _build_score_column(documents.sparkSession, model) >= min_score
    )


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams in one flat array, and the count per text."""
    words = TokenizedBatch(texts)
    hashes = words.hashes()
    row_bits = arrays.parent_indices(words.counts).view(np.uint64) << FEATURE_BITS
    key_arrays = []
    for symbols, ngram_sizes, min_feature, stop_feature in (
        (_shapes(words, hashes), _SHAPE_NGRAM_SIZES, 0, _NUM_SHAPE_FEATURES),
        (hashes, _WORD_NGRAM_SIZES, _NUM_SHAPE_FEATURES, NUM_FEATURES),
    ):
        for n in ngram_sizes:
            starts, ngrams = all_ngrams(symbols, words.counts, n)
            features = min_feature + (
                (arrays.combine_hashes(ngrams, n) >> 32) * (stop_feature - min_feature)
                >> 32
            )
            key_arrays.append(row_bits[starts] | features)
    keys = np.sort(np.concatenate(key_arrays)).view(np.int64)
    run_starts, run_lengths = arrays.find_runs(keys)
    rows = keys[run_starts] >> FEATURE_BITS
    features = keys[run_starts] & (NUM_FEATURES - 1)
    keep_mask = (features >= _NUM_SHAPE_FEATURES) | (
        run_lengths >= _MIN_SHAPE_SHARE * words.counts[rows]
    )
    return features[keep_mask], np.bincount(rows[keep_mask], minlength=len(texts))


def _normalize_features(
    features: np.ndarray, counts: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return log-count ratios, L2-normalized per text and separately for word and shape features.

    With a single norm, a long text's many word features would dominate its few shape features.
    """
    group_ids = 2 * arrays.parent_indices(counts) + (features < _NUM_SHAPE_FEATURES)
    values = ratios[features]
    norms = np.sqrt(np.bincount(group_ids, values * values))
    return values / np.where(norms > 0, norms, 1)[group_ids]


def _shapes(words: TokenizedBatch, hashes: np.ndarray) -> np.ndarray:
    """Encode each word's first and last byte classes and whether it repeats the previous word."""
    data = np.frombuffer(arrays.concat_bytes(words.flat), np.uint8)
    offsets = arrays.offsets(arrays.byte_lengths(words.flat))
    shapes = (
        _BYTE_CLASSES[data[offsets[:-1]]] << 9
        | _BYTE_CLASSES[data[offsets[1:] - 1]] << 1
    )
    bigram_starts = arrays.window_starts(words.counts, 2)
    shapes[bigram_starts + 1] |= hashes[bigram_starts + 1] == hashes[bigram_starts]
    return shapes


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    """Build a column that scores ``text``. The broadcast size is fixed by ``NUM_FEATURES``."""
    broadcast_params = spark.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_params.value)
        slices = arrays.slice_by_size(arrays.byte_lengths(texts), arrays.BATCH_BYTES)
        margins = [
            local_model.margins(*extract_ngram_features(texts[batch_slice]))
            for batch_slice in slices
        ]
        return pa.array(sigmoid(np.concatenate([[], *margins])))

    return quality_score("text")


def _compute_log_count_ratios(examples: DataFrame, smoothing: float) -> np.ndarray:
    partial_counts = examples.mapInArrow(
        _count_features, "feature BIGINT, bad BIGINT, good BIGINT"
    )
    totals = partial_counts.groupBy("feature").sum("bad", "good").toArrow()
    features, *class_counts = (column.to_numpy() for column in totals.columns)
    counts = np.array(class_counts)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Smooth relative frequencies rather than counts so rare n-grams don't favour the minority class.
    bad_freq, good_freq = frequencies + smoothing / max(counts.sum(), 1)
    ratios = np.zeros(NUM_FEATURES)
    ratios[features] = np.log(good_freq / bad_freq)
    return ratios


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency by class, yielding one batch per partition."""
    doc_freqs = np.zeros((2, NUM_FEATURES), np.int64)
    for batch in arrays.split_batches_by_bytes(batches, "text"):
        features, counts = extract_ngram_features(batch["text"])
        flat_indices = (
            np.repeat(batch["quality"].to_numpy(), counts) * NUM_FEATURES + features
        )
        doc_freqs += np.bincount(flat_indices, minlength=doc_freqs.size).reshape(
            doc_freqs.shape
        )
    seen = np.flatnonzero(doc_freqs.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "bad": doc_freqs[0, seen], "good": doc_freqs[1, seen]}
    )


def _sample_features(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sample the examples and return their feature indices and labels (1 or -1)."""
    size = least(octet_length("text"), lit(NUM_FEATURES)).alias("size")
    candidates = sample_by_hash(examples.select("doc_id", size), "doc_id", max_examples)
    cumulative_sizes = candidates.select(
        "doc_id", prefix_sum("size", "draw", []).alias("spent")
    )
    sample = examples.join(
        broadcast(cumulative_sizes.filter(col("spent") < max_bytes)), "doc_id", "semi"
    )
    features_df = sample.mapInArrow(
        _extract_feature_lists, "doc_id BIGINT, quality INT, features ARRAY<INT>"
    )
    table = features_df.toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    rows = [table["features"][index].values.to_numpy() for index in order]
    return rows, 2.0 * table["quality"].to_numpy()[order] - 1


def _extract_feature_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text"):
        features, counts = extract_ngram_features(batch["text"])
        feature_lists = arrays.to_list_array(features.astype(np.int32), counts)
        yield batch.select(["doc_id", "quality"]).append_column(
            "features", feature_lists
        )
