"""Document quality classifier: a Bradley-Terry model over text features, trained on pairwise preferences.

Each document labelled good is paired with several bad ones. The probability of a preference is the logistic function
of the score difference, so the weights are fitted with logistic loss on feature differences. The scores only define
a ranking, so the decision threshold is set at a score quantile.

Scores depend only on the text. Null texts are scored as empty strings, texts are never truncated, and identical texts
get identical scores. Labels other than 0 and 1, including nulls, are ignored; a document with both labels counts in
both classes. If there are no preference pairs to train on, for example with an empty table, every document is
accepted. Other columns are ignored.
"""

import math
import string
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from towerlake.llm.batches import (
    CHUNK_BYTES,
    slice_by_size,
    to_list_array,
    offsets_to_segment_ids,
    sum_segments,
    select_texts,
    to_utf8_buffer,
    text_or_empty,
    tokenize_words,
)
from towerlake.llm.shingles import build_shingle_sets
from towerlake.operators import joins
from towerlake.sources.scratch import (
    intermediate_tables,
    materialize,
    materialize_and_count,
)

# Maximum documents per class used to fit the weights. The threshold is computed from all labelled documents.
MAX_EXAMPLES = 10_000
# Pairs per majority-class example, increased if needed to reach MIN_PAIRS in total.
PAIRS_PER_EXAMPLE = 4
MIN_PAIRS = 40_000
L2_PENALTY = 1.0
# A document at the threshold gets this score.
ACCEPT_QUANTILE = 0.3
# Linear spline knots, in standard deviations, so that both high and low values of a feature can be penalised.
_KNOTS = (-1.0, 0.0, 1.0)
_QUANTILE_ACCURACY = 100_000
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)


@dataclass(frozen=True)
class QualityModel:
    """Weights on standardised features, and the minimum raw score at which a document is accepted."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = -1.0

    def terms(self, features: np.ndarray) -> np.ndarray:
        """Return the standardised features and their hinge terms."""
        z_scores = np.clip((features - self.centre) / self.spread, -6, 6)
        hinges = [
            (
                np.minimum(z_scores - knot, 0)
                if knot < 0
                else np.maximum(z_scores - knot, 0)
            )
            for knot in _KNOTS
        ]
        return np.hstack([z_scores, *hinges])

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return raw Bradley-Terry scores. The difference of two is the log odds that the first is preferred."""
        return (self.terms(features) * self.weights).sum(axis=1)


def train(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train on the documents whose ``quality`` in ``labels_df`` is 1 (good) or 0 (bad).

    The threshold is the quantile of the labelled documents' scores that matches the fraction labelled bad.
    """
    valid_labels_df = (
        labels_df.select("doc_id", "quality")
        .filter(col("quality").isin(0, 1))
        .distinct()
    )
    features = arrow_udf(_extract_feature_lists, "array<double>")(
        text_or_empty()
    ).alias("features")
    with intermediate_tables():
        valid_labels_df, n_labels = materialize_and_count(valid_labels_df)
        if n_labels <= joins.BROADCAST_ROWS:
            examples_df = (
                select_texts(docs_df)
                .join(broadcast(valid_labels_df), "doc_id")
                .select("doc_id", features, "quality")
            )
        else:
            # Extracting features for unlabelled documents is cheaper than shuffling all the text.
            examples_df = docs_df.select("doc_id", features).join(
                valid_labels_df, "doc_id"
            )
        examples_df = materialize(examples_df)
        n_total, n_bad = examples_df.agg(
            count("*"), count_if(col("quality") == 0)
        ).first()
        good_features = _sample_features(
            examples_df.filter("quality = 1"), n_total - n_bad, max_examples
        )
        bad_features = _sample_features(
            examples_df.filter("quality = 0"), n_bad, max_examples
        )
        model = _fit(good_features, bad_features)
        if not model.weights.any():
            return model
        raw_score_udf = arrow_udf(
            lambda feature_lists: pa.array(
                model.strengths(_lists_to_matrix(feature_lists))
            ),
            "double",
        )
        quantile_levels = [(n_bad - 0.5) / n_total, (n_bad + 0.5) / n_total]
        (quantiles,) = examples_df.agg(
            percentile_approx(
                raw_score_udf("features"), quantile_levels, _QUANTILE_ACCURACY
            )
        ).first()
    return replace(model, threshold=sum(quantiles) / 2)


def score(model: QualityModel) -> Column:
    """Score the ``text`` column from 0 to 1, mapping the model's threshold to `ACCEPT_QUANTILE`."""
    raw_score_udf = arrow_udf(
        lambda texts: pa.array(model.strengths(extract_text_features(texts))), "double"
    )
    log_odds = (
        raw_score_udf(text_or_empty())
        - model.threshold
        + math.log(ACCEPT_QUANTILE / (1 - ACCEPT_QUANTILE))
    )
    return 1 / (1 + exp(-log_odds))


def filter_accepted(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return the documents that meet the threshold, with all columns unchanged."""
    return docs_df.filter(score(model) >= ACCEPT_QUANTILE)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of length, character class, word shape and repetition features per text."""
    return np.vstack(
        [
            _compute_features(texts[chunk])
            for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
            or [slice(0)]
        ]
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(texts)
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    ).reshape(-1, 256)
    byte_freqs = histograms / np.maximum(np.diff(offsets), 1)[:, None]
    class_ratios = [
        byte_freqs[:, list(chars.encode())].sum(axis=1) for chars in _BYTE_CLASSES
    ]
    entropy = -(byte_freqs * np.log2(byte_freqs + 1e-12)).sum(axis=1)

    words = tokenize_words(texts)
    n_words = np.diff(words.bounds)
    safe_n_words = np.maximum(n_words, 1)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_masks = (has_letter & (lengths <= 3), lengths > 20, ~has_letter)
    word_ratios = [
        sum_segments(mask[words.codes], words.bounds) / safe_n_words
        for mask in word_masks
    ]
    mean_length = sum_segments(lengths[words.codes], words.bounds) / safe_n_words

    text_word_keys, counts = np.unique(
        offsets_to_segment_ids(words.bounds) << 32 | words.codes, return_counts=True
    )
    top_word_counts = np.zeros(len(texts))
    np.maximum.at(top_word_counts, text_word_keys >> 32, counts.astype(float))
    repeated_word_ratio = (
        n_words - np.bincount(text_word_keys >> 32, minlength=len(texts))
    ) / safe_n_words
    repeated_trigram_ratio = (
        np.maximum(n_words - 2 - np.diff(build_shingle_sets(words, 3)[1]), 0)
        / safe_n_words
    )
    text_stats = [np.log1p(n_words), safe_n_words**-0.5, np.log1p(mean_length), entropy]
    ratios = [
        *class_ratios,
        byte_freqs[:, 128:].sum(axis=1),
        *word_ratios,
        top_word_counts / safe_n_words,
        repeated_word_ratio,
    ]
    return np.column_stack([*text_stats, *np.sqrt(ratios), repeated_trigram_ratio])


def build_preference_pairs(n_good: int, n_bad: int) -> list[np.ndarray]:
    """Return the good and bad example indices of each pair, sampling evenly within each class."""
    n_pairs = max(MIN_PAIRS, PAIRS_PER_EXAMPLE * max(n_good, n_bad))
    rng = np.random.default_rng(0)
    return [rng.permutation(n_pairs) % class_size for class_size in (n_good, n_bad)]


def _fit(good_features: np.ndarray, bad_features: np.ndarray) -> QualityModel:
    """Minimise the L2-regularised logistic loss on the pairs from `build_preference_pairs` using Newton's method."""
    n_features = extract_text_features(pa.array([""])).shape[1]
    model = QualityModel(
        np.zeros(n_features),
        np.ones(n_features),
        np.zeros(n_features * (1 + len(_KNOTS))),
    )
    if not len(good_features) or not len(bad_features):
        return model
    all_features = np.vstack([good_features, bad_features])
    model = replace(
        model, centre=all_features.mean(axis=0), spread=all_features.std(axis=0) + 0.02
    )
    good_indices, bad_indices = build_preference_pairs(
        len(good_features), len(bad_features)
    )
    differences = (
        model.terms(good_features)[good_indices]
        - model.terms(bad_features)[bad_indices]
    )
    # Pairs reuse documents, so scale their total weight to the number of documents.
    pair_weight = len(all_features) / len(differences)
    weights = model.weights

    def loss(candidate: np.ndarray) -> float:
        return (
            pair_weight * np.logaddexp(0, -differences @ candidate).sum()
            + L2_PENALTY * candidate @ candidate / 2
        )

    while True:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = L2_PENALTY * weights - pair_weight * error_probs @ differences
        hessian = pair_weight * (
            differences.T * (error_probs * (1 - error_probs))
        ) @ differences + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            return replace(model, weights=weights)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = extract_text_features(texts)
    return to_list_array(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _sample_features(examples_df: DataFrame, n_examples: int, limit: int) -> np.ndarray:
    """Collect a deterministic sample of features. Rows are prefiltered so each task does not send ``limit`` rows."""
    sample_hash = xxhash64("doc_id", "features")
    sample_df = (
        examples_df.filter(pmod(sample_hash, lit(max(n_examples, 1))) < limit)
        .orderBy(sample_hash)
        .limit(limit)
    )
    return np.array([row.features for row in sample_df.select("features").collect()])
