"""A toxicity classifier over hashed word n-grams and skip-grams.

Features are binary and not normalised by length, so one insult in a long text is not diluted. The
model stores only features with non-zero weights, and scoring is a scan with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode_outer,
    greatest,
    lit,
    log,
    xxhash64,
)

from stockgap.llm import arrays
from stockgap.llm.ftrl import Ftrl, sigmoid
from stockgap.llm.runtime import use_small_batches, working_tables

# Word offsets for each feature type: unigram, bigram, trigram and 1-skip bigram.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2))
# Texts scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.3

_EXAMPLES_PER_TASK = 500
_EXAMPLES_PER_BLANK = 16
_FILTER_BITS = 22


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with ascending 64-bit feature hashes, their weights and a bias term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Nulls are treated as empty."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lookup_features = _FeatureIndex(self.features)
            for texts in batches:
                feature_indices, row_indices = lookup_features(texts)
                margins = self.bias + np.bincount(
                    row_indices, self.weights[feature_indices], len(texts)
                )
                yield pa.array(sigmoid(margins))

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    max_features: int = 50_000,
    min_g_statistic: float = 15.0,
    ftrl: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Each class is downsampled to at most ``examples_per_class`` rows by a hash of the id, and the
    bias is corrected for the sampling rates. The top ``max_features`` features whose G-statistic
    against the label is at least ``min_g_statistic`` are selected. Without feature selection, the
    model would overfit on the thousands of n-grams that occur in only one text.

    Null ids and labels are ignored. A duplicated id counts once, and is toxic if any of its labels
    is. If there are no toxic examples, every score is 0.
    """
    use_small_batches(docs.sparkSession)
    with working_tables(docs.sparkSession) as materialize:
        valid_labels = materialize(_get_valid_labels(docs, labels))
        class_counts = dict(valid_labels.groupBy("label").count().collect())
        if not class_counts.get(1):
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -math.inf)
        sample_sizes = [
            min(class_counts.get(label, 0), examples_per_class) for label in (0, 1)
        ]
        examples = materialize(_sample(docs, valid_labels, examples_per_class))
        examples = examples.repartition(1 + sum(sample_sizes) // _EXAMPLES_PER_TASK)
        features = _select_informative_features(
            examples, sample_sizes, min_g_statistic, max_features
        )
        weights = ftrl.fit(
            materialize(_encode_feature_indices(examples, features)),
            len(features) + 1,
            materialize,
        )
    clean_sample_rate, toxic_sample_rate = (
        max(sample_sizes[label], 1) / class_counts.get(label, 1) for label in (0, 1)
    )
    nonzero_indices = np.flatnonzero(weights[:-1])
    bias = weights[-1] + math.log(clean_sample_rate / toxic_sample_rate)
    return ToxicityModel(
        features[nonzero_indices], weights[nonzero_indices], float(bias)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Rows are scored independently."""
    use_small_batches(docs.sparkSession)
    return docs.where(model.score("text") < threshold)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and row indices for each pattern in ``NGRAM_OFFSETS``. Words are alphanumeric."""
    # The regex split is expensive, so run it once per distinct whitespace-delimited token.
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM\pN]+", " "
    )
    hashes_per_token = arrays.to_list_array(
        *arrays.hash_words(pc.ascii_split_whitespace(normalized)), len(normalized)
    )
    word_hashes = hashes_per_token.take(encoded_tokens.indices)
    row_indices = arrays.parent_row_indices(tokens)[
        arrays.parent_row_indices(word_hashes)
    ]
    for offsets in NGRAM_OFFSETS:
        hashes, is_complete = arrays.hash_grams(
            word_hashes.flatten().to_numpy(), row_indices, offsets
        )
        yield hashes[is_complete].view(np.int64), row_indices[is_complete]


class _FeatureIndex:
    """Looks up each text's features in a sorted hash array. A bitmap filters out most misses."""

    def __init__(self, features: np.ndarray):
        self._features = features
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[features >> (64 - _FILTER_BITS)] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _merge_features(
            [
                self._find(hashes, row_indices)
                for hashes, row_indices in text_features(texts)
            ]
        )

    def _find(
        self, hashes: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(self._possible[hashes >> (64 - _FILTER_BITS)])
        feature_indices = np.searchsorted(
            self._features[:-1], hashes[candidates]
        ).astype(np.int32)
        is_match = self._features[feature_indices] == hashes[candidates]
        return feature_indices[is_match], row_indices[candidates[is_match]]


def _merge_features(
    feature_groups: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    values, row_indices = (
        np.concatenate(column) for column in zip(*feature_groups, strict=True)
    )
    sort_order = np.argsort(row_indices, kind="stable")
    return arrays.distinct_in_rows(values[sort_order], row_indices[sort_order])


def _get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        labels.select("doc_id", col("toxic").cast("int").alias("label"))
        .where(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("order", xxhash64("doc_id"))
    )


def _sample(
    docs: DataFrame, valid_labels: DataFrame, examples_per_class: int
) -> DataFrame:
    clean_sample, toxic_sample = (
        valid_labels.where(f"label = {label}")
        .orderBy("order")
        .limit(examples_per_class)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(clean_sample.union(toxic_sample)), "doc_id")
        .groupBy(xxhash64("order").alias("order"), "label")
        .agg(F.max("text").alias("text"))
    )


def _select_informative_features(
    examples: DataFrame,
    class_sizes: list[int],
    min_g_statistic: float,
    max_features: int,
) -> np.ndarray:
    @arrow_udf("array<long>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(
            *_merge_features(list(text_features(texts))), len(texts)
        )

    def weighted_entropy(clean_count: Column, toxic_count: Column) -> Column:
        """Return the label entropy multiplied by the number of examples."""
        terms = [
            n * log(greatest(n, lit(1)))
            for n in (clean_count + toxic_count, clean_count, toxic_count)
        ]
        return terms[0] - terms[1] - terms[2]

    clean_count = count("*") - F.sum("label")
    toxic_count = F.sum("label")
    total_clean, total_toxic = (lit(size) for size in class_sizes)
    conditional_entropy = weighted_entropy(clean_count, toxic_count) + weighted_entropy(
        total_clean - clean_count, total_toxic - toxic_count
    )
    top_features = (
        examples.select(
            "label", explode_outer(extract_features("text")).alias("feature")
        )
        .groupBy("feature")
        .agg(
            (
                2 * (weighted_entropy(total_clean, total_toxic) - conditional_entropy)
            ).alias("evidence")
        )
        .where(col("feature").isNotNull() & (col("evidence") >= min_g_statistic))
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _encode_feature_indices(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Replace each text with its feature indices, plus an extra index for the bias term.

    Empty examples labelled as clean are added so that a text is never rejected for lacking features.
    """

    @arrow_udf("array<int>")
    def lookup_feature_indices(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(*_FeatureIndex(features)(texts), len(texts))

    indices_with_bias = array_append(lookup_feature_indices("text"), len(features))
    empty_examples = examples.where(xxhash64("order") % _EXAMPLES_PER_BLANK == 0)
    empty_examples = empty_examples.select("order", lit(0), lit([len(features)]))
    return examples.select("order", "label", indices_with_bias.alias("features")).union(
        empty_examples
    )
