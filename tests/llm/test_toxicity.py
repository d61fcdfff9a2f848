"""Test the toxicity classifier on held-out texts. The toxic terms are synthetic nonsense words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stockgap.llm.ftrl import Ftrl
from stockgap.llm.queries import is_held_out, read_table, toxicity_scores
from stockgap.llm.toxicity import drop_toxic, fit_toxicity
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents, random_text, table, random_words

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_example(rng, index):
    """Return a (text, label) pair.

    One unigram, one bigram and one skip-gram are toxic. Other combinations of their words are not.
    """
    phrases = ["Grobnik!", "utter snarf", f"go {random_words(rng, 1)[0]} blort"]
    phrases += [
        "snarf utter",
        "blort go",
        "utter go",
        "snarf blort",
        "blort snarf go utter",
    ] * 2
    phrase_idx = index % len(phrases)
    return f"{random_text(rng, 2)} {phrases[phrase_idx]} {random_text(rng, 1)}", int(
        phrase_idx < 3
    )


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(spark):
    rng = random.Random(1)
    texts, labels = zip(
        *(make_labelled_example(rng, index) for index in range(800)), strict=True
    )
    long_text = f"{random_text(rng, 5000)} grobnik"
    edge_cases = [(900, None), (901, ""), (902, long_text), (None, "fine")]
    docs_df = make_documents(spark, [*enumerate(texts), *edge_cases])
    train_labels = [
        *enumerate(labels[:600]),
        (0, 1),
        (900, 0),
        (901, None),
        (None, 1),
        (5000, 1),
    ]
    model = fit_toxicity(
        docs_df,
        table(spark, train_labels, LABELS_SCHEMA),
        300,
        ftrl=Ftrl(shard_examples=200),
    )
    assert 3 <= len(model.features) < 40
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    clean_ids = [index for index, label in enumerate(labels) if not label]
    assert [doc_id for (doc_id,) in collect_rows(filtered_df, "doc_id")] == [
        *clean_ids,
        900,
        901,
        None,
    ]


@pytest.mark.parametrize("rows", [[], [(1, "text"), (1, "text")]])
def test_scores_are_zero_without_toxic_training_examples(spark, rows):
    docs_df = make_documents(spark, rows)
    model = fit_toxicity(docs_df, table(spark, [(1, 0), (2, 1)], LABELS_SCHEMA))
    assert docs_df.select(model.score("text")).collect() == [(0.0,)] * len(rows)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = toxicity_scores(spark, sample_dir)
    pairs = collect_rows(
        scores_df.where("held_out").join(labels_df, "doc_id"), "predicted", "toxic"
    )
    assert (
        sum(predicted != toxic for predicted, toxic in pairs)
        < sum(t for _, t in pairs) / 2
    )

    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_table(spark, sample_dir, "documents")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores_df)


def test_ftrl_step_matches_manual_calculation_and_applies_l1_threshold():
    ftrl = Ftrl(alpha=1, beta=1, l1=0.2, l2=0)
    z, n = np.zeros(2), np.zeros(2)
    ftrl.learn(z, n, np.array([0]), label=1)
    assert ftrl.weights(z, n) == pytest.approx([(0.5 - 0.2) / (1 + 0.5), 0])
    assert not Ftrl(l1=0.5).weights(z, n).any()
