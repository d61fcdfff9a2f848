"""Test that text is removed if and only if it repeats an earlier span of sufficient length."""

import itertools
import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from stockgap.llm.repeated_spans import (
    SpanRule,
    cut_repeated_spans,
    drop_repeated_spans,
    sentence_bounds,
)
from stockgap.llm.runtime import BROADCAST_BYTES_KEY
from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents,
    get_physical_plan,
    random_text,
    random_words,
)


def brute_force_remove_spans(texts, rule):
    """Return each text's remaining words after checking every sentence span for duplicates."""
    seen, remaining = set(), []
    for text in texts:
        sentences = [
            tuple(text[a:b].split())
            for a, b in itertools.pairwise(sentence_bounds(text))
        ]
        removed = set()
        for start, end in itertools.combinations(range(len(sentences) + 1), 2):
            span = tuple(sentences[start:end])
            num_words = sum(map(len, span))
            if (
                len(span) >= rule.sentences and num_words >= rule.min_words
            ) or num_words >= rule.long_words:
                removed.update(range(start, end) if span in seen else ())
                seen.add(span)
        remaining.append(
            [
                word
                for n, sentence in enumerate(sentences)
                if n not in removed
                for word in sentence
            ]
        )
    return remaining


def test_span_removal_matches_brute_force(spark, configure):
    configure({BROADCAST_BYTES_KEY: "0"})
    rng = random.Random(1)
    rule = SpanRule(sentences=3, min_words=8, long_words=14)
    sentences = [random_text(rng, 1, length) for length in (1, 1, 2, 3, 4, 5, 7, 9, 14)]
    texts = [
        rng.choice([" ", "\n", "  "]).join(rng.choices(sentences, k=n % 12))
        for n in range(150)
    ]
    result_df = cut_repeated_spans(make_documents(spark, enumerate(texts)), rule)
    actual = [text.split() for _, text in collect_rows(result_df, "doc.doc_id", "text")]
    assert actual == brute_force_remove_spans(texts, rule)


def test_keeps_only_first_occurrence_of_passage_and_preserves_other_text(spark):
    rng = random.Random(2)
    passage = random_text(rng, 6)
    unpunctuated = random_text(rng, 1, 55)
    long_text = random_text(rng, 20_000)
    rows = [
        (1, f"Intro. {passage}\n{unpunctuated}", None),
        (2, f"Before it. {passage}\nAfter it.", "Before it.\nAfter it."),
        (2, f"Before it. {passage}\nAfter it.", "Before it.\nAfter it."),
        (3, f"{long_text}\n{unpunctuated}", long_text),
        (5, "Yes. No. Maybe.  ", None),
        (6, "Yes. No. Maybe.  ", None),
        (7, "", None),
        (8, None, None),
        (None, passage, None),
    ]
    docs_df = make_documents(spark, [(4, passage), *(row[:2] for row in rows)])
    docs_df = docs_df.withColumn("n_chars", lit(-1).cast("long"))
    result_df = drop_repeated_spans(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = [
        (n, deduped or text, len(deduped) if deduped else -1, "mine")
        for n, text, deduped in rows
    ]
    assert collect_rows(result_df, "doc_id", "text", "n_chars", "removed") == expected


def test_deduplicates_fifty_word_passage_regardless_of_sentence_boundaries(spark):
    rng = random.Random(3)
    passages = [random_text(rng, count, 50 // count) for count in (1, 2, 5) * 30]
    contexts = [
        (["😀", *random_words(rng, n % 40)], random_words(rng, n % 7))
        for n in range(len(passages))
    ]
    copies = [
        textwrap.fill(" ".join([*prefix, passage, *suffix]), rng.choice([60, 5000]))
        for passage, (prefix, suffix) in zip(passages, contexts, strict=True)
    ]
    result_df = cut_repeated_spans(
        make_documents(spark, enumerate([*passages, *copies]))
    )
    texts = [text for _, text in collect_rows(result_df, "doc.doc_id", "text")]
    assert texts[: len(passages)] == passages
    for text, passage, (prefix, suffix) in zip(
        texts[len(passages) :], passages, contexts, strict=True
    ):
        words = passage.split()
        valid_spans = [(a, b) for a in range(21) for b in range(a + 30, 51)]
        assert text.split() in [
            prefix + words[:a] + words[b:] + suffix for a, b in valid_spans
        ]


def test_passage_matching_ignores_single_word_repetition_and_can_be_disabled(spark):
    repetitive_rows = [
        (1, "one " + "ha " * 80 + "two"),
        (2, "three " + "ha " * 90 + "four"),
    ]
    assert (
        collect_rows(
            drop_repeated_spans(make_documents(spark, repetitive_rows)),
            "doc_id",
            "text",
        )
        == repetitive_rows
    )
    passage = random_text(random.Random(4), 1, 60)
    rows = [(1, passage), (2, f"As they say: {passage}")]
    result_df = drop_repeated_spans(
        make_documents(spark, rows), SpanRule(passage_words=None)
    )
    assert collect_rows(result_df, "doc_id", "text") == rows
    with pytest.raises(ValueError, match="at least long_words"):
        SpanRule(long_words=60)


def test_splits_sentences_at_punctuation_before_whitespace_and_at_line_breaks():
    text = 'Version 2.0 is out! "Really?" Yes\nand more。End'
    sentences = [text[a:b] for a, b in itertools.pairwise(sentence_bounds(text))]
    assert sentences == [
        "Version 2.0 is out! ",
        '"Really?" ',
        "Yes\n",
        "and more。",
        "End",
    ]


def test_handles_empty_input_and_blank_text(spark):
    assert drop_repeated_spans(make_documents(spark, [])).collect() == []
    assert collect_rows(
        drop_repeated_spans(make_documents(spark, [(1, " ")])), "text"
    ) == [(" ",)]


def test_removes_repeated_span_after_large_document_in_one_udf_pass(spark):
    rng = random.Random(1)
    passage = random_text(rng, 8)
    unique_text = random_text(rng, 8)
    large_text = "x" * 1_500_000
    rows = [
        (1, passage),
        (2, large_text),
        (3, f"{unique_text} {passage}"),
        (4, large_text),
        (5, ""),
        (6, "Short."),
    ]
    result_df = drop_repeated_spans(make_documents(spark, rows))
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert dict(result_df.select("doc_id", "text").collect()) == dict(rows) | {
        3: unique_text
    }
