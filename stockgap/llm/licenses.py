"""Detect license notices with an exact set-similarity join, using only built-in functions.

A block of text matches a template if it contains enough of the template's distinct words. The join
is PPJoin (Xiao, Wang, Lin and Yu, 2008) adapted to containment: words are ordered by corpus
frequency, and prefix, length and positional filters prune candidate pairs with no false negatives.

Blocks are sliding windows two strides long that advance by one stride, so a notice of up to one
stride always fits in a block, regardless of line wrapping. Texts are read once and never shuffled.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from stockgap.llm.expressions import let, lower_ascii
from stockgap.llm.license_texts import PHRASES, TEMPLATES
from stockgap.session import materialize_to_scratch

# Digits, lowercase letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MATCHES_TYPE = "array<struct<word: bigint, label: string, containment: double>>"


def words_of(text: str) -> list[str]:
    """Tokenize a phrase or template the same way the scan tokenizes documents."""
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    percent: int = 90,
    stride: int = 40,
) -> DataFrame:
    """Scan each row for licenses, returning ``doc_id``, ``n_words``, ``phrases`` and ``matches``.

    ``phrases`` lists the zero-based start offset (``word``) and ``label`` of each phrase found.
    ``matches`` lists the start offset (``word``) of each block containing at least ``percent`` of a
    template's words, with the ``label`` and the matched fraction as ``containment``. Both are in
    text order. Null text is treated as empty. Rows are scanned independently, even if ``doc_id`` is
    null or duplicated.
    """
    word_sets = [(set(words_of(text)), label) for text, label in templates.items()]
    if not (phrases and templates and all(map(words_of, [*phrases, *templates]))):
        raise ValueError(
            "Give at least one phrase and one template, each with a word or more."
        )
    if not 0 < percent <= 100 or stride < max(
        len(words_of(text)) for text in templates
    ):
        raise ValueError(
            "Need 1 to 100 percent, and a stride that holds the longest template."
        )
    vocabulary = sorted(set().union(*(words for words, _ in word_sets)))

    def build_summary(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            _find_phrase_positions(words, phrases).alias("phrases"),
            _template_words_per_stride(words, vocabulary, stride).alias("strides"),
        )

    words = regexp_extract_all(
        lower_ascii(coalesce("text", lit(""))), lit(WORD_PATTERN), 0
    )
    scanned = docs.select("doc_id", inline(array(let(words, build_summary))))
    scanned = materialize_to_scratch(
        scanned.withColumn("row", monotonically_increasing_id())
    )
    matches = _containment_join(
        _explode_blocks(scanned, stride),
        word_sets,
        _sort_words_by_frequency(scanned, vocabulary),
        percent,
    )
    sorted_matches = array_sort(collect_list(struct("word", "label", "containment")))
    return scanned.join(
        matches.groupBy("row").agg(sorted_matches.alias("matches")), "row", "left"
    ).select(
        "doc_id",
        "n_words",
        "phrases",
        coalesce("matches", array().cast(_MATCHES_TYPE)).alias("matches"),
    )


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    tokenized_phrases = [(words_of(text), label) for text, label in phrases.items()]

    def match_phrases_at(pos: Column) -> Column:
        matches = [
            when(
                F.slice(words, pos + 1, len(phrase)) == lit(phrase),
                struct(pos.cast("long").alias("word"), lit(label).alias("label")),
            )
            for phrase, label in tokenized_phrases
        ]
        return array_compact(array(*matches))

    first_words = sorted({phrase[0] for phrase, _ in tokenized_phrases})
    starts = array_compact(
        transform(words, lambda word, pos: when(word.isin(first_words), pos))
    )
    return flatten(transform(starts, match_phrases_at))


def _template_words_per_stride(
    words: Column, vocabulary: list[str], stride: int
) -> Column:
    """Return the distinct template words in each stride. Other words cannot affect containment."""

    def get_template_words(start: Column) -> Column:
        template_words = F.filter(
            F.slice(words, start, stride), lambda word: word.isin(vocabulary)
        )
        return array_distinct(template_words)

    starts = sequence(lit(1), greatest(size(words), lit(1)), lit(stride))
    return transform(starts, get_template_words)


def _explode_blocks(scanned: DataFrame, stride: int) -> DataFrame:
    strides = col("strides")
    following = F.slice(strides, 2, size(strides))
    leading = F.slice(strides, 1, greatest(size(strides) - 1, lit(1)))
    blocks = zip_with(leading, following, lambda a, b: coalesce(concat(a, b), a))
    return scanned.select("row", posexplode(blocks).alias("number", "words")).select(
        "row", (col("number").cast("long") * stride).alias("word"), "words"
    )


def _sort_words_by_frequency(scanned: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort template words by the number of strides in the corpus containing them, rarest first."""
    occurrences = scanned.select(explode(flatten("strides")).alias("word"))
    counts = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _containment_join(
    blocks: DataFrame,
    word_sets: list[tuple[set[str], str]],
    ranked_words: list[str],
    percent: int,
) -> DataFrame:
    """Join blocks to the templates they contain, encoding words by their ``ranked_words`` rank."""
    index = _build_prefix_index(blocks.sparkSession, word_sets, ranked_words, percent)
    prefix_words = [
        ranked_words[token - 1]
        for (token,) in index.select("token").distinct().collect()
    ]
    ranks = transform(
        "words", lambda word: array_position(lit(ranked_words), word).cast("int")
    )
    probes = (
        blocks.where(exists("words", lambda word: word.isin(prefix_words)))
        .select("row", "word", sort_array(array_distinct(ranks)).alias("block"))
        .select("*", posexplode("block").alias("in_block", "token"))
    )
    min_overlap = col("needed")
    block_remaining = size("block") - col("in_block")
    template_remaining = size("template") - col("in_template")
    overlap = array_intersect("block", "template")
    # The index is safe to broadcast: it is built from the templates, not the corpus. Each pair is
    # counted at its rarest shared word, the only one where the positional bound has to hold.
    return (
        probes.join(broadcast(index), "token")
        .where(
            (size("block") >= min_overlap)
            & (least(block_remaining, template_remaining) >= min_overlap)
        )
        .where((size(overlap) >= min_overlap) & (array_min(overlap) == col("token")))
        .select(
            "row",
            "word",
            "label",
            (size(overlap) / size("template")).alias("containment"),
        )
    )


def _build_prefix_index(
    spark: SparkSession,
    word_sets: list[tuple[set[str], str]],
    ranked_words: list[str],
    percent: int,
) -> DataFrame:
    """Index enough of each template's rarest words that any match must contain at least one."""
    ranks = {word: rank for rank, word in enumerate(ranked_words, 1)}
    rows = [
        struct(
            lit(label).alias("label"),
            lit(sorted(ranks[word] for word in words)).alias("template"),
            lit(-(-len(words) * percent // 100)).alias("needed"),
        )
        for words, label in word_sets
    ]
    prefix = F.slice("template", 1, size("template") - col("needed") + 1)
    templates = spark.range(1, numPartitions=1).select(inline(array(*rows)))
    return templates.select("*", posexplode(prefix).alias("in_template", "token"))
