"""Queries that apply the corpus operators to a directory of ``<name>.parquet`` tables.

Tokenizer files are read from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment
variable.
"""

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    size,
    xxhash64,
)

from stockgap.llm import warc
from stockgap.llm.licenses import scan_licenses
from stockgap.llm.near_duplicates import near_duplicate_groups
from stockgap.llm.neighbours import embedding_groups
from stockgap.llm.odd_sketch import MinHash
from stockgap.llm.packing import pack_documents
from stockgap.llm.repeated_spans import cut_repeated_spans
from stockgap.llm.sentence_pieces import decode_pieces, encode_pieces
from stockgap.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from stockgap.llm.wrappers import extract_main_text
from stockgap.operators.joins import skew_aware_join
from stockgap.session import new_scratch_dir, materialize_to_scratch

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Resolve the path to a tokenizer file."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(
            f"Give the folder that holds {filename}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(base_dir, filename)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using word bigram shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words=2))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_file(BYTE_BPE, tokenizer_dir))
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_file = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").fillna("")
    encoded = encode_pieces(docs.withColumn("text_hash", xxhash64("text")), model_file)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (xxhash64(decode_pieces("ids", model_file)) == col("text_hash")).alias(
            "round_trip"
        ),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate spans removed, along with the removed ranges."""
    removed_chars = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return cut_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id",
        "text",
        (size("removed") > 0).alias("has_repeats"),
        removed_chars.cast("long").alias("removed_chars"),
        "removed",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, matched by name (``base``) and by name or notice text.

    ``score`` is the highest containment score among the matched notices, or 0 if none matched.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_model(docs, data_dir).score("text")
    scores = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files in a new directory, then read back each page's record metadata.

    Sizes and digests are computed from the bytes read back. A revisit record reports those of the
    response it refers to.
    """
    output_dir = output_dir or new_scratch_dir(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), output_dir, dt.datetime.now(dt.UTC)
    )
    fields = col("fields")
    records = materialize_to_scratch(
        warc.read_archives(spark, output_dir).select(
            fields["page-id"].cast("long").alias("page_id"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "holder"
            ),
            length("payload").cast("long").alias("payload_bytes"),
            warc.payload_digest("payload").alias("payload_digest"),
        )
    )
    responses = records.where(col("record_type") == "response")
    revisits = records.where(col("record_type") == "revisit")
    response_lookup = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_revisits = skew_aware_join(
        revisits.select("page_id", "record_type", "holder"), response_lookup, ["holder"]
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
