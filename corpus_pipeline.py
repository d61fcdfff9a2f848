"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Null and empty texts pass every filter unchanged and are packed as a single EOS token. Extra
columns are preserved until packing, and duplicate rows are dropped.

Run it as ``spark-submit corpus_pipeline.py DATA OUT`` to write the final sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from stockgap.llm.near_duplicates import drop_near_duplicates
from stockgap.llm.packing import assemble_sequences, pack_documents
from stockgap.llm.queries import BYTE_BPE, read_table, tokenizer_file, toxicity_model
from stockgap.llm.repeated_spans import drop_repeated_spans
from stockgap.llm.runtime import working_tables
from stockgap.llm.toxicity import drop_toxic
from stockgap.session import build_session, materialize_to_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate sentence spans, keeping the first occurrence of each."""
    return drop_repeated_spans(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning segments with token IDs and checksums."""
    return pack_documents(docs, tokenizer_file(BYTE_BPE)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with working_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_scratch(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write the padded sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
