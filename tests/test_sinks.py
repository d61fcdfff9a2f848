"""Tests for table sinks under repeated, empty, failed and interrupted writes."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from stockgap.schemas import DATE, LONG, schema
from stockgap.session import new_scratch_dir
from stockgap.sinks.buckets import BucketSpec
from stockgap.sinks.journal import BatchJournal
from stockgap.sinks.merged import UpsertTable
from stockgap.sinks.partitioned import PartitionedTable, overwrite_partitions
from tests.compare import collect_rows
from tests.files import Stop, list_data_files, rewritten_partitions

DATED_SCHEMA = schema(ddate=DATE, n=LONG)
KEYED_SCHEMA = schema(key=LONG, n=LONG)
FIRST, SECOND, THIRD = (date(2024, 1, n) for n in (1, 2, 3))


@pytest.fixture
def table(spark, output):
    table = PartitionedTable(output, DATED_SCHEMA)
    table.replace(
        spark.createDataFrame([(FIRST, 1), (SECOND, 2), (THIRD, 3)], DATED_SCHEMA)
    )
    return table


@pytest.fixture
def sums(output):
    return UpsertTable(
        output,
        KEYED_SCHEMA,
        "key",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        16,
    )


@contextmanager
def crash_after_writing(condition):
    """Simulate a partial write: write only the rows matching ``condition``, then raise ``Stop``."""

    def write_subset_and_crash(df, *args):
        overwrite_partitions(df.where(condition), *args)
        raise Stop

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            "stockgap.sinks.partitioned.overwrite_partitions", write_subset_and_crash
        )
        yield


def test_table_is_empty_before_first_write(output):
    empty_df = PartitionedTable(output, DATED_SCHEMA).read()
    assert (empty_df.columns, empty_df.collect()) == (DATED_SCHEMA.names, [])


def test_replace_overwrites_only_listed_partitions_and_clears_those_without_rows(
    spark, table
):
    files_before = list_data_files(table.location)
    df = spark.createDataFrame([(FIRST, 9), (SECOND, 7), (SECOND, 7)], DATED_SCHEMA)
    for _ in range(2):
        table.replace(df, [SECOND, THIRD])
        assert collect_rows(table.read()) == [(FIRST, 1), (SECOND, 7), (SECOND, 7)]
    assert rewritten_partitions(table.location, files_before) == [
        str(SECOND),
        str(THIRD),
    ]


def test_cleared_partition_can_be_reloaded_and_read_as_plain_parquet(spark, table):
    table.replace(table.read().limit(0))
    table.replace(spark.createDataFrame([(THIRD, 4)], DATED_SCHEMA), [THIRD])
    assert collect_rows(spark.read.parquet(table.location.path), "ddate", "n") == [
        (THIRD, 4)
    ]


def test_failed_write_preserves_existing_rows(table):
    failing_df = table.read().withColumn("n", when(col("n") == 3, raise_error("lost")))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert collect_rows(table.read(), "n") == [(1,), (2,), (3,)]


def test_interrupted_rewrite_recovers_without_overwriting_newer_rows(spark, table):
    existing_df = table.read()
    with crash_after_writing("n < 0"):
        table.rewrite(existing_df.union(existing_df.withColumn("n", -col("n"))))
    table.replace(spark.createDataFrame([(THIRD, 9)], DATED_SCHEMA), [THIRD])
    table.recover()
    assert collect_rows(table.read()) == [
        (FIRST, -1),
        (FIRST, 1),
        (SECOND, -2),
        (SECOND, 2),
        (THIRD, 9),
    ]


def test_journal_records_replayed_batch_once(spark, output):
    journal = BatchJournal(output, DATED_SCHEMA, BucketSpec(1, "n"))
    batch_df = spark.createDataFrame([(FIRST, 1), (THIRD, 3)], DATED_SCHEMA)
    assert (
        journal.record(batch_df, 1)
        == journal.record(batch_df, 1)
        == [(FIRST, 0), (THIRD, 0)]
    )
    assert journal.record(batch_df.where("n = 3"), 10) == [(THIRD, 0)]
    assert journal.record(batch_df.limit(0), 11) == []
    assert collect_rows(journal.read([(SECOND, 0), (THIRD, 0)])) == [(THIRD, 3)] * 2


def test_interrupted_journal_compaction_recovers_without_data_loss(spark, output):
    journal = BatchJournal(output, DATED_SCHEMA, BucketSpec(1, "n"), slots=2)
    batches = [(FIRST, 0), *((SECOND, n) for n in range(1, 7))]
    for batch_id, row in enumerate(batches):
        if batch_id == 4:
            with crash_after_writing("n = 1"):
                journal.record(spark.createDataFrame([row], DATED_SCHEMA), batch_id)
        journal.record(spark.createDataFrame([row], DATED_SCHEMA), batch_id)
    assert collect_rows(journal.read()) == batches
    assert len(list(Path(output.path).glob(f"*/ddate={SECOND}/*/*.parquet"))) == 3


def test_bucket_count_is_fixed_on_first_use(output):
    assert BucketSpec.kept_in(output / "small").count == 1
    assert BucketSpec.kept_in(output, 5) == BucketSpec.kept_in(output) == BucketSpec(5)
    with pytest.raises(ValueError, match="has 5 buckets"):
        BucketSpec.kept_in(output, 6)


def test_merge_rewrites_only_affected_buckets_and_is_idempotent_per_step(
    spark, output, sums
):
    sums.merge(spark.createDataFrame([(key, 1) for key in range(50)], KEYED_SCHEMA))
    files_before = list_data_files(output)
    for _ in range(2):
        sums.merge(spark.createDataFrame([(7, 10)], KEYED_SCHEMA), step="correction")
    assert dict(collect_rows(sums.read())) == dict.fromkeys(range(50), 1) | {7: 11}
    assert len(rewritten_partitions(output, files_before)) == 1
    assert (output / "_staged").names() == []


@pytest.mark.parametrize(("next_step", "expected"), [("second", 2), ("third", 3)])
def test_next_merge_recovers_interrupted_merge(spark, sums, next_step, expected):
    increments_df = spark.createDataFrame([(key, 1) for key in range(50)], KEYED_SCHEMA)
    sums.merge(increments_df, "first")
    with crash_after_writing("key < 25"):
        sums.merge(increments_df, "second")
    sums.merge(increments_df, next_step)
    assert collect_rows(sums.read()) == [(key, expected) for key in range(50)]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(new_scratch_dir(spark, "trial")) for _ in range(2))
    assert first != second
    assert first.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "trial")
