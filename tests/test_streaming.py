"""Test that streams match batch results regardless of arrival order, restarts and failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from modelyard.operators.columns import create_small_table
from modelyard.sources.tables import read_table
from modelyard.streaming import jobs, sql
from modelyard.streaming.tables import AppendTable, UpsertTable
from tests import odd_tables
from tests.support import make_arrow_table, assert_same_rows, run_sql, write_tables

# Maps each job to (source table, SQL for the expected result, split used to build its saved model).
STREAMING_CASES = {
    jobs.stream_weekly_panel: ("weekly_weather", sql.FILLED_WEATHER, None),
    jobs.stream_movie_statistics: ("ratings", sql.MOVIE_STATISTICS, None),
    jobs.stream_class_accuracy: ("validation_scores", sql.CLASS_ACCURACY, None),
    jobs.stream_score_pairs: ("ratings", sql.SCORED_PAIRS, "train"),
    jobs.stream_encode_documents: ("text_lines", sql.ENCODED_DOCUMENTS, "train"),
}


def append_parquet_file(data_dir, table, rows):
    folder = data_dir / f"{table}.parquet"
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("job", STREAMING_CASES)
def test_late_files_are_ingested_after_restart(spark, tmp_path, store, job):
    table, expected_sql, model_split = STREAMING_CASES[job]
    data_dir = write_tables(tmp_path, pixel_rows=odd_tables.pixel_rows())
    rows = getattr(odd_tables, table)()
    other_rows = [row for row in rows if row[1] != model_split]
    append_parquet_file(
        tmp_path,
        table,
        [row for row in rows if row[1] == model_split] + other_rows[::3],
    )
    assert_same_rows(job(spark, data_dir, store.root), run_sql(expected_sql, data_dir))
    append_parquet_file(tmp_path, table, other_rows[2::3])
    append_parquet_file(tmp_path, table, other_rows[1::3])
    assert_same_rows(
        job(spark, data_dir, store.root, files_per_batch=1),
        run_sql(expected_sql, data_dir),
    )


@pytest.mark.parametrize(
    ("job", "sink", "method"),
    [
        (jobs.stream_movie_statistics, UpsertTable, "upsert"),
        (jobs.stream_score_pairs, AppendTable, "append"),
    ],
)
def test_batch_replay_is_idempotent_after_post_write_failure(
    spark, odd_dir, store, monkeypatch, job, sink, method
):
    original_write = getattr(sink, method)

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("lost before the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sink, method, write_then_fail)
        job(spark, odd_dir, store.root)
    assert_same_rows(
        job(spark, odd_dir, store.root), run_sql(STREAMING_CASES[job][1], odd_dir)
    )


def test_invalid_score_update_removes_its_group(spark, tmp_path, store):
    data_dir = write_tables(tmp_path, pixel_rows=[(1, "train", 0, None)])
    append_parquet_file(
        tmp_path, "validation_scores", [(1, "run", 1, 1, None, None, [1.0] * 7)]
    )
    assert jobs.stream_class_accuracy(spark, data_dir, store.root).first().accuracy == 1
    append_parquet_file(
        tmp_path, "validation_scores", [(2, "run", 1, 1, None, None, None)]
    )
    assert jobs.stream_class_accuracy(spark, data_dir, store.root).isEmpty()


def test_snapshot_supersedes_earlier_batches(spark, store):
    table = UpsertTable(store, "key int, value int", ["key"], snapshot_every=3)
    assert table.read().isEmpty()
    for batch in range(4):
        table.upsert(
            batch,
            create_small_table(spark, [(0, batch), (batch + 1, batch)], table.schema),
        )
    assert dict(table.read().collect()) == {0: 3, 1: 0, 2: 1, 3: 2, 4: 3}
    assert {path.split("/")[-4] for path in table.read().inputFiles()} == {
        "snapshot-2",
        "batch-3",
    }


def test_reads_and_snapshots_prune_unrelated_buckets(spark, store):
    table = UpsertTable(
        store, "key int, value int", ["key"], snapshot_every=2, buckets=8
    )
    table.upsert(
        0, create_small_table(spark, [(key, 0) for key in range(50)], table.schema)
    )
    for batch in range(1, 5):
        table.upsert(batch, create_small_table(spark, [(7, batch)], table.schema))
    assert dict(table.read().collect()) == dict.fromkeys(range(50), 0) | {7: 4}
    matched_df = table.read(matching=create_small_table(spark, [(7,)], "key int"))
    assert (
        matched_df.collect() == [(7, 4)]
        and len({f.split("/")[-2] for f in matched_df.inputFiles()}) == 1
    )
    assert len(store.read_table("snapshot-3").inputFiles()) == 1


def test_stream_reads_table_written_by_ingestion_job(spark, odd_dir, store):
    store.write_table("ratings", read_table(spark, odd_dir, "ratings"))
    result = jobs.stream_movie_statistics(spark, store.root)
    assert_same_rows(result, run_sql(sql.MOVIE_STATISTICS, odd_dir))
