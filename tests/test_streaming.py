"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from foldgrade.plans import streams, streams_sql
from foldgrade.sources.inputs import table_path
from foldgrade.sources.tables import Table
from foldgrade.streaming import extraction, reports
from foldgrade.streaming.feeds import Feed, quarantine_table
from tests import brute_force
from tests.odd_rows import MODEL_TABLES, make_edge_case_tables
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_input_df,
    make_report_text,
)


def run_incremental_batches(spark, query, base_dir: Path, monkeypatch):
    """Append the input in three randomly ordered batches, running ``query`` against the same output after each.

    Except for ``stream_contact_maps``, the second run first crashes after writing its tables
    but before committing its checkpoint, so that its micro-batch is replayed.
    """
    monkeypatch.setattr(streams, "new_folder", lambda *_: str(base_dir / "output"))
    tables = make_edge_case_tables()
    original_start = Feed.start
    input_dir = append_rows(
        base_dir / "input", **{name: tables.pop(name) for name in MODEL_TABLES}
    )
    for rows in tables.values():
        random.Random(1).shuffle(rows)

    def start_and_crash(feed, rows, mode, publish, output):
        def publish_and_crash(batch_df):
            publish(batch_df)
            raise InterruptedError

        return original_start(feed, rows, mode, publish_and_crash, output)

    for batch_index in range(3):
        append_rows(
            base_dir / "input",
            **{name: rows[batch_index::3] for name, rows in tables.items()},
        )
        if batch_index == 1 and query is not streams.stream_contact_maps:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Interrupted"
            ):
                patch.setattr(Feed, "start", start_and_crash)
                query(spark, input_dir)
        result_df = query(spark, input_dir)
    return result_df


@pytest.mark.parametrize(
    "name",
    [
        "stream_score_histogram",
        "stream_overdue_reports",
        "stream_extractor_health",
        "stream_build_candidates",
    ],
)
def test_stream_matches_reference_sql_after_crash(
    spark, odd_data, tmp_path, monkeypatch, name
):
    result_df = run_incremental_batches(
        spark, getattr(streams, name), tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), odd_data)


def test_report_scores_and_quarantine_are_correct_after_crash(
    spark, odd_data, tmp_path, monkeypatch
):
    result_df = run_incremental_batches(
        spark, streams.stream_report_scores, tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, streams_sql.STREAM_REPORT_SCORES, odd_data)
    reason_counts_df = (
        quarantine_table(spark, f"{tmp_path}/output")
        .read()
        .groupBy("reject_reason")
        .count()
    )
    assert_rows_equal(
        reason_counts_df,
        [("no_id", 1), ("no_summary", 3), ("bad_score", 6), ("unscored", 1)],
    )


def test_contact_maps_and_quarantine_are_correct_after_restart(
    spark, odd_data, tmp_path, monkeypatch
):
    result_df = run_incremental_batches(
        spark, streams.stream_contact_maps, tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, streams_sql.STREAM_CONTACT_MAPS, odd_data)
    quarantined_df = extraction.read_contact_maps(
        spark, f"{tmp_path}/output", "quarantined"
    )
    assert_rows_equal(quarantined_df.select("reject_reason"), [("no_atoms",)] * 6)


def expected_latest_grades(input_dir: str) -> list[tuple]:
    sorted_rows = sorted(
        brute_force.readable(input_dir),
        key=lambda row: (row["modified_at"], row["path"]),
    )
    latest_by_id = {row["id"]: row for row in sorted_rows}
    return [
        (image_id, row["path"], *brute_force.grade(input_dir, row["features"]))
        for image_id, row in latest_by_id.items()
    ]


def test_stream_image_scoring(spark, data):
    assert_rows_equal(
        streams.stream_image_scoring(spark, data), expected_latest_grades(data)
    )


def test_image_scoring_and_quarantine_are_correct_after_crash(
    spark, odd_data, tmp_path, monkeypatch
):
    assert_rows_equal(
        run_incremental_batches(
            spark, streams.stream_image_scoring, tmp_path, monkeypatch
        ),
        expected_latest_grades(odd_data),
    )
    unreadable = [
        (row["path"], "unreadable")
        for row in brute_force.images(odd_data)
        if row["pixels"] is None
    ]
    assert_rows_equal(quarantine_table(spark, f"{tmp_path}/output").read(), unreadable)


def report(name: str, hours: float) -> tuple:
    return f"scores/e/T/{name}.lga", "e", make_report_text(50), at(hours)


def test_overdue_flags_use_event_time(spark, tmp_path):
    def ingest_and_get_overdue_ids(
        listing_hours: dict[str, float], report_hours: dict[str, float]
    ) -> list[str]:
        input_dir = append_rows(
            tmp_path / "input",
            candidate_manifest=[
                (f"r/s/e/T/{name}", "e", at(hours))
                for name, hours in listing_hours.items()
            ],
            score_reports=[report(name, hours) for name, hours in report_hours.items()],
        )
        reports.track_overdue(
            Feed(spark, input_dir), f"{tmp_path}/output"
        ).awaitTermination()
        return sorted(
            row.candidate_id
            for row in Table(spark, f"{tmp_path}/output/flags").read().collect()
        )

    assert ingest_and_get_overdue_ids({"a": 0, "b": 60}, {"b": 72}) == []
    assert ingest_and_get_overdue_ids({}, {"unlisted": 73}) == ["a"]
    assert ingest_and_get_overdue_ids({"b": -1, "c": 0.5}, {}) == ["a", "b", "c"]
    assert ingest_and_get_overdue_ids({}, {"a": 72}) == ["b", "c"]


def test_running_query_publishes_after_each_micro_batch(spark, tmp_path):
    input_dir = append_rows(tmp_path / "input", score_reports=[report("a", 0)])
    output_dir = f"{tmp_path}/output"
    query = reports.track_histogram(
        Feed(spark, input_dir, interval="1 second"), output_dir
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(Table(spark, f"{output_dir}/counts").read(), [("e", 50.0, 1)])
        create_input_df(spark, "score_reports", [report("b", 0)]).write.parquet(
            table_path(input_dir, "score_reports"), "append"
        )
        query.processAllAvailable()
        assert_rows_equal(Table(spark, f"{output_dir}/counts").read(), [("e", 50.0, 2)])
    finally:
        query.stop()
