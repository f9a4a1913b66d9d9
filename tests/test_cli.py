"""End-to-end CLI tests, from raw inputs to a prediction lookup."""

import pytest

from foldgrade.cli import main
from foldgrade.plans import grading, scores_sql, streams_sql
from foldgrade.sources.database import Database
from foldgrade.sources.tables import read_current_snapshot
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_input_df,
    collect_rows,
)


def run(command: str) -> None:
    main(command.split())


def test_jobs_consume_upstream_outputs(spark, odd_data, tmp_path, capsys):
    table_path = f"{tmp_path}/load/candidates"
    model_path = f"{tmp_path}/model"
    run(f"load --data {odd_data} --output {tmp_path}/load")
    run(f"reload casp13 --data {odd_data} --table {table_path}")
    run(f"upsert --data {odd_data} --table {table_path}")
    run(f"histogram casp13 --table {table_path} --output {tmp_path}/histogram")
    run(f"export --table {table_path} --output {tmp_path}/export --higher-is-better")
    run(f"refresh --table {table_path} --output {tmp_path}/store --higher-is-better")
    run(f"train --images {tmp_path}/export/images --model {model_path} --grid 2")
    run(
        f"score --images {tmp_path}/store --model {model_path} --output {tmp_path}/score"
    )
    run(f"grade --table {table_path} --model {model_path} --output {tmp_path}/grades")
    assert_rows_equal(
        read_current_snapshot(spark, f"{tmp_path}/histogram"), [(80.0, 1)]
    )
    for predictions_table in ("score/predictions", "grades"):
        capsys.readouterr()
        run(f"lookup t0950 4 --table {tmp_path}/{predictions_table}")
        assert capsys.readouterr().out == "T0950TS001_1\n"


def test_queries_and_streams_write_tables(spark, odd_data, tmp_path):
    run(f"query top_candidates_per_target --data {odd_data} --output {tmp_path}/top")
    assert_matches_sql(
        read_current_snapshot(spark, f"{tmp_path}/top"),
        scores_sql.TOP_CANDIDATES_PER_TARGET,
        odd_data,
    )
    run(f"stream scores --data {odd_data} --output {tmp_path}")
    assert_matches_sql(
        read_current_snapshot(spark, f"{tmp_path}/scores"),
        streams_sql.STREAM_REPORT_SCORES,
        odd_data,
    )


def test_jobs_read_from_the_database(spark, odd_data, tmp_path, settings, capsys):
    database = Database.embedded(spark)
    settings("spark.foldgrade.jdbc.url", database.url)
    run(f"publish candidates --table {odd_data}/stored_candidates.parquet")
    run(f"import --table db:candidates --output {tmp_path}/copy")
    for table in ("db:candidates", f"{tmp_path}/copy"):
        run(f"histogram casp8 --table {table} --output {tmp_path}/histogram")
        assert_matches_sql(
            read_current_snapshot(spark, f"{tmp_path}/histogram"),
            scores_sql.SCORE_HISTOGRAM,
            odd_data,
        )
    create_input_df(spark, "stored_predictions", [("t1a", 4), ("T1b", 3)]).write.jdbc(
        database.url, "unsharded"
    )
    run("lookup T1 4 --table db:unsharded")
    assert capsys.readouterr().out == "t1a\n"
    run(f"publish predictions --table {odd_data}/stored_predictions.parquet")
    run(f"fetch t0950ts003 T09_ 4 --output {tmp_path}/fetched")
    fetched_df = read_current_snapshot(spark, f"{tmp_path}/fetched").select(
        "candidate_id", "found"
    )
    assert_rows_equal(fetched_df, [("T0950TS003_1", True)] * 2 + [("T09_0", False)])


def test_explain_writes_explanations_table(spark, odd_data, tmp_path):
    run(
        f"explain --images {odd_data}/image_files.parquet --model {odd_data} --output {tmp_path}"
    )
    assert_rows_equal(
        read_current_snapshot(spark, str(tmp_path)),
        collect_rows(grading.explain_predictions(spark, odd_data)),
    )


def test_publish_requires_jdbc_url(spark, odd_data):
    with pytest.raises(ValueError, match="spark.foldgrade.jdbc.url"):
        run(f"publish predictions --table {odd_data}/stored_predictions.parquet")


def test_band_edges_must_be_increasing(spark, tmp_path):
    with pytest.raises(ValueError, match="rising band edges"):
        run(
            f"export --table {tmp_path} --output {tmp_path} --band-edges 0 50 25 75 100"
        )
