"""Test the operators' physical plans and the command-line interface."""

import re
from random import Random

import pytest

from foldgrade.llm import queries
from foldgrade.llm.__main__ import main
from foldgrade.sources.tables import read_current_snapshot
from tests.llm.corpus import prose, write_tables
from tests.support import (
    assert_rows_equal,
    capture_physical_plans,
    get_shuffled_columns,
)


@pytest.fixture
def folder(tmp_path):
    text = prose(Random(0), 90, per_line=90)
    return write_tables(
        tmp_path, [(1, text), (2, f"{text}\nmore")], benchmark=[(0, text)]
    )


@pytest.mark.parametrize(
    ("query", "is_native", "text_shuffles"),
    [
        (queries.deduplicated_lines, True, 1),
        (queries.secrets, True, 0),
        (queries.near_duplicates, False, 0),
    ],
)
def test_text_is_shuffled_at_most_once_with_no_cross_join_or_broadcast(
    spark, folder, settings, query, is_native, text_shuffles
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = capture_physical_plans(spark, lambda: query(spark, folder).collect())
    assert get_shuffled_columns(plans).count("text") == text_shuffles
    assert not re.search("Cartesian|Broadcast", "".join(plans))
    assert bool(re.search("Python|InArrow|InPandas", "".join(plans))) != is_native


def test_cli_writes_query_output(spark, folder):
    main(["secrets", "--data", folder, "--output", f"{folder}/found"])
    assert_rows_equal(
        read_current_snapshot(spark, f"{folder}/found").select("doc_id", "spans"),
        [(1, ""), (2, "")],
    )


def test_sentencepiece_roundtrip_uses_single_python_operator(spark, folder, capsys):
    queries.sentencepiece_roundtrip(spark, folder).explain()
    plan = capsys.readouterr().out
    assert len(re.findall("EvalPython|InArrow", plan)) == plan.count("apply(") == 1


def test_token_limit_is_inclusive(spark, tmp_path):
    folder = write_tables(
        tmp_path, [(count, " ".join(["the"] * count)) for count in (4_096, 4_097)]
    )
    counts_df = queries.token_counts(spark, folder).select("n_tokens", "over_limit")
    assert_rows_equal(counts_df, [(4_096, False), (4_097, True)])
