"""Fuzz tests comparing the parsers with their reference SQL on thousands of randomly corrupted inputs.

All inputs are synthetic and deliberately malformed.
"""

import random

import pytest

from foldgrade.plans import loading, loading_sql, structures, structures_sql
from tests.support import (
    append_rows,
    assert_matches_sql,
    at,
    make_atom_line,
    make_report_text,
)

NOISE_TOKENS = [
    *" \t\n\v\f\r\x1c\x85\xa0+-.eE019dfxN/,é٣\N{GRINNING FACE}",
    "\r\n",
    "e400",
    "Infinity",
    "ENDMDL",
    "",
]


@pytest.fixture(scope="module")
def corrupted(spark, tmp_path_factory):
    rng = random.Random(6)

    def corrupt(text: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text))
            text = text[:index] + rng.choice(NOISE_TOKENS) + text[index + 1 :]
        return text

    def make_corrupted_structure() -> str:
        lines = [
            make_atom_line(n // 2, n * 1.5, -n, 10.0)[: rng.choice([54, 54, 78])]
            for n in range(20)
        ]
        return "".join(corrupt(line) + "\n" for line in lines)

    keys = [f"raw/native/e/{n}" for n in range(300)]
    return append_rows(
        tmp_path_factory.mktemp("corrupted"),
        candidate_manifest=[(corrupt("r/s/e/T/a"), "e", None) for _ in range(2000)],
        native_manifest=[(key,) for key in keys],
        structure_files=[(key, make_corrupted_structure(), at(0)) for key in keys],
        score_reports=[
            (
                f"{n}/{corrupt('a.b.lga')}",
                "e",
                corrupt(make_report_text(-1.0 + n % 9)),
                at(0),
            )
            for n in range(4000)
        ],
        extractor_runs=[
            (n, f"k{n}", corrupt("0 1.25\n-12 0\n"), 0, at(0)) for n in range(4000)
        ],
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (loading.candidate_keys, loading_sql.CANDIDATE_KEYS),
        (loading.drop_unscored, loading_sql.DROP_UNSCORED),
        (loading.matrices_from_text, loading_sql.MATRICES_FROM_TEXT),
        (loading.pack_contact_maps, loading_sql.PACK_CONTACT_MAPS),
        (structures.structure_atoms, structures_sql.STRUCTURE_ATOMS),
    ],
    ids=["keys", "reports", "matrices", "packed maps", "atoms"],
)
def test_parser_matches_sql_on_corrupted_text(spark, corrupted, query, sql):
    assert_matches_sql(query(spark, corrupted), sql, corrupted)
