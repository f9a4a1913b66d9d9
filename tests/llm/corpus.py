"""Small synthetic corpora for the tests."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from foldgrade.session import create_small_df

SYLLABLES = "th er an on re in ed nd ha at en es or nt ea ti st ou ing ly é ñ".split()
STOP_WORDS = "the of and to a in is it that for".split()


def words(random: Random, count: int) -> list[str]:
    return [
        (
            random.choice(STOP_WORDS)
            if random.random() < 0.3
            else "".join(random.choices(SYLLABLES, k=random.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(random: Random, count: int, per_line: int = 24) -> str:
    tokens = words(random, count)
    return "\n".join(
        " ".join(tokens[i : i + per_line]).capitalize() + "."
        for i in range(0, count, per_line)
    )


def junk(random: Random, count: int) -> str:
    tokens = words(random, count)
    return random.choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), "$$$ ".join(tokens)]
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII and very long texts, null ids, and duplicate ids and rows."""
    random = Random(0)
    duplicate_text = prose(random, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "  Ünï ▁cödé 中文 𝔘 \x00 <s> <|endoftext|> é ΟΔΟΣ.\r\n\n x\x85y "),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, prose(random, 70)),
        (7, prose(random, 80)),
        (None, prose(random, 55)),
        (None, None),
        (-8, prose(random, 200_000, per_line=500)),
    ]


def documents(spark: SparkSession, rows, *extra_cols: str) -> DataFrame:
    """Create a DataFrame from (id, text) rows. Each column in ``extra_cols`` is filled with its own name."""
    schema = ", ".join(
        ["doc_id BIGINT, text STRING", *(f"`{name}` STRING" for name in extra_cols)]
    )
    return create_small_df(spark, [(*row, *extra_cols) for row in rows], schema)


def write_tables(folder: Path, docs, labels=(), benchmark=()) -> str:
    tables = {
        "documents": (docs, {"doc_id": pa.int64(), "text": pa.string()}),
        "labels": (labels, {"doc_id": pa.int64(), "quality": pa.int32()}),
        "benchmark": (benchmark, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (rows, fields) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_texts(folder: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
