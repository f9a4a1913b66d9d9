"""Delete later copies of repeated runs of lines, with built-in functions only.

Each line becomes a 128-bit id. A line that occurs once can't be part of a repeat, so such lines only
cut a document into stretches of repeated lines, and the suffix array is built over those stretches.
Texts are shuffled once at most, to meet their runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldgrade.llm.frames import join_document_results, document_key, bind_once
from foldgrade.llm.suffix_array import SuffixArray
from foldgrade.session import materialize_table

# Anything but white space is part of a word.
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def dedup_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1, report: bool = True
) -> DataFrame:
    """Replace ``text`` by what is left; ``report`` adds ``n_lines``, ``n_deleted`` and the deleted ``runs``.

    Lines end at LF and compare exactly. A run goes if it also starts at an earlier line of the same
    document or in an earlier document, and has a word: blank lines alone are layout, and stay. To spare
    short runs, raise ``min_lines`` or ``min_chars``, which counts line breaks too.

    Documents count in order of ``doc_id``, null first, and of a hash of the text where ids are equal.
    Rows that agree in both are one document, and each gets its result. A null text stays null and has no
    lines; a text that loses all its lines becomes empty. ``runs`` has the first ``line`` (from 0) and the
    ``length`` of each maximal run; runs may overlap.
    An empty table stays empty. A text of any length is one row, which must fit in an executor's heap.
    """
    runs = F.sort_array(F.collect_list(F.struct("line", "length"))).alias("repeats")
    repeats = (
        find_repeated_runs(docs)
        .filter(F.col("length") >= min_lines)
        .groupBy("doc_id", "version")
        .agg(runs)
    )

    def delete(lines: Column) -> Column:
        def is_long(run: Column) -> Column:
            # Every line counts a character or more, so that many lines decide it.
            opening = F.slice(
                lines, run["line"] + 1, F.least(run["length"], F.lit(min_chars))
            )
            return F.length(F.array_join(opening, "\n")) + 1 >= min_chars

        def has_word(run: Column) -> Column:
            return F.exists(
                F.slice(lines, run["line"] + 1, run["length"]),
                lambda line: line.rlike(_NON_WHITESPACE_PATTERN),
            )

        deleted = F.filter(
            F.coalesce("repeats", F.array()), lambda run: is_long(run) & has_word(run)
        )
        return bind_once(
            deleted,
            lambda runs: bind_once(
                _lines_outside_runs(lines, runs),
                lambda kept: _result(lines, runs, kept),
            ),
        )

    result = bind_once(F.split("text", "\n"), delete)
    return join_document_results(
        docs, repeats, result if report else F.struct(result["text"].alias("text"))
    )


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``line`` and ``length`` of every maximal run of lines with an earlier copy."""
    stretches = materialize_table(_build_repeated_line_sequences(docs))
    matches = SuffixArray.build(stretches).earlier_matches()
    # A match that ends where an earlier one does is only its tail.
    maximal = matches.groupBy((F.col("position") + F.col("length")).alias("stop")).agg(
        F.min("position").alias("position"), F.max("length").cast("int").alias("length")
    )
    return maximal.join(stretches, "position").select(
        "doc_id", "version", "line", "length"
    )


def _build_repeated_line_sequences(docs: DataFrame) -> DataFrame:
    """The lines that occur more than once, numbered in corpus order, as sequences for the suffix array."""
    lines = materialize_table(
        docs.select(*document_key(), "text")
        .select(
            "doc_id",
            "version",
            F.posexplode(F.split("text", "\n")).alias("line", "content"),
        )
        .selectExpr(
            "doc_id",
            "version",
            "line",
            "xxhash64(content) AS high",
            "xxhash64(1, content) AS low",
        )
    )
    repeated = materialize_table(
        lines.groupBy("high", "low").count().filter("count > 1").drop("count")
    )
    numbered = (
        lines.join(repeated, ["high", "low"], "semi")
        .repartitionByRange("doc_id", "version")
        .distinct()
        .sortWithinPartitions("doc_id", "version", "line")
        .withColumn("position", F.monotonically_increasing_id())
        .withColumn("stretch", F.col("position") - F.col("line"))
    )
    stretch = Window.partitionBy("doc_id", "version", "stretch")
    return numbered.select(
        "doc_id",
        "version",
        "line",
        "position",
        F.struct("high", "low").alias("symbol"),
        F.min("position").over(stretch).alias("begin"),
        (F.max("position").over(stretch) + 1).alias("end"),
    )


def _lines_outside_runs(lines: Column, runs: Column) -> Column:
    """The lines in none of ``runs``, whose starts and ends both ascend."""
    gap_starts = F.array_prepend(
        F.transform(runs, lambda run: run["line"] + run["length"]), 0
    )
    gap_ends = F.array_append(runs["line"], F.size(lines))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda a, b: F.slice(lines, a + 1, F.greatest(b - a, F.lit(0))),
    )
    return F.flatten(gaps)


def _result(lines: Column, runs: Column, kept: Column) -> Column:
    n_lines, n_kept = (
        F.coalesce(F.array_size(own), F.lit(0)).cast("long") for own in (lines, kept)
    )
    return F.struct(
        F.array_join(kept, "\n").alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - n_kept).alias("n_deleted"),
        runs.alias("runs"),
    )
