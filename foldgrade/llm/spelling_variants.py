"""Group spelling variants by linking each word to a much more frequent word at edit distance 1.

Every prefix is a node in a trie of the words, and every suffix is a node in a trie of the reversed words. A
(prefix, suffix) pair of node IDs is an *edit key*: a pattern with one wildcard that matches one letter or
none. Words that share a key differ by exactly one substitution, insertion or deletion, so no verification
step is needed. A key matches at most one word per letter of the alphabet, plus one for the empty match.
Words are counted and compared by aggregating over each key, so word pairs are never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions.text import ascii_lower, literal
from foldgrade.llm.word_trie import LETTERS_PER_RANGE, with_shared_paths
from foldgrade.operators.skew import SaltingPlan
from foldgrade.session import materialize_table

# Matches runs of ASCII letters and characters from the upper range of Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"

MIN_LENGTH = 5
MIN_COUNT = 3
MIN_RATIO = 2

_FORMS_PER_SLICE = 1_000_000


def extract_word_occurrences(docs: DataFrame, word_pattern: str = LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``word_pattern``, with ASCII letters lowercased.

    The full text is searched. Null and empty texts produce no rows, duplicate rows are not removed, and other
    columns are ignored.
    """
    words_expr = (
        f"regexp_extract_all({ascii_lower('text')}, {literal(word_pattern)}, 0)"
    )
    return docs.selectExpr("doc_id", f"explode({words_expr}) AS word")


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
    letters_per_stretch: int = LETTERS_PER_RANGE,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's count, and ``n_near`` is the number of qualifying words at edit distance 1, measured in
    code points. ``form`` is the most frequent of those neighbours, with ties broken by code-point order, if its
    count ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the last word
    in the chain of ``form`` links, or the word itself if it has no ``form``.

    Null words are skipped, other columns are ignored, and empty input returns no rows. Word length is unlimited
    and cost is linear in it. ``letters_per_stretch`` controls task size and does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = materialize_table(counts.filter(F.col("n") >= min_count))
    for word_expr, path_col in (("word", "prefixes"), ("reverse(word)", "suffixes")):
        words = materialize_table(
            with_shared_paths(words, word_expr, path_col, letters_per_stretch)
        )
    words = words.withColumnRenamed("prefixes_order", "id")

    neighbour_stats = _aggregate_neighbours(_build_edit_keys(words))
    word_lookup = words.selectExpr("id AS best_id", "word AS best")
    joined = words.select("id", "word", "n").join(
        neighbour_stats.join(word_lookup, "best_id"), "id", "left"
    )
    has_form = F.col("best_n") >= F.col("n") * min_ratio
    form_links = materialize_table(
        joined.select(
            "word",
            F.when(has_form, F.col("best")).alias("form"),
            "n",
            F.expr("coalesce(n_near, 0) AS n_near"),
            F.when(has_form, F.col("best_n")).alias("form_n"),
        )
    )
    variants = form_links.join(_resolve_form_roots(form_links), "form")
    root_words = form_links.filter("form IS NULL").withColumn("root", F.col("word"))
    return variants.unionByName(root_words).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _build_edit_keys(words: DataFrame) -> DataFrame:
    """Return each word's edit keys, built from the ``prefix`` and ``suffix`` nodes it shares with other words.

    ``filled`` is true if the wildcard matches a letter. Deleting any letter from a run of repeated letters gives
    the same word, so ``counts`` is true only for the first letter of the run, to avoid double counting.
    """
    edit_types = words.selectExpr(
        "*", "explode(array(0, 1)) AS filled", "length(word) - filled AS around"
    )
    position_bounds = edit_types.selectExpr(
        "*",
        "greatest(around - size(suffixes) + 1, 0) AS low",
        "least(size(prefixes) - 1, around) AS high",
    )
    edit_positions = position_bounds.filter("low <= high").selectExpr(
        "*", "split(word, '') AS letters", "sequence(low, high) AS places"
    )
    return edit_positions.selectExpr("*", "explode(places) AS place").selectExpr(
        "prefixes[place] AS prefix",
        "suffixes[around - place] AS suffix",
        "id",
        "n",
        "filled = 1 AS filled",
        "filled = 1 AND NOT get(letters, place) <=> get(letters, place - 1) AS counts",
    )


def _aggregate_neighbours(edit_keys: DataFrame) -> DataFrame:
    """For each word with neighbours, return ``n_near`` and the most frequent word among them and itself."""
    key_window = "OVER (PARTITION BY prefix, suffix)"
    key_stats = edit_keys.selectExpr(
        "*",
        f"count(*) {key_window} AS n_words",
        f"count_if(filled) {key_window} AS n_filled",
        f"count_if(counts) {key_window} AS n_longer",
        f"max(struct(n, -id AS earliness)) {key_window} AS best",
    )
    neighbour_count = "CASE WHEN NOT filled THEN n_longer WHEN counts THEN n_words - 1 ELSE n_filled - 1 END"
    totals = (
        key_stats.filter("n_words > 1")
        .groupBy("id")
        .agg(F.expr(f"sum({neighbour_count}) AS n_near"), F.max("best").alias("best"))
    )
    return totals.selectExpr(
        "id", "n_near", "best.n AS best_n", "-best.earliness AS best_id"
    )


def _resolve_form_roots(form_links: DataFrame) -> DataFrame:
    """Resolve the ``root`` of every ``form`` by pointer doubling.

    Counts grow geometrically along a chain, so chains are short and the loop converges in a few iterations.
    """
    pointers = form_links.selectExpr(
        "word AS form", "coalesce(form, word) AS root", "form IS NULL AS is_done"
    )
    forms = materialize_table(
        pointers.join(form_links.select("form").dropna(), "form", "semi")
    )
    while not (unresolved := forms.filter("NOT is_done").drop("is_done")).isEmpty():
        next_hops = forms.selectExpr("form AS root", "root AS further", "is_done")
        updated = SaltingPlan.for_join(unresolved, ["root"], _FORMS_PER_SLICE).join(
            unresolved, next_hops
        )
        updated = updated.selectExpr("form", "further AS root", "is_done")
        forms = materialize_table(forms.filter("is_done").unionByName(updated))
    return forms.drop("is_done")
