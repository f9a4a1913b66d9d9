"""Build a generalized suffix array by distributed prefix doubling, using only built-in Spark functions.

Input rows have ``position``, ``symbol``, and the ``begin`` and ``end`` (exclusive) of the sequence's
contiguous position range. No step collects all suffixes with a common prefix into one task: ranks are
computed with map-side partial aggregation and joined back with joins that Spark can split on skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldgrade.llm.frames import materialize_keys


@dataclass(frozen=True)
class SuffixArray:
    """Suffix ranks after each round of prefix doubling (Manber and Myers 1993).

    In ``levels[k]``, suffixes have the same ``rank`` if their first 2^k symbols match, and ranks follow
    the lexicographic order of those symbols. A rank therefore identifies a suffix array interval whose
    longest common prefix (LCP) is at least that long, and ``first`` is the interval's minimum position.
    A sequence is dropped from later rounds once 2^k covers it, so long sequences add no work for short ones.
    """

    levels: list[DataFrame]

    @classmethod
    def build(cls, sequences: DataFrame) -> SuffixArray:
        """Rank the suffixes of ``sequences``. The input is scanned three times."""
        max_length = sequences.agg(F.max(F.col("end") - F.col("begin"))).first()[0] or 1
        levels = [_rank_suffixes(sequences, ["symbol"], 1)]
        for level in range(1, (max_length - 1).bit_length() + 1):
            remaining = levels[-1].filter(f"end - begin > {2 ** (level - 1)}")
            levels.append(
                _rank_suffixes(
                    remaining.withColumnRenamed("rank", "head"),
                    ["head", "ahead"],
                    2**level,
                )
            )
        return cls(levels)

    def positions(self) -> DataFrame:
        """Return the suffix array: every ``position``, sorted by suffix with ties broken by position."""
        ranks = F.sort_array(F.collect_list(F.struct("level", "rank"))).alias("ranks")
        # Once a level covers a whole suffix, later levels add no ordering information.
        required_levels = self._all_levels().filter(
            "end - position > shiftleft(1L, level) DIV 2"
        )
        return (
            required_levels.groupBy("position")
            .agg(ranks)
            .orderBy("ranks", "position")
            .drop("ranks")
        )

    def earlier_matches(self) -> DataFrame:
        """Return the ``length`` and a ``source`` position of the longest earlier match for each ``position``.

        The match is the deepest LCP interval that contains both the suffix and an earlier position. The levels
        give its depth to within a factor of two, and each lower level then determines one more bit of it.
        """
        initial_matches = materialize_keys(
            self._all_levels()
            .filter("first < position")
            .groupBy("position", "end")
            .agg(F.max("level").alias("level"), F.max("first").alias("source"))
            .withColumn("length", F.expr("least(shiftleft(1L, level), end - position)"))
        )
        can_extend = F.expr("level > 0 AND position + length < end")
        matches = initial_matches.filter(can_extend)
        for level in reversed(range(matches.agg(F.max("level")).first()[0] or 0)):
            matches = materialize_keys(self._deepen(matches, level))
        return (
            initial_matches.filter(~can_extend)
            .unionByName(matches)
            .select("position", "length", "source")
        )

    def _deepen(self, matches: DataFrame, level: int) -> DataFrame:
        """Split each interval by the next 2^level symbols, and extend matches that aren't first in a subinterval.

        The first position in a subinterval has no longer match, so it is either still in this interval
        or is the interval's source.
        """
        interval_keys = ["source", "length"]
        step = 2**level
        blocks = self.levels[level].filter(
            f"position > begin AND position + {step} <= end"
        )
        subintervals = materialize_keys(
            matches.filter(f"level > {level}")
            .select(
                *interval_keys,
                F.explode(F.array("position", "source")).alias("position"),
            )
            .distinct()
            .withColumn("next", F.col("position") + F.col("length"))
            .join(blocks.selectExpr("position AS next", "rank"), "next")
        )
        min_positions = materialize_keys(
            subintervals.groupBy(*interval_keys, "rank").agg(
                F.min("position").alias("first")
            )
        )
        extended = subintervals.join(min_positions, [*interval_keys, "rank"]).filter(
            "first < position"
        )
        return matches.join(
            extended.select("position", "first"), "position", "left"
        ).selectExpr(
            "position",
            "end",
            "level",
            "coalesce(first, source) AS source",
            f"length + IF(first IS NULL, 0, {step}) AS length",
        )

    def _all_levels(self) -> DataFrame:
        level_dfs = [
            df.withColumn("level", F.lit(level)) for level, df in enumerate(self.levels)
        ]
        return reduce(DataFrame.unionByName, level_dfs)


def _rank_suffixes(
    suffixes: DataFrame, keys: list[str], prefix_length: int
) -> DataFrame:
    """Rank suffixes by ``keys``, which encode ``prefix_length`` symbols. ``ahead`` is the rank at that offset."""
    intervals = suffixes.groupBy(*keys).agg(F.min("position").alias("first"))
    # Materialize the generated IDs so they stay stable if a downstream task is retried.
    ranked = materialize_keys(
        intervals.orderBy(*keys).withColumn("rank", F.monotonically_increasing_id())
    )
    lead_rank = F.lead("rank", prefix_length, -1).over(
        Window.partitionBy("begin").orderBy("position")
    )
    joined = suffixes.select("position", "begin", "end", *keys).join(ranked, keys)
    return materialize_keys(
        joined.select(
            "position", "begin", "end", "rank", "first", lead_rank.alias("ahead")
        )
    )
