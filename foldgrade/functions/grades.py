"""Spark SQL expressions for quality classes and the train/test split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from foldgrade.functions.text import literal

# The score of a native (experimentally solved) structure compared with itself.
NATIVE_SCORE = 100.0

# Edges of the four score bands; each band includes its upper edge.
BAND_EDGES = (-0.1, 25.0, 50.0, 75.0, 100.0)

# Image folder name for each label.
CLASS_FOLDERS = {4: "excellent", 3: "good", 2: "not_good", 1: "bad"}
LABELS = tuple(sorted(CLASS_FOLDERS))

# SQL LIKE patterns for the candidate ids of each split.
TRAINING_PATTERNS = (
    "T038",
    "T039%",
    "T040%",
    "T041%",
    "T042%",
    "T043%",
    "T044%",
    "T046%",
    "T047%",
    "T048%",
    "T049%",
    "T050%",
    "T051%",
    "T055%",
    "T056%",
    "T057%",
    "T058%",
)
TEST_PATTERNS = ("T095%",)

HAS_VALID_SCORE = "score BETWEEN 0 AND 100"


@dataclass(frozen=True)
class Bands:
    """Bins scores into the labels 1 to 4.

    The default assigns label 4 ("excellent") to the *lowest* scores, matching existing image folders
    and predictions. Set ``higher_is_better`` to make the folder names reflect actual quality.
    """

    edges: Sequence[float] = BAND_EDGES
    higher_is_better: bool = False

    def __post_init__(self) -> None:
        is_increasing = all(low < high for low, high in pairwise(self.edges))
        if len(self.edges) != len(LABELS) + 1 or not is_increasing:
            raise ValueError(
                f"need {len(LABELS) + 1} rising band edges, got {self.edges}"
            )

    @classmethod
    def of_record(cls, metadata: Mapping) -> Bands:
        """Restore the bands from version metadata produced by :meth:`note`, falling back to the defaults."""
        edges, higher_is_better = metadata.get("bands", (BAND_EDGES, False))
        return cls(tuple(edges), higher_is_better)

    def note(self) -> dict:
        """Return the metadata to store with images and models so their labels can be mapped back to scores."""
        return {"bands": [list(self.edges), self.higher_is_better]}

    def ranges(self) -> dict[int, tuple[float, float]]:
        """Return the lower and upper edge of each label's band."""
        labels = LABELS if self.higher_is_better else reversed(LABELS)
        return dict(zip(labels, pairwise(self.edges), strict=True))

    def midpoints(self) -> dict[int, float]:
        """Return the midpoint of each label's band, clamping negative lower edges to 0."""
        return {
            label: (max(low, 0) + high) / 2
            for label, (low, high) in self.ranges().items()
        }

    def label(self, score_col: str = "score") -> str:
        """Build a SQL expression for the label of ``score_col``; null for NaN and out-of-range scores."""
        cases = " ".join(
            f"WHEN {score_col} > {low}D AND {score_col} <= {high}D THEN {label}"
            for label, (low, high) in self.ranges().items()
        )
        return f"CASE {cases} END"


@dataclass(frozen=True)
class Splits:
    """Assigns candidates to the train or test split by case-sensitive LIKE patterns on their ids."""

    train: Sequence[str] = TRAINING_PATTERNS
    test: Sequence[str] = TEST_PATTERNS

    def selects(self) -> str:
        """Build a predicate for ids in either split that can be pushed down to Parquet and JDBC scans."""
        return _like_any_expr([*self.train, *self.test])

    def split(self) -> str:
        """Build a SQL expression that evaluates to ``train``, ``test`` or null."""
        return (
            f"CASE WHEN {_like_any_expr(self.train)} THEN 'train' "
            f"WHEN {_like_any_expr(self.test)} THEN 'test' END"
        )


def _like_any_expr(patterns: Sequence[str]) -> str:
    predicate = " OR ".join(
        f"candidate_id LIKE {literal(pattern)}" for pattern in patterns
    )
    return f"({predicate or 'false'})"


def label_to_folder(label_col: str) -> str:
    """Build a SQL expression that maps ``label_col`` to its class folder name."""
    cases = " ".join(
        f"WHEN {label} THEN '{folder}'" for label, folder in CLASS_FOLDERS.items()
    )
    return f"CASE {label_col} {cases} END"


def folder_to_label(folder_col: str) -> str:
    """Build a SQL expression that maps ``folder_col`` to its label; null for unknown folder names."""
    cases = " ".join(
        f"WHEN '{folder}' THEN {label}" for label, folder in CLASS_FOLDERS.items()
    )
    return f"CASE {folder_col} {cases} END"


def round_score(score_col: str = "score") -> str:
    """Build a SQL expression that rounds ``score_col`` half to even and normalizes negative zero."""
    return f"rint({score_col}) + 0D"
