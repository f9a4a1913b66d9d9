"""Parsing of score reports: one text file per candidate that compares it with its native structure."""

from pyspark.sql import DataFrame

from foldgrade.functions.text import last_path_segment, number, once, tokens

# The GDT_TS score is the third-from-last token in the 75 characters starting at this marker.
# The window ignores line breaks, and a score of -1 means that the comparison produced no score.
SUMMARY_MARKER = "SUMMARY(GDT)"
SUMMARY_WINDOW = 75
SCORE_TOKEN_INDEX = -3
UNSCORED = -1


def extract_report_id(path_col: str = "path") -> str:
    """Return SQL for a report's candidate id, the second-to-last dot-separated token of its file name."""
    return rf"try_element_at(split({last_path_segment(path_col)}, r'\.'), -2)"


def parse_reports(reports: DataFrame) -> DataFrame:
    """Replace ``body`` with ``candidate_id`` and either a ``score`` or a ``reject_reason``.

    The reason is the first match among ``no_id``, ``no_summary``, ``bad_score`` and
    ``unscored``. Other scores outside [0, 100] are kept.
    """
    summary_expr = (
        f"substring(body, nullif(instr(body, '{SUMMARY_MARKER}'), 0), {SUMMARY_WINDOW})"
    )
    reason_expr = f"""
        CASE WHEN candidate_id IS NULL THEN 'no_id'
             WHEN summary IS NULL THEN 'no_summary'
             WHEN value IS NULL THEN 'bad_score'
             WHEN value = {UNSCORED} THEN 'unscored' END"""
    return (
        reports.selectExpr(
            "* EXCEPT (body)",
            f"{extract_report_id()} AS candidate_id",
            once(tokens(summary_expr), "summary"),
        )
        .selectExpr(
            "*", once(number(f"try_element_at(summary, {SCORE_TOKEN_INDEX})"), "value")
        )
        .selectExpr(
            "* EXCEPT (summary, value)",
            f"IF({reason_expr} IS NULL, value, NULL) AS score",
            f"{reason_expr} AS reject_reason",
        )
    )


def usable(parsed_reports: DataFrame) -> DataFrame:
    """Return the parsed reports that have an id and a score."""
    return parsed_reports.filter("reject_reason IS NULL").drop("reject_reason")
