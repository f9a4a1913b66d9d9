"""Validation and parsing of runs of the external extractor, which prints contact maps as lines of numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions import matrices
from foldgrade.functions.arrow import apply_kernel
from foldgrade.functions.text import WHITE_SPACE, number, once, tokens, trim_whitespace
from foldgrade.operators.keys import can_broadcast, checkpoint_with_size
from foldgrade.operators.skew import top_n_per_key

# Fast path for numbers too short to overflow. Nearly all output matches, and is validated without parsing.
_PLAIN_NUMBERS = (
    r"\A(?:0 |\s|-?+[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][-+]?+[0-9]{1,2}+)?+(?!\S))*+\z"
)

_ALL_NUMBERS = (
    f"stdout RLIKE r'{_PLAIN_NUMBERS}' "
    f"OR forall({tokens('stdout')}, token -> {number('token')} IS NOT NULL)"
)
_SQUARE = r"rlike(stdout, concat(r'\A(?:(?:[ \t\x0B\f\r]*+\S++){', side, r'}+[^\S\n]*+(?:\n|\z))++\z'))"

WEIGHTS = rf"try_cast(split({trim_whitespace('stdout')}, r'\s+') AS ARRAY<DOUBLE>)"


def validate_runs(runs: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` to invalid runs and the matrix ``side`` to valid ones.

    The reason is the first match among ``failed``, ``empty``, ``bad_number`` and
    ``not_square``. Trailing whitespace is trimmed from ``stdout``.
    """
    reason_expr = f"""
        CASE WHEN NOT exit_code <=> 0 THEN 'failed'
             WHEN stdout IS NULL OR stdout = '' THEN 'empty'
             WHEN NOT ({_ALL_NUMBERS}) THEN 'bad_number'
             WHEN NOT {_SQUARE} THEN 'not_square' END"""
    trim_expr = f"trim(TRAILING {WHITE_SPACE} FROM stdout)"
    return (
        runs.selectExpr("* EXCEPT (stdout)", once(trim_expr, "text"))
        .withColumnRenamed("text", "stdout")
        .selectExpr("*", once(r"array_size(split(stdout, '\n'))", "side"))
        .selectExpr("*", once(reason_expr, "reject_reason"))
        .withColumn("side", F.expr("IF(reject_reason IS NULL, side, NULL)"))
    )


def parse_matrices(runs: DataFrame) -> DataFrame:
    """Deduplicate runs by ``run_id`` and return each one's row-major ``weights`` or ``reject_reason``."""
    return validate_runs(runs.dropDuplicates(["run_id"])).selectExpr(
        "run_id",
        "object_key",
        "side",
        f"IF(reject_reason IS NULL, {WEIGHTS}, NULL) AS weights",
        "reject_reason",
    )


def get_latest_valid_output(runs: DataFrame) -> DataFrame:
    """Return ``object_key`` and ``stdout`` of each key's valid run with the highest ``run_id``.

    The text is several times smaller than the matrix, so parse it after any join.
    """
    valid_runs = validate_runs(runs).filter("reject_reason IS NULL")
    return top_n_per_key(valid_runs, ["object_key"], "run_id DESC").select(
        "object_key", "stdout"
    )


def pack_output(df: DataFrame) -> DataFrame:
    """Replace a valid run's ``stdout`` with ``contact_map``, its serialized matrix.

    Serialization needs Python anyway, and the text transfers to the worker faster than parsed numbers.
    """

    def kernel(stdout: str | None) -> tuple | None:
        return None if stdout is None else (matrices.serialize_matrix_text(stdout),)

    return apply_kernel(df, kernel, ["stdout"], "contact_map BINARY")


def get_run_statuses(runs: DataFrame) -> DataFrame:
    """Return each run's key, id and ``reject_reason``, skipping validation if that column already exists."""
    validated_runs = runs if "reject_reason" in runs.columns else validate_runs(runs)
    return validated_runs.select("object_key", "run_id", "reject_reason")


def select_best_runs(runs: DataFrame) -> DataFrame:
    """Return each key's latest valid ``run_id``, falling back to its latest run and ``reject_reason``.

    The output is validated before the shuffle, so only keys, ids and reasons are shuffled.
    """
    order_by = "reject_reason IS NULL DESC, run_id DESC"
    return top_n_per_key(get_run_statuses(runs), ["object_key"], order_by).drop(
        "position"
    )


def without_other_runs(
    runs: DataFrame, chosen: DataFrame, size_bound: int
) -> DataFrame:
    """Filter ``runs`` to those whose ``run_id`` is in ``chosen``, without shuffling them.

    The ids are broadcast as a bitmap with 64 ids per row, which scales to a few hundred million runs.
    Its size is measured unless ``size_bound``, in bytes, shows that it can be broadcast. If it is too
    large, ``runs`` is returned unfiltered.
    """
    word_expr = "shiftright(run_id, 6) AS word"
    bit_expr = "shiftleft(1L, int(run_id & 63))"
    bitmap = chosen.groupBy(F.expr(word_expr)).agg(
        F.expr(f"bit_or({bit_expr}) AS bits")
    )
    if not can_broadcast(size_bound):
        bitmap, size_bytes = checkpoint_with_size(bitmap)
        if not can_broadcast(size_bytes):
            return runs
    joined_df = runs.selectExpr("*", word_expr).join(F.broadcast(bitmap), "word")
    return joined_df.filter(f"(bits & {bit_expr}) != 0").drop("word", "bits")


def backlog(keys: DataFrame, runs: DataFrame, structure_files: DataFrame) -> DataFrame:
    """Return the distinct ``keys`` that have no valid run, with their attempt count and failure reason."""
    run_history = (
        validate_runs(runs)
        .groupBy("object_key")
        .agg(
            F.expr("count(DISTINCT run_id) AS attempts"),
            F.expr("bool_or(reject_reason IS NULL) AS extracted"),
            F.expr("max_by(exit_code, run_id) AS exit_code"),
        )
    )
    file_keys = structure_files.selectExpr("object_key", "true AS has_file")
    return (
        keys.join(run_history, "object_key", "left")
        .filter("extracted IS NOT TRUE")
        .join(file_keys, "object_key", "left")
        .selectExpr(
            "object_key",
            "coalesce(attempts, 0) AS attempts",
            """CASE WHEN attempts IS NULL THEN 'never_run'
                    WHEN exit_code IS NULL THEN 'timed_out'
                    WHEN exit_code = 0 THEN 'bad_output'
                    ELSE 'failed' END AS reason""",
            "has_file IS TRUE AS has_file",
        )
    )
