"""Readers for all job inputs: Parquet tables, text manifests and directories of raw files.

Inputs come in two forms. A location that ends in ``.parquet``, or a table written by a job, is an
archive with one row per line or file; any other location holds the raw files. Readers accept one or
more locations and return the same columns for both forms. Manifests and reports may also be passed
as a mapping from each edition to its text file or directory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from foldgrade.functions.grades import CLASS_FOLDERS, Bands
from foldgrade.functions.text import literal
from foldgrade.operators.keys import filter_by_keys
from foldgrade.schemas import SCHEMAS
from foldgrade.session import create_small_df, use_small_batches
from foldgrade.sources import storage
from foldgrade.sources.database import Database
from foldgrade.sources.files import fetch_files, read_lines, add_file_references
from foldgrade.sources.listing import read_folder_metadata, list_files
from foldgrade.sources.tables import Table, read_current_snapshot

Locations = str | Sequence[str]
EditionLocations = Locations | Mapping[str, str]

_DATABASE_PREFIX = "db:"
_GLOB_CHARS_PATTERN = r"[][{}*?\\]"
_CONTENT_AS_TEXT_EXPR = "make_valid_utf8(string(content))"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``; see :func:`read_location`."""
    return read_location(spark, table_path(data_dir, name), name)


def read_location(
    spark: SparkSession, location: str, name: str, where: str | None = None
) -> DataFrame:
    """Read plain Parquet with the declared schema of table ``name``, or a versioned table written by a job.

    ``db:NAME`` refers to a table in the session's SQL database, with the ``where`` filter pushed down.
    """
    use_small_batches(spark)
    if location.startswith(_DATABASE_PREFIX):
        return Database.of_session(spark).read_table(
            spark, location.removeprefix(_DATABASE_PREFIX), where
        )
    if not location.endswith(".parquet") and Table(spark, location).exists():
        df = read_current_snapshot(spark, location)
    else:
        df = spark.read.schema(SCHEMAS[name]).parquet(location)
    return df.filter(where) if where else df


def read_candidate_manifests(
    spark: SparkSession, locations: EditionLocations
) -> DataFrame:
    """The lines of all editions' manifests. A folder for all editions has text files in ``edition=NAME/``."""

    def read_raw(location: str, edition: str | None = None) -> DataFrame:
        if edition is None and storage.subfolders(spark, location, "edition=*"):
            lines_df = spark.read.schema("object_key STRING, edition STRING").text(
                location, lineSep="\n"
            )
        else:
            error_expr = "string(raise_error('name each edition, or keep manifests in folders edition=NAME'))"
            edition_expr = error_expr if edition is None else literal(edition)
            lines_df = _read_text_lines(spark, location).selectExpr(
                "object_key", f"{edition_expr} AS edition"
            )
        return lines_df.selectExpr("*", "timestamp(NULL) AS listed_at")

    return _read_and_union(spark, locations, "candidate_manifest", read_raw)


def read_native_manifests(spark: SparkSession, locations: Locations) -> DataFrame:
    """Read the native manifest lines. Raw input is a text file or a directory of text files."""
    return _read_and_union(
        spark,
        locations,
        "native_manifest",
        lambda location: _read_text_lines(spark, location),
    )


def read_score_reports(spark: SparkSession, locations: EditionLocations) -> DataFrame:
    """Read one row per report. Raw files are at ``EDITION/TARGET/FILE``, or ``TARGET/FILE`` for one edition."""

    def read_raw(root: str, edition: str | None = None) -> DataFrame:
        if edition is None:
            paths_df = list_files(
                spark, root, storage.subfolders(spark, root), fan_out=1
            )
            depth = 3
            prefix = "scores/"
            edition_expr = "substring_index(path, '/', 1)"
        else:
            paths_df = list_files(spark, root, fan_out=1)
            depth = 2
            prefix = f"scores/{edition}/"
            edition_expr = literal(edition)
        return fetch_files(
            paths_df.filter(f"size(split(path, '/')) = {depth}"), root
        ).selectExpr(
            f"concat({literal(prefix)}, path) AS path",
            f"{edition_expr} AS edition",
            f"{_CONTENT_AS_TEXT_EXPR} AS body",
            "modified_at",
        )

    return _read_and_union(spark, locations, "score_reports", read_raw)


def read_structure_files(
    spark: SparkSession, locations: Locations, keys: DataFrame | None = None
) -> DataFrame:
    """Read one row per coordinate file. A raw file's key is its path relative to the directory.

    If ``keys`` is given, only matching files are fetched or shuffled.
    """

    def apply_key_filter(df: DataFrame) -> DataFrame:
        return df if keys is None else filter_by_keys(df, keys, "object_key")

    def read_raw(root: str) -> DataFrame:
        paths_df = list_files(spark, root, fan_out=4).selectExpr(
            "*", "path AS object_key"
        )
        files_df = fetch_files(
            paths_df if keys is None else paths_df.join(keys, "object_key", "semi"),
            root,
        )
        return files_df.selectExpr(
            "object_key", f"{_CONTENT_AS_TEXT_EXPR} AS body", "modified_at"
        )

    return _read_and_union(
        spark, locations, "structure_files", read_raw, apply_key_filter
    )


def read_image_files(
    spark: SparkSession,
    locations: Locations,
    split: str | None = None,
    *,
    deferred: bool = False,
) -> DataFrame:
    """Read one row per image file, optionally for a single split. Raw files are at ``SPLIT/CLASS/ID``.

    A feature table may be used in place of the images; it has ``features`` instead of ``content``.
    Set ``deferred`` when the rows go directly to an image operator and ``modified_at`` is not needed: files
    from a single directory are then fetched lazily, in the same pass that decodes them.
    """

    def read_raw(root: str) -> DataFrame:
        if split:
            paths_df = list_files(spark, root, get_class_folders(split))
        else:
            paths_df = list_files(spark, root, fan_out=2)
        if deferred and len(_normalize_locations(locations)) == 1:
            return add_file_references(paths_df, root).selectExpr(
                "concat('images/', path) AS path", "content"
            )
        return fetch_images(paths_df, root)

    files_df = _read_and_union(spark, locations, "image_files", read_raw)
    return (
        files_df.filter(f"startswith(path, {literal(f'images/{split}/')})")
        if split
        else files_df
    )


def get_class_folders(*splits: str) -> list[str]:
    """Return the relative ``SPLIT/CLASS`` directories for ``splits``."""
    return [f"{split}/{name}" for split in splits for name in CLASS_FOLDERS.values()]


def fetch_images(paths_df: DataFrame, root: str) -> DataFrame:
    """Fetch the listed images under ``root`` as rows with the ``image_files`` schema."""
    return fetch_files(paths_df, root).selectExpr(
        "concat('images/', path) AS path", "content", "modified_at"
    )


def read_score_bands(spark: SparkSession, locations: Locations) -> Bands:
    """Read the score bands used to label images or train a model, or the default if none are recorded."""
    all_bands = [
        Bands.of_record(
            Table(spark, location).record() or read_folder_metadata(spark, location)
        )
        for location in _normalize_locations(locations)
    ]
    if any(bands != all_bands[0] for bands in all_bands):
        raise ValueError("these images were filed by different score bands")
    return all_bands[0]


def _read_text_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines at ``location``, treating it as a glob only if the literal path does not exist."""
    is_hidden = re.search(r"(?:^|/)(?!\.\.?/*$)[._][^/]*/*$", location)
    if is_hidden and not storage.is_folder(spark, location):
        # Spark's built-in reader skips hidden files.
        return read_lines(spark, location).toDF("object_key")
    if re.search(_GLOB_CHARS_PATTERN, location) and storage.exists(spark, location):
        location = re.sub(_GLOB_CHARS_PATTERN, r"\\\g<0>", location)
    reader = spark.read.schema("object_key STRING")
    return reader.text(f"{location}/*" if is_hidden else location, lineSep="\n")


def _normalize_locations(locations: Locations) -> Sequence[str]:
    return [locations] if isinstance(locations, str) else locations


def _read_and_union(
    spark: SparkSession,
    locations: EditionLocations,
    name: str,
    read_raw: Callable[..., DataFrame],
    transform_archive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    use_small_batches(spark)
    if isinstance(locations, Mapping):
        dfs = [read_raw(location, edition) for edition, location in locations.items()]
    else:
        dfs = [
            (
                transform_archive(read_location(spark, location, name))
                if location.rstrip("/").endswith(".parquet")
                or Table(spark, location).exists()
                else read_raw(location)
            )
            for location in _normalize_locations(locations)
        ]
    return reduce(
        DataFrame.unionByName, dfs or [create_small_df(spark, [], SCHEMAS[name])]
    )


@dataclass(frozen=True)
class LoadSources:
    """Input locations for a load. Maps are derived from either the extractor runs or the structure files."""

    candidate_manifest: EditionLocations
    native_manifest: Locations
    score_reports: EditionLocations
    extractor_runs: str | None = None
    structure_files: Locations | None = None

    @classmethod
    def of_tables(cls, data_dir: str) -> LoadSources:
        """Point every source at its Parquet archive in ``data_dir``."""
        return cls(*(table_path(data_dir, field.name) for field in fields(cls)))

    def with_editions(self, editions: Iterable[Sequence[str]]) -> LoadSources:
        """Return a copy with manifests and reports from ``(edition, manifest file, report directory)`` triples."""
        manifests, reports = {}, {}
        for edition, manifest_path, report_dir in editions:
            if edition in manifests:
                raise ValueError("each edition may be named once")
            manifests[edition], reports[edition] = manifest_path, report_dir
        return replace(self, candidate_manifest=manifests, score_reports=reports)

    def manifests(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the candidate and native manifest lines."""
        return (
            read_candidate_manifests(spark, self.candidate_manifest),
            read_native_manifests(spark, self.native_manifest),
        )

    def reports(self, spark: SparkSession) -> DataFrame:
        """Read the score reports."""
        return read_score_reports(spark, self.score_reports)

    def runs(self, spark: SparkSession) -> DataFrame:
        """Read the extractor runs."""
        if self.extractor_runs is None:
            raise ValueError("this job needs the location of the extractor's runs")
        return read_location(spark, self.extractor_runs, "extractor_runs")

    def structures(
        self, spark: SparkSession, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the structure files, optionally only those whose ``object_key`` is in ``keys``."""
        if self.structure_files is None:
            raise ValueError("this job needs the location of the structure files")
        return read_structure_files(spark, self.structure_files, keys)
