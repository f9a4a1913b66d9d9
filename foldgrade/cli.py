"""Command-line interface: one subcommand per job, plus ``query`` for the built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from foldgrade.functions.grades import (
    BAND_EDGES,
    TEST_PATTERNS,
    TRAINING_PATTERNS,
    Bands,
    Splits,
)
from foldgrade.jobs import (
    audit,
    end_to_end,
    export,
    extract,
    grade,
    load,
    retrieve,
    train,
)
from foldgrade.jobs.run_log import Waves
from foldgrade.operators.extractor import TIMEOUT_SECONDS
from foldgrade.operators.featurizers import (
    INCEPTION_WIDTH,
    FilterBankFeaturizer,
    GridFeaturizer,
    ImageFeaturizer,
    OnnxFeaturizer,
)
from foldgrade.operators.predictions import lookup_condition
from foldgrade.operators.score_audit import ALLOWED_DIFFERENCE
from foldgrade.plans import (
    grading,
    images,
    loading,
    maps,
    models,
    scores,
    streams,
    structures,
)
from foldgrade.session import build_session
from foldgrade.sources.database import Database
from foldgrade.sources.inputs import LoadSources, read_location
from foldgrade.sources.listing import update_index
from foldgrade.sources.tables import Table
from foldgrade.streaming import candidates, extraction, reports
from foldgrade.streaming.feeds import Feed
from foldgrade.streaming.grading import track_predictions

_LOAD_JOBS = {
    "extractor": load.load_from_extractor,
    "structures": load.load_from_structures,
    "batches": load.load_in_batches,
}
_PUBLISHERS = {
    "candidates": export.publish_candidates,
    "predictions": export.publish_predictions,
}
_STREAMING_JOBS = {
    "scores": reports.track_scores,
    "histogram": reports.track_histogram,
    "overdue": reports.track_overdue,
    "maps": extraction.track_contact_maps,
    "health": extraction.track_extractor_health,
    "candidates": candidates.track_candidates,
}
_LOCATION_HELP = {
    "table": "the table to read or update; db:NAME reads from the SQL database",
    "images": "the image folders, an archive of them, or a table of their features",
    "structures": "the structure files, or an archive of them",
    "model": "where the model is saved",
    "output": "where to write",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("foldgrade").setLevel(logging.INFO)
    options.run(build_session(), options)


def get_builtin_queries() -> dict[str, Callable]:
    """Return the queries in :mod:`foldgrade.plans` that require only a directory of tables."""
    return {
        name: query
        for module in (
            loading,
            structures,
            maps,
            scores,
            images,
            models,
            grading,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
        and not name.startswith("_")
        and _requires_only_tables(query)
    }


def _requires_only_tables(query: Callable) -> bool:
    extra_params = list(inspect.signature(query).parameters.values())[2:]
    return all(param.default is not param.empty for param in extra_params)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldgrade", description="Grade predicted protein structures."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    sources = _build_source_options()
    labelling = _build_labelling_options()
    featurizer = _build_featurizer_options()

    def add_command(
        name: str, handler: Callable, *locations: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(run=handler)
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return command

    command = add_command(
        "extract", _extract, "output", parents=[sources, _build_extraction_options()]
    )
    key_group = command.add_mutually_exclusive_group()
    key_group.add_argument(
        "--backlog", help="take the keys from this output of 'backlog'"
    )
    key_group.add_argument(
        "--missing", action="store_true", help="take the keys that have no good run yet"
    )
    command.add_argument(
        "--key-only", action="store_true", help="the program fetches each file itself"
    )
    command.add_argument(
        "program", nargs="*", help="the extractor's command; by default the sample one"
    )
    add_command("backlog", _backlog, "output", parents=[sources])
    add_command("load", _load, "output", parents=[sources]).add_argument(
        "--by", choices=_LOAD_JOBS, default="extractor"
    )
    add_command("load-database", _load_database, "output", parents=[sources])
    command = add_command("audit", _audit, "output", parents=[sources])
    command.add_argument(
        "--allowed", type=float, default=ALLOWED_DIFFERENCE, help="points of GDT_TS"
    )
    command = add_command(
        "extract-and-load",
        _extract_and_load,
        "output",
        parents=[_build_extraction_options()],
    )
    _add_edition_option(command, required=True)
    command.add_argument(
        "--native-manifest", required=True, help="the text file that lists the natives"
    )
    command.add_argument(
        "--store", required=True, help="where the program finds the structure files"
    )
    command.add_argument(
        "program", nargs="*", help="gets the store and a key; by default the sample one"
    )
    add_command("import", _import, "table", "output")
    add_command("upsert", _upsert, "table", parents=[sources])
    add_command("reload", _reload, "table", parents=[sources]).add_argument("edition")
    add_command("histogram", _histogram, "table", "output").add_argument(
        "source", nargs="?"
    )
    add_command("export", _export, "table", "output", parents=[labelling])
    add_command("refresh", _refresh, "table", "output", parents=[labelling])
    add_command("index", _index).add_argument("folder")
    add_command("features", _features, "images", "output", parents=[featurizer])
    add_command("tune", _tune, "images", "model", parents=[featurizer])
    add_command("train", _train, "images", "model", parents=[featurizer])
    add_command("retrain", _retrain, "images", "model", parents=[featurizer])
    add_command("score", _score, "images", "model", "output")
    add_command("score-database", _score_database, "images", "model", "output")
    add_command("fit-potential", _fit_potential, "structures", "model")
    add_command("energy", _energy, "structures", "model", "output")
    add_command("grade", _grade, "table", "model", "output")
    add_command("explain", _explain, "images", "model", "output")
    add_command("run-all", _run_all, "output", parents=[sources, labelling, featurizer])
    add_command("publish", _publish, "table").add_argument("kind", choices=_PUBLISHERS)
    command = add_command("lookup", _lookup, "table")
    command.add_argument("target")
    command.add_argument("label", type=int)
    command = add_command("fetch", _fetch, "output")
    command.add_argument("targets", nargs="+")
    command.add_argument("label", type=int)
    _add_stream_options(add_command("stream", _stream, "output"))
    _add_query_options(add_command("query", _query))
    return parser


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=[*_STREAMING_JOBS, "predictions"])
    parser.add_argument(
        "--data", required=True, help="the folder of tables that files arrive in"
    )
    parser.add_argument(
        "--model", help="the classifier for 'predictions'; by default that in --data"
    )
    parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when caught up"
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    queries = get_builtin_queries()
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="a folder of Parquet tables")
    parser.add_argument(
        "--output", help="write all rows here instead of showing the first"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )


def _build_source_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--data", default=".", help="a folder of Parquet tables with the inputs"
    )
    for field in fields(LoadSources):
        parser.add_argument(
            f"--{field.name.replace('_', '-')}", help="another location for this input"
        )
    _add_edition_option(parser)
    return parser


def _add_edition_option(
    options: argparse.ArgumentParser, required: bool = False
) -> None:
    options.add_argument(
        "--edition",
        dest="editions",
        required=required,
        action="append",
        nargs=3,
        metavar=("NAME", "MANIFEST", "REPORTS"),
        help="an edition with its manifest file and its report folder; give one for each edition",
    )


def _build_extraction_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--time-limit", type=float, default=TIMEOUT_SECONDS, help="seconds per key"
    )
    parser.add_argument(
        "--wave", type=int, metavar="KEYS", help="how many runs are logged at a time"
    )
    return parser


def _build_labelling_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--train-ids", nargs="*", default=TRAINING_PATTERNS, help="SQL LIKE patterns"
    )
    parser.add_argument(
        "--test-ids", nargs="*", default=TEST_PATTERNS, help="SQL LIKE patterns"
    )
    parser.add_argument(
        "--band-edges",
        nargs=len(BAND_EDGES),
        type=float,
        default=BAND_EDGES,
        metavar="EDGE",
    )
    parser.add_argument(
        "--higher-is-better", action="store_true", help="give label 4 to the top band"
    )
    return parser


def _build_featurizer_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--onnx", help="a pretrained network, such as InceptionV3")
    group.add_argument("--filters", help="a table of 3 x 3 filters")
    group.add_argument(
        "--grid", type=int, help="cells per side of a grid of mean brightness"
    )
    parser.add_argument(
        "--onnx-output", default="", help="the network's output with the features"
    )
    parser.add_argument(
        "--onnx-width", type=int, default=INCEPTION_WIDTH, help="how many there must be"
    )
    return parser


def _get_sources(options: argparse.Namespace) -> LoadSources:
    overrides = {
        field.name: getattr(options, field.name) for field in fields(LoadSources)
    }
    sources = replace(
        LoadSources.of_tables(options.data),
        **{name: path for name, path in overrides.items() if path},
    )
    return sources.with_editions(options.editions) if options.editions else sources


def _get_labelling_config(options: argparse.Namespace) -> tuple[Splits, Bands]:
    return Splits(options.train_ids, options.test_ids), Bands(
        options.band_edges, options.higher_is_better
    )


def _build_featurizer(
    spark: SparkSession, options: argparse.Namespace
) -> ImageFeaturizer:
    if options.filters:
        return FilterBankFeaturizer.from_table(
            read_location(spark, options.filters, "network_filters")
        )
    if options.onnx:
        return OnnxFeaturizer(options.onnx, options.onnx_output, options.onnx_width)
    return GridFeaturizer(options.grid)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run an extractor on the listed structures and log its output, resuming an interrupted run."""
    program = options.program or extract.sample_command(spark)
    kwargs = {
        "time_limit": options.time_limit,
        "key_only": options.key_only,
        "waves": Waves(options.wave),
    }
    if options.missing:
        extract.extract_missing(
            spark, _get_sources(options), options.output, program, **kwargs
        )
    else:
        kwargs["backlog"] = options.backlog
        extract.extract_maps(
            spark, _get_sources(options), options.output, program, **kwargs
        )


def _backlog(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the structures that have no contact map yet."""
    extract.write_backlog(spark, _get_sources(options), options.output)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the candidates table from manifests, score reports and contact maps."""
    _LOAD_JOBS[options.by](spark, _get_sources(options), options.output)


def _load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load, and replace the table 'candidates' of the SQL database at spark.foldgrade.jdbc.url."""
    load.load_into_database(
        spark, _get_sources(options), Database.of_session(spark), options.output
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate reported scores against the coordinates and quarantine the suspect ones."""
    audit_df = audit.audit_reports(
        spark, _get_sources(options), options.output, options.allowed
    )
    audit_df.groupBy("verdict").count().show()


def _extract_and_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run an extractor that fetches its own files, and build the candidates table from its maps."""
    program = options.program or extract.sample_command(spark, key_only=True)
    manifests = (options.editions, options.native_manifest)
    limits = (options.time_limit, Waves(options.wave))
    load.extract_and_load(
        spark, *manifests, program, options.store, options.output, *limits
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy existing candidates into a table that 'upsert' and 'reload' can update."""
    load.import_candidates(spark, options.table, options.output)


def _upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert newly listed candidates into the candidates table."""
    load.upsert_candidates(spark, _get_sources(options), options.table)


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite one edition in the candidates table."""
    load.reload_edition(spark, _get_sources(options), options.table, options.edition)


def _histogram(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count structures per rounded score, optionally filtered to one source."""
    export.write_histogram(spark, options.table, options.output, options.source)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Render the candidates as PNG files, partitioned by split and class."""
    export.export_images(
        spark, options.table, options.output, *_get_labelling_config(options)
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export to image folders or an image store, removing stale images."""
    export.refresh_image_store(
        spark, options.table, options.output, *_get_labelling_config(options)
    )


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index a directory tree so that later jobs list only the directories that have changed."""
    update_index(spark, options.folder)


def _features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Precompute image features for 'train', 'tune' and 'score' to read in place of images."""
    train.write_features(
        spark, options.images, _build_featurizer(spark, options), options.output
    )


def _tune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tune the classifier's regularization by cross-validation, then refit and save the best model."""
    train.tune_classifier(
        spark, options.images, _build_featurizer(spark, options), options.model
    ).show()


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit the quality classifier to the training images and save it with its reports."""
    train.train_classifier(
        spark, options.images, _build_featurizer(spark, options), options.model
    )
    for report in ("metrics_by_label", "metrics_weighted"):
        train.read_report(spark, options.model, report).show()


def _retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retrain the classifier on the current class folders and count the changes since the last run."""
    train.retrain_classifier(
        spark, options.images, _build_featurizer(spark, options), options.model
    )
    train.read_report(spark, options.model, "changes").groupBy("change").count().show()


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Grade the test images and overwrite the prediction table."""
    grade.score_test_images(spark, options.images, options.model, options.output)


def _score_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Grade the test images and overwrite the 'prediction' table in the SQL database."""
    database = Database.of_session(spark)
    grade.score_into_database(
        spark, options.images, options.model, database, options.output
    )


def _fit_potential(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit a distance-dependent residue pair potential to the native structures and save it."""
    train.train_pair_potential(spark, options.structures, options.model)


def _energy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each candidate's energy under a saved pair potential."""
    Table(spark, options.output).replace(
        grade.pair_energies(spark, options.structures, options.model)
    )


def _grade(spark: SparkSession, options: argparse.Namespace) -> None:
    """Grade every candidate directly from its contact map."""
    grade.grade_candidates(spark, options.table, options.model, options.output)


def _explain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each residue's contribution to each image's grade."""
    Table(spark, options.output).replace(
        grade.explain_images(spark, options.images, options.model)
    )


def _run_all(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load, export, train and score, resuming from the first incomplete job."""
    featurizer = _build_featurizer(spark, options)
    end_to_end.run_all(
        spark,
        _get_sources(options),
        featurizer,
        options.output,
        *_get_labelling_config(options),
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a table to the SQL database at spark.foldgrade.jdbc.url."""
    _PUBLISHERS[options.kind](spark, options.table, Database.of_session(spark))


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the ids of a target's candidates that have the given predicted label."""
    predicate = lookup_condition(options.target, options.label)
    for row in read_location(
        spark, options.table, "stored_predictions", predicate
    ).toLocalIterator():
        print(row.candidate_id)


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch candidates' contact maps from the SQL database, filtered by target and predicted label."""
    database = Database.of_session(spark)
    retrieve.fetch_predicted(
        spark, database, options.targets, options.label, options.output
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive."""
    feed = Feed(spark, options.data, options.interval)
    if options.job in _STREAMING_JOBS:
        query = _STREAMING_JOBS[options.job](feed, options.output)
    else:
        classifier = train.load_classifier(spark, options.model or options.data)
        query = track_predictions(feed, classifier, options.output)
    query.awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of tables."""
    result_df = get_builtin_queries()[options.name](spark, options.data)
    if options.output:
        Table(spark, options.output).replace(result_df)
    else:
        result_df.show()
