"""Tests for exporting, refreshing and reading images."""

from collections import Counter

import numpy as np
import pytest
from foldgrade.operators import images
from foldgrade.plans import images as plans
from foldgrade.sources.inputs import read_table, table_path
from foldgrade.sources.tables import Table
from tests import brute_force
from tests.png_files import read_png
from tests.support import (
    append_rows,
    assert_rows_equal,
    create_input_df,
    packed,
    collect_rows,
)


def test_labelled_images(spark, data):
    expected = []
    for row in brute_force.images(data):
        metadata = (
            row["path"],
            row["split"],
            row["label"],
            row["id"] if row["label"] else None,
        )
        if row["label"] is None or row["pixels"] is None:
            expected.append(
                (*metadata, None, None, None, "unreadable" if row["label"] else "stray")
            )
        else:
            expected.append(
                (*metadata, *row["pixels"].shape, row["pixels"].tobytes(), None)
            )
    assert_rows_equal(plans.labelled_images(spark, data), expected)
    training_rows = [
        row[:-1] for row in expected if row[1] == "train" and row[-1] is None
    ]
    assert_rows_equal(plans.union_labelled_images(spark, data), training_rows)


def test_scan_images(spark, data):
    expected = [
        (row["path"], *row["pixels"].shape, 1, 0, row["pixels"].tobytes())
        for row in brute_force.readable(data)
    ]
    assert_rows_equal(plans.scan_images(spark, data), expected)


def test_pixel_histogram_by_class(spark, data):
    counts, totals = Counter(), Counter()
    for row in brute_force.read_labelled_images(data):
        counts.update(
            (row["split"], row["label"], grey_level)
            for grey_level in row["pixels"].tobytes()
        )
        totals[row["split"], row["label"]] += row["pixels"].size
    expected = [(*key, count, count / totals[key[:2]]) for key, count in counts.items()]
    assert_rows_equal(plans.pixel_histogram_by_class(spark, data), expected)


def test_rendered_pngs_decode_to_source_pixels(spark, data):
    actual = [
        (*row[:3], read_png(row[3]).tobytes())
        for row in collect_rows(plans.render_images(spark, data))
    ]
    expected = [
        (
            row["candidate_id"],
            row["side"],
            *[brute_force.matrix_to_pixels(row["matrix"]).tobytes()] * 2,
        )
        for row in brute_force.sound_rows(data)
    ]
    assert_rows_equal(actual, expected)


def test_deduplicates_paths_by_bytewise_greatest_contact_map(spark):
    rng = np.random.default_rng(2)
    maps_by_candidate = {
        f"T0950_{n}": [
            packed(rng.choice([0, 0, 0, 0, -0.0, 0.3, 1, 2, 25], rng.choice([1, 4, 9])))
            for _ in range(3)
        ]
        for n in range(300)
    }
    rows = [
        (candidate_id, "T0950", contact_map, None, 10.0)
        for candidate_id, maps in maps_by_candidate.items()
        for contact_map in maps
    ]
    files_df = images.drop_rejected_images(
        images.render_selected(create_input_df(spark, "stored_candidates", rows))
    )
    expected = [
        (
            f"images/test/excellent/{candidate_id}",
            brute_force.matrix_to_pixels(
                brute_force.decode_matrix(max(maps))
            ).tobytes(),
        )
        for candidate_id, maps in maps_by_candidate.items()
    ]
    assert_rows_equal(images.decode(files_df).select("path", "pixels"), expected)


@pytest.fixture
def small_table(spark, tmp_path):
    valid_map = packed([[0, 1.25], [12.8, 30]])
    rows = [
        ("T0390TS1_1", "T0390", valid_map, "casp8", 25.0),
        ("T0950", None, valid_map, "casp13", 100.0),
        ("T0450TS1_1", "T0450", valid_map, "casp8", 60.0),
        ("T0390TS2_1", "T0390", b"torn", "casp8", 60.0),
        ("T039" + "x" * 300, "T0390", valid_map, "casp8", 60.0),
        ("T039/../../../../escape", "T0390", valid_map, "casp8", 60.0),
    ]
    return table_path(
        append_rows(tmp_path, stored_candidates=rows), "stored_candidates"
    )


def list_exported_files(output_dir) -> list[str]:
    return sorted(
        str(path.relative_to(output_dir))
        for path in (output_dir / "images").rglob("*")
        if path.is_file()
    )


def test_refresh_image_store(spark, data):
    exported_sums = {
        row[0]: sum(row[-1])
        for row in collect_rows(plans.sink_images_by_class(spark, data))
    }
    refreshed_keys = {tuple(path.split("/")[1::2]) for path in exported_sums}
    existing_pixels = {row["path"]: row["pixels"] for row in brute_force.images(data)}
    expected = [
        (path, "replaced" if path in existing_pixels else "added", pixel_sum)
        for path, pixel_sum in exported_sums.items()
    ]
    for path in existing_pixels.keys() - exported_sums.keys():
        parts = path.split("/")
        if (
            len(parts) == 4
            and parts[0] == "images"
            and tuple(parts[1::2]) in refreshed_keys
        ):
            expected.append((path, "removed", None))
        else:
            expected.append(
                (
                    path,
                    "kept",
                    (
                        None
                        if existing_pixels[path] is None
                        else int(existing_pixels[path].sum())
                    ),
                )
            )
    assert_rows_equal(plans.refresh_image_store(spark, data), expected)
