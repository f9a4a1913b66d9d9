"""Queries that render, write and read contact map images."""

from pyspark.sql import DataFrame, SparkSession

from foldgrade.jobs import export
from foldgrade.operators import images
from foldgrade.session import new_folder
from foldgrade.sources.files import add_file_references
from foldgrade.sources.inputs import read_image_files, read_table, table_path


def greyscale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid stored contact map to greyscale pixels, one byte per weight."""
    candidates_df = read_table(spark, data_dir, "stored_candidates")
    return images.with_greyscale_pixels(
        candidates_df.select("candidate_id", "contact_map")
    )


def render_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candidates table with a PNG column and read the images back."""
    candidates_path = table_path(data_dir, "stored_candidates")
    rendered_df = export.write_image_table(
        spark, candidates_path, new_folder(spark, "rendered")
    )
    return rendered_df.select("candidate_id", "side", "pixels", "png")


def export_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export training and test images as individual PNG files, then read them back and decode them."""
    output_dir = new_folder(spark, "export")
    exported_df = export.export_images(
        spark, table_path(data_dir, "stored_candidates"), output_dir
    )
    return _decode_exported_images(add_file_references(exported_df, output_dir))


def sink_images_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export training and test images to Parquet, partitioned by split and class, and return them decoded."""
    candidates_path = table_path(data_dir, "stored_candidates")
    return _decode_exported_images(
        export.export_image_archive(
            spark, candidates_path, new_folder(spark, "archive")
        )
    )


def refresh_image_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the image store and return the action and resulting pixel sum for each path."""
    store_path = new_folder(spark, "images")
    store = export.image_store(spark, store_path)
    store.upsert(read_table(spark, data_dir, "image_files"))
    actions_df = export.refresh_image_store(
        spark, table_path(data_dir, "stored_candidates"), store_path
    )
    return actions_df.join(
        images.compute_pixel_checksums(store.read().select("path", "content")),
        "path",
        "left",
    )


def scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each readable file into the fields of the Spark ML image schema."""
    return images.as_spark_images(_read_image_files(spark, data_dir)).select("image.*")


def label_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the split, label and candidate ID from paths in class directories, without reading content."""
    return images.label_files(read_table(spark, data_dir, "image_files").select("path"))


def union_labelled_images(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Combine the readable images in a split's four class directories into one labelled dataset."""
    files_df = read_image_files(spark, table_path(data_dir, "image_files"), split)
    return (
        images.decode_labelled(files_df)
        .filter("reject_reason IS NULL")
        .drop("reject_reason")
    )


def labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image file's label and pixels, flagging unexpected paths and unreadable files."""
    return images.decode_labelled(_read_image_files(spark, data_dir))


def pixel_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a greyscale histogram per split and label to detect saturation and drift between splits."""
    return images.compute_grey_histogram(_read_image_files(spark, data_dir))


def _read_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files").select("path", "content")


def _decode_exported_images(files_df: DataFrame) -> DataFrame:
    return images.decode_labelled(files_df).selectExpr(
        "path", "split", "label", "candidate_id", "height AS side", "pixels"
    )
