"""Spark ML transformers that turn images of any size into fixed-width feature vectors.

Decoding and featurizing happen in one pass, so pixels never leave the Python worker.
"""

from __future__ import annotations

import hashlib
import json
import os
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession

from foldgrade.functions import matrices, pixels
from foldgrade.functions.arrow import Rows, batch_by_size, row_bytes
from foldgrade.operators.images import inspect_images
from foldgrade.operators.maps import inspect_maps
from foldgrade.session import cache_per_worker
from foldgrade.sources.files import FileStore

Kernel = Callable[[list[np.ndarray]], Iterable[np.ndarray]]

# Pixel budget per kernel call. Each image adds a fixed overhead to account for its features.
PIXELS_PER_BATCH = 4 << 20
_PER_IMAGE_OVERHEAD_PIXELS = 1_000

# Batch size for networks with a dynamic batch dimension.
IMAGES_PER_BATCH = 16

# Number of pooled features in InceptionV3.
INCEPTION_WIDTH = 2_048

# Maximum filter bank size, since the filters are serialized with every task.
MAX_FILTERS = 4_096

_FEATURES_SCHEMA = "features ARRAY<DOUBLE>"


def param(name: str, doc: str, converter: Callable) -> Param:
    """Declare a Spark ML parameter in a class body."""
    return Param(Params._dummy(), name, doc, converter)


class ImageFeaturizer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base transformer that replaces the PNG in ``content`` with ``features``, or null if it is unreadable.

    Input with this featurizer's ``features`` and no ``content``, such as a feature table, passes through unchanged.
    """

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    @abstractmethod
    def kernel(self, spark: SparkSession) -> Kernel:
        """Return the function that executors run to map a batch of images to their feature vectors."""

    def signature(self) -> str:
        """Return a hash of the class name and params, which identifies the features this featurizer produces."""
        params = sorted(
            (key.name, value) for key, value in self.extractParamMap().items()
        )
        return hashlib.sha256(
            json.dumps([type(self).__name__, params]).encode()
        ).hexdigest()

    def transform_maps(self, rows: DataFrame) -> DataFrame:
        """Featurize the image that ``contact_map`` would be exported as, without creating the file.

        An invalid map gets a ``reject_reason`` instead.
        """
        postprocess = partial(_featurize_in_batches, self.kernel(rows.sparkSession), 1)
        return inspect_maps(
            rows,
            lambda matrix: (matrices.to_grey_levels(matrix),),
            _FEATURES_SCHEMA,
            postprocess,
        )

    def transform_with_sums(self, files: DataFrame) -> DataFrame:
        """Featurize images and add a ``pixel_sum`` computed from the same bytes as the features."""
        postprocess = partial(_featurize_in_batches, self.kernel(files.sparkSession), 0)
        output_schema = f"{_FEATURES_SCHEMA}, pixel_sum BIGINT"
        featurized = inspect_images(
            files, lambda image: (image, int(image.sum())), output_schema, postprocess
        )
        return featurized.withMetadata("features", {"featurizer": self.signature()})

    def _transform(self, files: DataFrame) -> DataFrame:
        if "content" not in files.columns:
            if files.schema["features"].metadata.get("featurizer") != self.signature():
                raise ValueError("these features were made by another featurizer")
            return files
        return self.transform_with_sums(files).drop("pixel_sum")


def _featurize_in_batches(kernel: Kernel, place: int, rows: Rows) -> Rows:
    """Replace the image at index ``place`` of each row with its features, processing rows in batches."""
    for batch in batch_by_size(
        map(list, rows),
        lambda row: row_bytes(row) + _PER_IMAGE_OVERHEAD_PIXELS,
        PIXELS_PER_BATCH,
    ):
        valid_rows = [row for row in batch if row[place] is not None]
        for row, features in zip(
            valid_rows, kernel([row[place] for row in valid_rows]), strict=True
        ):
            row[place] = features
        yield from batch


class FilterBankFeaturizer(ImageFeaturizer):
    """A frozen layer of 3 x 3 filters; each feature is one filter's rectified response per image row."""

    kernels = param(
        "kernels", "nine row-major weights per filter", TypeConverters.toListListFloat
    )
    biases = param("biases", "one bias per filter", TypeConverters.toListFloat)

    @classmethod
    def from_table(cls, filters: DataFrame) -> FilterBankFeaturizer:
        """Build a featurizer from a DataFrame with ``filter_no``, ``bias`` and ``kernel`` columns."""
        rows = sorted(
            filters.select("filter_no", "bias", "kernel").take(MAX_FILTERS + 1)
        )
        if not 0 < len(rows) <= MAX_FILTERS:
            raise ValueError(f"a filter bank must have 1 to {MAX_FILTERS} filters")
        return cls(
            kernels=[row.kernel for row in rows], biases=[row.bias for row in rows]
        )

    def kernel(self, spark: SparkSession) -> Kernel:
        return partial(pixels.all_filter_responses, **self._filters())

    def row_kernel(self) -> Kernel:
        """Return a function that computes each pixel row's contribution to each feature of one image."""
        return partial(pixels.row_responses, **self._filters())

    def _filters(self) -> dict[str, np.ndarray]:
        return {
            key.name: np.array(self.getOrDefault(key))
            for key in (self.kernels, self.biases)
        }


class GridFeaturizer(ImageFeaturizer):
    """Average-pools brightness over a square grid, for use when no pretrained network is available."""

    cells = param("cells", "grid cells per side", TypeConverters.toInt)

    def __init__(self, cells: int = 8) -> None:
        if cells < 1:
            raise ValueError("a grid needs at least one cell")
        super().__init__(cells=cells)

    def kernel(self, spark: SparkSession) -> Kernel:
        return partial(
            map, partial(pixels.grid_means, cells=self.getOrDefault(self.cells))
        )


class OnnxFeaturizer(ImageFeaturizer):
    """A frozen, pretrained network from an ONNX file, such as InceptionV3 without its last layer.

    Images are preprocessed as InceptionV3 expects: resized to the network's input size (299 x 299 if
    that is dynamic), scaled to [-1, 1] and replicated across three channels. Executors need
    ``onnxruntime`` and access to the file; each Python worker loads it once and runs inference in batches
    as large as the network allows. A saved featurizer stores only the file's path.
    """

    network = param("network", "location of the ONNX file", TypeConverters.toString)
    output = param(
        "output",
        "the output with the features; by default the first",
        TypeConverters.toString,
    )
    width = param(
        "width", "the number of features, to catch a wrong output", TypeConverters.toInt
    )

    def __init__(
        self, network: str = "", output: str = "", width: int = INCEPTION_WIDTH
    ) -> None:
        super().__init__(network=network, output=output, width=width)

    def kernel(self, spark: SparkSession) -> Kernel:
        directory, _, filename = self.getOrDefault(self.network).rpartition("/")
        store = FileStore.at(spark, directory or ".")
        get_session = cache_per_worker(
            spark, lambda: _create_inference_session(store.read(filename))
        )
        output = self.getOrDefault(self.output)
        width = self.getOrDefault(self.width)
        return lambda images: _run_inference(get_session(), images, output, width)


def _run_inference(
    session, images: list[np.ndarray], output: str, width: int
) -> Iterator[np.ndarray]:
    model_input = session.get_inputs()[0]
    output = output or session.get_outputs()[0].name
    channels_first = model_input.shape[1] == 3
    image_size = [
        dim if isinstance(dim, int) else 299
        for dim in (model_input.shape[2:] if channels_first else model_input.shape[1:3])
    ]
    batch_size = (
        model_input.shape[0]
        if isinstance(model_input.shape[0], int)
        else IMAGES_PER_BATCH
    )
    for start in range(0, len(images), batch_size):
        resized = np.stack(
            [
                pixels.resized(image, *image_size)
                for image in images[start : start + batch_size]
            ]
        )
        # If the network has a fixed batch size, pad the last batch by repeating images.
        padded = np.resize(
            resized / 127.5 - 1,
            (
                batch_size if batch_size == model_input.shape[0] else len(resized),
                *image_size,
            ),
        )
        batch = np.stack([padded] * 3, axis=1 if channels_first else 3)
        features = session.run([output], {model_input.name: batch})[0].reshape(
            len(batch), -1
        )
        if features.shape[1] != width:
            raise ValueError(
                f"the output {output!r} has {features.shape[1]} values per image, not {width}"
            )
        yield from features[: len(resized)].astype(np.float64)


def _create_inference_session(model_bytes: bytes):
    # Disable telemetry, or every executor would store a device id in its home directory and upload usage events.
    os.environ.setdefault("ORT_DISABLE_TELEMETRY", "1")
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )


def featurize_readable_files(
    featurizer: ImageFeaturizer, files: DataFrame
) -> DataFrame:
    """Featurize ``files`` and drop the rows that could not be decoded."""
    return featurizer.transform(files).filter("features IS NOT NULL")
