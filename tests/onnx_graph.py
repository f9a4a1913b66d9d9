"""Serialize a small convolutional network as an ONNX model by encoding the protobuf message directly."""

from __future__ import annotations

import numpy as np

_FLOAT = 1
_INTS = 7
_OPERATOR_SET = 13
_FORMAT_VERSION = 8


def build_conv_network(
    kernels: np.ndarray,
    biases: np.ndarray,
    *,
    size: int,
    stride: int,
    cells: int,
    channels_first: bool = True,
    batch: int | str = "any",
) -> bytes:
    """Return a serialized Conv, ReLU and AveragePool model.

    The model takes square 3-channel images and pools each feature map to ``cells`` x ``cells``.
    """
    pool_stride, remainder = divmod((size - kernels.shape[-1]) // stride + 1, cells)
    nodes = [
        _encode_node(
            "Transpose",
            ["image"],
            "planes",
            perm=[0, 1, 2, 3] if channels_first else [0, 3, 1, 2],
        ),
        _encode_node(
            "Conv", ["planes", "kernels", "biases"], "sums", strides=[stride, stride]
        ),
        _encode_node("Relu", ["sums"], "responses"),
        _encode_node(
            "AveragePool",
            ["responses"],
            "pooled",
            kernel_shape=[pool_stride + remainder] * 2,
            strides=[pool_stride] * 2,
        ),
        _encode_node("Flatten", ["pooled"], "features"),
    ]
    graph = _encode_message(
        *[(1, node) for node in nodes],
        (2, "network"),
        (5, _encode_tensor("kernels", kernels)),
        (5, _encode_tensor("biases", biases)),
        (
            11,
            _encode_value_info(
                "image",
                [batch, 3, size, size] if channels_first else [batch, size, size, 3],
            ),
        ),
        (12, _encode_value_info("features", [batch, len(biases) * cells * cells])),
        (12, _encode_value_info("responses", [batch, len(biases), "height", "width"])),
    )
    return _encode_message(
        (1, _FORMAT_VERSION), (7, graph), (8, _encode_message((2, _OPERATOR_SET)))
    )


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: list[int]
) -> bytes:
    attribute_fields = [
        (5, _encode_message((1, name), *[(8, value) for value in values], (20, _INTS)))
        for name, values in attributes.items()
    ]
    return _encode_message(
        *[(1, name) for name in inputs], (2, output), (4, op_type), *attribute_fields
    )


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    dim_fields = [(1, dim) for dim in values.shape]
    return _encode_message(
        *dim_fields, (2, _FLOAT), (8, name), (9, values.astype("<f4").tobytes())
    )


def _encode_value_info(name: str, shape: list[int | str]) -> bytes:
    encoded_shape = _encode_message(
        *[
            (1, _encode_message((2 if isinstance(dim, str) else 1, dim)))
            for dim in shape
        ]
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, _FLOAT), (2, encoded_shape))))),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
