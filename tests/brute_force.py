"""Brute-force reference implementations of the library's computations, on plain Python rows."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import cache

import numpy as np

from tests.png_files import read_png
from tests.support import read_table_rows

LABEL_BY_FOLDER = {"bad": 1, "not_good": 2, "good": 3, "excellent": 4}


def decode_matrix(blob: bytes | None) -> np.ndarray | None:
    side = round(math.sqrt(len(blob or b"") / 8))
    if not side or 8 * side * side != len(blob):
        return None
    matrix = np.frombuffer(blob, "<f8").reshape(side, side)
    return matrix if np.isfinite(matrix).all() else None


@cache
def sound_rows(folder: str) -> list[dict]:
    """Return stored rows with a valid contact map, adding ``matrix``, ``side`` and the ``contacts`` set."""
    rows = []
    for row in read_table_rows(folder, "stored_candidates"):
        matrix = decode_matrix(row["contact_map"])
        if matrix is not None:
            contacts = {
                (i, j) for i, j in np.argwhere(matrix > 0).tolist() if j - i >= 6
            }
            rows.append(
                {**row, "matrix": matrix, "side": len(matrix), "contacts": contacts}
            )
    return rows


def group_candidates(folder: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in sound_rows(folder):
        if row["protein_id"] is not None:
            groups[row["protein_id"], row["side"]].append(row)
    return groups


def components(nodes, has_edge) -> list[set]:
    result, unvisited = [], set(nodes)
    while unvisited:
        queue = [unvisited.pop()]
        for node in queue:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            queue += neighbours
        result.append(set(queue))
    return result


def compute_families(
    folder: str, threshold_num: int = 3, threshold_den: int = 5
) -> list[tuple]:
    result = []
    for group_key, rows in group_candidates(folder).items():
        contacts = defaultdict(set)
        for row in rows:
            contacts[row["candidate_id"]] |= row["contacts"]

        def is_similar(a: str, b: str, contacts=contacts) -> bool:
            n_shared = len(contacts[a] & contacts[b])
            return n_shared > 0 and threshold_den * n_shared >= threshold_num * len(
                contacts[a] | contacts[b]
            )

        for family in components(contacts, is_similar):
            result += [
                (*group_key, candidate_id, min(family), len(family))
                for candidate_id in family
            ]
    return result


def compute_reweighted_rows(folder: str, iterations: int = 10) -> list[tuple]:
    result = []
    for group_key, rows in group_candidates(folder).items():
        rows = [row for row in rows if row["contacts"]]
        weights = [1.0] * len(rows)
        for _ in range(iterations):
            support = defaultdict(float)
            for row, weight in zip(rows, weights):
                for pair in row["contacts"]:
                    support[pair] += weight / sum(weights)
            total = sum(support.values())
            weights = [
                2
                * sum(map(support.get, row["contacts"]))
                / (len(row["contacts"]) + total)
                for row in rows
            ]
        result += [
            (row["candidate_id"], *group_key, weight)
            for row, weight in zip(rows, weights)
        ]
    return result


def matrix_to_pixels(matrix: np.ndarray) -> np.ndarray:
    levels = [
        [math.floor(np.float32(min(max(10 * w, 0), 255))) for w in row]
        for row in matrix.tolist()
    ]
    return np.array(levels, np.uint8)


@cache
def images(folder: str) -> list[dict]:
    """Return all image files, with ``pixels`` if readable, and ``split`` and ``label`` if the path is valid."""
    rows = []
    for row in read_table_rows(folder, "image_files"):
        parts = row["path"].split("/")
        is_labelled = (
            re.fullmatch("images/(train|test)/[^/]*/[^/]*", row["path"])
            and parts[2] in LABEL_BY_FOLDER
        )
        split, label = (
            (parts[1], LABEL_BY_FOLDER[parts[2]]) if is_labelled else (None, None)
        )
        rows.append(
            {
                **row,
                "split": split,
                "label": label,
                "id": parts[-1],
                "pixels": read_png(row["content"]),
            }
        )
    return rows


@cache
def readable(folder: str) -> list[dict]:
    """Return the readable :func:`images`, with their network ``features``."""
    rows = [row for row in images(folder) if row["pixels"] is not None]
    return [
        {**row, "features": network_features(folder, row["pixels"])} for row in rows
    ]


def read_labelled_images(folder: str, *splits: str) -> list[dict]:
    return [
        row for row in readable(folder) if row["split"] in (splits or ("train", "test"))
    ]


@cache
def _read_sorted_rows(folder: str, name: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in read_table_rows(folder, name))


def network_features(folder: str, pixels: np.ndarray) -> np.ndarray:
    return features_by_row(folder, pixels).sum(axis=1)


def features_by_row(folder: str, pixels: np.ndarray) -> np.ndarray:
    x, (height, width) = np.pad(pixels / 255, 1), pixels.shape
    features = []
    for _, bias, kernel in _read_sorted_rows(folder, "network_filters"):
        conv = sum(
            kernel[3 * a + b] * x[a : a + height, b : b + width]
            for a in range(3)
            for b in range(3)
        )
        features.append(np.maximum(bias + conv, 0).sum(axis=1) / height)
    return np.array(features)


def grid_features(pixels: np.ndarray, cells: int = 8) -> np.ndarray:
    def cell_slices(length: int) -> list[slice]:
        return [
            slice(k * length // cells, math.ceil((k + 1) * length / cells))
            for k in range(cells)
        ]

    return np.array(
        [
            pixels[r, c].mean() / 255
            for r in cell_slices(len(pixels))
            for c in cell_slices(len(pixels.T))
        ]
    )


def predict_probabilities(folder: str, features: np.ndarray) -> np.ndarray:
    """Return the saved classifier's probabilities for labels 1 to 4."""
    exp_logits = np.exp(
        [
            bias + np.dot(weights, features)
            for _, bias, weights in _read_sorted_rows(folder, "saved_classifier")
        ]
    )
    return exp_logits / exp_logits.sum()


def grade(folder: str, features: np.ndarray) -> tuple[int, float]:
    probabilities = predict_probabilities(folder, features)
    return int(probabilities.argmax()) + 1, float(probabilities.max())


def objective(features, classes, weights, intercepts, reg_param: float = 0.05) -> float:
    """Return the mean log loss plus the elastic-net penalty on the standardised weights."""
    margins = features @ weights.T + intercepts
    loss = (
        np.logaddexp.reduce(margins, axis=1) - margins[np.arange(len(classes)), classes]
    )
    scaled = weights * features.std(axis=0, ddof=1)
    return loss.mean() + reg_param * (
        0.3 * np.abs(scaled).sum() + 0.35 * (scaled**2).sum()
    )


def fit_to_convergence(
    features, classes, reg_param: float = 0.05
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and intercepts minimising :func:`objective`, via accelerated proximal gradient descent."""
    mean = features.mean(axis=0)
    std = features.std(axis=0, ddof=1)
    std = np.where(std > 0, std, np.inf)
    x = np.column_stack([(features - mean) / std, np.ones(len(features))])
    one_hot = np.eye(classes.max() + 1)[classes]
    penalty_mask = np.arange(x.shape[1]) < len(mean)
    step = 1 / (np.linalg.norm(x, 2) ** 2 / len(x) / 2 + reg_param)
    coef = lookahead = np.zeros((one_hot.shape[1], x.shape[1]))
    for k in range(3000):
        margins = x @ lookahead.T
        probs = np.exp(margins - np.logaddexp.reduce(margins, axis=1, keepdims=True))
        updated = lookahead - step * (
            (probs - one_hot).T @ x / len(x)
            + 0.7 * reg_param * lookahead * penalty_mask
        )
        next_coef = np.sign(updated) * np.maximum(
            np.abs(updated) - step * 0.3 * reg_param * penalty_mask, 0
        )
        coef, lookahead = next_coef, next_coef + k / (k + 3) * (next_coef - coef)
    weights = coef[:, :-1] / std
    return weights, coef[:, -1] - weights @ mean


def superposed_distances(moving: np.ndarray, fixed: np.ndarray, subset) -> np.ndarray:
    """Return distances after superposing on ``subset``. Unit quaternions (Horn 1987) rule out reflections."""
    moving = moving - moving[subset].mean(axis=0)
    fixed = fixed - fixed[subset].mean(axis=0)
    s = moving[subset].T @ fixed[subset]
    skew = np.array([s[1, 2] - s[2, 1], s[2, 0] - s[0, 2], s[0, 1] - s[1, 0]])
    horn_matrix = np.block(
        [[np.trace(s), skew], [skew[:, None], s + s.T - np.trace(s) * np.eye(3)]]
    )
    w, *axis = np.linalg.eigh(horn_matrix)[1][:, -1]
    rotated = moving + 2 * np.cross(axis, np.cross(axis, moving) + w * moving)
    return np.linalg.norm(rotated - fixed, axis=1)


def gdt_total(moving: np.ndarray, fixed: np.ndarray) -> int:
    all_indices = list(range(len(moving)))
    total = 0
    for cutoff in (1, 2, 4, 8):
        best = 0
        for subset in [
            all_indices,
            *(all_indices[k : k + 7] for k in range(0, len(moving) - 6, 7)),
        ]:
            for _ in range(10):
                subset = np.flatnonzero(
                    superposed_distances(moving, fixed, subset) <= cutoff
                )
                best = max(best, len(subset))
                if len(subset) < 4:
                    break
        total += best
    return total
