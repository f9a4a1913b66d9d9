"""Small edge-case datasets for every input table.

All rows are synthetic test data, including the deliberately corrupted files and the
lookup strings that resemble SQL injection.
"""

from __future__ import annotations

import numpy as np

from tests.png_files import assemble_png, write_png
from tests.support import (
    at,
    make_atom_line,
    make_contact_map,
    packed,
    random_walk,
    make_report_text,
    make_ca_trace_text,
)

NAN, INF = float("nan"), float("inf")
KELVIN_SIGN = "\N{KELVIN SIGN}"
BASE_KEY_PREFIX = "raw/structures/casp9/T0550"
MODEL_TABLES = ("network_filters", "saved_classifier")


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    return {
        "candidate_manifest": candidate_manifest(),
        "native_manifest": [
            ("raw/native/casp9/T0550",),
            (" raw/native/casp9/T0550\r",),
            ("raw/native/casp9/",),
            ("raw/native/casp13/T0950",),
            ("native/casp9/T0551",),
            ("raw/native/casp9/T0551/x",),
            ("",),
        ],
        "score_reports": score_reports(),
        "extractor_runs": extractor_runs(),
        "structure_files": [
            (key, body, at(n)) for n, (key, body) in enumerate(structures(rng).items())
        ],
        "stored_candidates": stored_candidates(rng),
        "image_files": [
            (path, png, at(n % 3)) for n, (path, png) in enumerate(images(rng).items())
        ],
        "stored_predictions": [
            *[(f"T0950TS00{n}_1", n % 4 + 1) for n in range(8)],
            *[
                ("T0950TS001_1", 4),
                ("T0950TS001_1", 4),
                ("T0950TS002_1", None),
                ("T0950TS003_1", 0),
            ],
            *[
                ("t0950ts009_1", 4),
                (" T0950", 4),
                ("T0950s3TS1_1", 4),
                ("T09_0", 4),
                ("50%", 1),
                ("", 2),
            ],
            *[
                (f"{KELVIN_SIGN}elvin", 3),
                ("kelvin", 3),
                ("Éa", 3),
                ("éa", 3),
                ("only null", None),
                ("T038", 7),
            ],
            *[
                ("T0390TS1_1", 2),
                ("T0390TS2_1", 2),
                ("T0391TS1_1", 1),
                ("T0391TS2_1", 3),
            ],
        ],
        "lookup_requests": [
            (request_id, search_text, requested_label, at(request_id))
            for request_id, (search_text, requested_label) in enumerate(
                [
                    ("T0950", 4),
                    ("t0950", 4),
                    ("T0950", 0),
                    ("", 4),
                    (None, 4),
                    ("T0950", None),
                    (None, None),
                ]
                + [
                    ("%", 4),
                    ("T09_0", 4),
                    ("' OR 1=1 --", 4),
                    ("K", 3),
                    (KELVIN_SIGN, 3),
                    ("É", 3),
                    ("\\", 1),
                ]
                + [
                    (" T0950", 4),
                    ("T0950TS001_1", 4),
                    ("T0950TS001_1 and more", 4),
                    ("", 2),
                    ("50%", 1),
                ]
            )
            for _ in range(1 + request_id % 2)
        ],
        "network_filters": [
            (n, rng.normal(0, 0.1), rng.normal(size=9).tolist())
            for n in range(31, -1, -1)
        ],
        "saved_classifier": [
            (n, rng.normal(), rng.normal(0, 0.2, 32).tolist()) for n in (3, 1, 4, 2)
        ],
    }


def candidate_manifest() -> list[tuple]:
    names = [*"aabcdefghij", "x.pdb", "", "ü (2)+min", "late", "silent"]
    return [
        *[
            (f"{BASE_KEY_PREFIX}/{name}", "casp9", at(n))
            for n, name in enumerate(names)
        ],
        (f" \t{BASE_KEY_PREFIX}/b\x0b\r", "casp9", None),
        (f"{BASE_KEY_PREFIX}/a", "casp8", at(1)),
        (f"{BASE_KEY_PREFIX}/a\n", "edition / ü", at(1)),
        ("other/place/casp8/T0550/a", "casp9", at(400)),
        ("raw/structures/casp9/T0550/T0550TS1_1", "casp9", at(0)),
        ("raw/structures/casp9/T0550/T0550TS2_1", "casp9", None),
        ("raw/structures/casp13/T0950/T0950TS001_1", "casp13", at(428)),
        *[
            (line, "casp10", None)
            for line in ("", "  ", "# note", f"/{BASE_KEY_PREFIX}/a", "a/b/c/d", "////")
        ],
    ]


def score_reports() -> list[tuple]:
    reports = {
        "a.lga": (make_report_text(24.5), 72),
        "rerun.a.lga": (make_report_text("1.2e+01"), 80),
        "a.txt": (make_report_text(99.5), 80),
        "newest.a.lga": (make_report_text(-1), 90),
        "b.lga": (make_report_text(-0.25).replace("\n", "\r\n"), -5),
        "c.lga": ("SUMMARY(GDT) 50.0 1 2\n7 8 9", 75.001),
        "d.lga": (make_report_text(101) + make_report_text(3), 4),
        "e.lga": ("SUMMARY(GDT)" + " " * 52 + "+.5 66 123456789", 5),
        "f.lga": (make_report_text("nan"), 6),
        "_g.lga": ("", 7),
        "g.lga": (None, 7),
        "h.lga": (make_report_text(5).lower(), 8),
        "i.lga": ("SUMMARY(GDT) 1", 9),
        "j.lga": (make_report_text(40), 9),
        "k.lga": (make_report_text("6,5"), 9),
        "l.lga": (make_report_text("1e999"), 9),
        "m.lga": (make_report_text("7f"), 9),
        "n.lga": (make_report_text("٣"), 9),
        "x.lga": (make_report_text(1), 9),
        "x.pdb.lga": (make_report_text(1), 9),
        ".lga": (make_report_text(60), 10),
        "ü (2)+min.lga": (make_report_text(75), 11),
        "100%:a*[b].lga": (make_report_text(75), 11),
        "late.lga": (make_report_text(2.5), 300),
        "T0550TS1_1.lga": (make_report_text(10), 1),
        "T0550TS2_1.lga": (make_report_text(90), 1),
        "dotless": (make_report_text(5), 500),
    }
    return [
        *[
            (f"scores/casp9/T0550/{name}", "casp9", body, at(hours))
            for name, (body, hours) in reports.items()
        ],
        ("scores/casp13/T0950/T0950TS001_1.lga", "casp13", make_report_text(80), at(3)),
        ("scores/casp11/T0550/a.lga", "casp11", make_report_text(5), at(3)),
        ("scores/casp9/T0551/a.lga", "edition / ü", make_report_text(6), at(3)),
        ("../v1.2/b.lga", "casp12", make_report_text(7), at(3)),
    ]


def extractor_runs() -> list[tuple]:
    attempts = [
        ("a", "0 1.25\n1.25 30\n", 0),
        ("a", "0\t2e0\r\n-.5 +3.\r\n\n ", 0),
        ("a", "0 1\n1 0\n", 137),
        ("b", " 12", 0),
        ("c", "0 1\n1\n", 0),
        ("c", "  1 2  \n\x0c3\x0b4.25", 0),
        ("d", "1e-999 -0\n1E+300 0." + "3" * 400, 0),
        ("e", "0 0 1\n0 0 1\n1 1 0\n", 0),
        ("f", "0 nan\nnan 0\n", 0),
        ("f", None, None),
        ("g", "\n1", 0),
        ("g", "1 2\n\n3 4", 0),
        ("h", "1e999", 0),
        ("h", "9" * 400, 0),
        ("h", "1f", 0),
        ("h", "0x1p3", 0),
        ("h", "1.2.3", 0),
        ("h", "1\N{NO-BREAK SPACE}", 0),
        ("h", "0 1\n1 0", 1),
        ("i", " \n", 0),
        ("i", None, 0),
        ("", "3", 0),
        ("ü (2)+min", "4", 0),
        ("late", "5", 0),
        ("T0550TS1_1", "0 1\n1 0", 0),
        ("T0550TS2_1", "0 20\n20 0", 0),
    ]
    keyed_attempts = [
        (f"{BASE_KEY_PREFIX}/{name}", stdout, exit_code)
        for name, stdout, exit_code in attempts
    ] + [
        ("raw/native/casp9/T0550", "0 25\n25 0\n", 0),
        ("other/place/casp8/T0550/a", "6", 0),
        ("raw/structures/casp13/T0950/T0950TS001_1", "0 19\n19 0", 0),
    ]
    runs = [
        (n, key, stdout, exit_code, at(n * 6 - 0.001))
        for n, (key, stdout, exit_code) in enumerate(keyed_attempts)
    ]
    return runs[::-1] + runs[:10:3]


def structures(rng: np.random.Generator) -> dict[str, str | None]:
    native_coords = random_walk(rng, 23)
    edge_case_lines = [
        "REMARK modèle",
        make_atom_line(2, 0.1, 2.8),
        make_atom_line(2, 50.0),
        make_atom_line(-1, 2.8, 6.4),
        make_atom_line(-1, 2.8, 6.4, 4.5, name="N"),
        make_atom_line(2, 0.1, 2.8, 3.6, insertion="A"),
        make_atom_line(10, 8.1, 2.8, chain=" "),
        make_atom_line("+11", "1.2e+01", "-.5", "3.", chain=" "),
        make_atom_line(1, 0.0, chain="é"),
        make_atom_line(1, 1.0, name="1HA"),
        make_atom_line(3, 1.0, name="HG", element="HG"),
        make_atom_line(4, 1.0, name="12"),
        make_atom_line(5, "********"),
        make_atom_line(5, 2.0)[:54],
        make_atom_line(6, 2.0)[:53],
        *[
            make_atom_line(residue_number, 1.0)
            for residue_number in ("1.", "", "1 2", "-")
        ],
        *[
            make_atom_line(7, coord)
            for coord in ("nan", "1e999", "1d", "", "1 2", ".", "1e")
        ],
        make_atom_line(8, 1.0).replace("ATOM  ", "HETATM"),
        " " + make_atom_line(8, 1.0),
        "ENDMDL",
        make_atom_line(9, 1.0),
    ]
    return {
        "raw/native/casp9/T0550": make_ca_trace_text(native_coords),
        "raw/native/casp9/T0551": make_atom_line(1, 0.0),
        "raw/native/casp9/T0552": None,
        "raw/native/casp9/T0550/nested": make_ca_trace_text(native_coords),
        "raw/structures/casp9/T0551/a": make_ca_trace_text(native_coords),
        "raw/structures/casp9/T0552/a": make_ca_trace_text(native_coords),
        "raw/structures/casp8/T0550/a": make_ca_trace_text(native_coords),
        "other/place/casp8/T0550/a": make_ca_trace_text(native_coords[:4]),
        f"{BASE_KEY_PREFIX}/a": "\n".join(edge_case_lines),
        f"{BASE_KEY_PREFIX}/b": "\r\n".join(edge_case_lines),
        f"{BASE_KEY_PREFIX}/c": make_ca_trace_text(native_coords[:, [1, 2, 0]] + 100),
        f"{BASE_KEY_PREFIX}/d": make_ca_trace_text(native_coords * [-1, 1, 1]),
        f"{BASE_KEY_PREFIX}/e": make_ca_trace_text(
            (native_coords + rng.normal(0, 1.5, native_coords.shape))[3:19], first=4
        ),
        f"{BASE_KEY_PREFIX}/f": make_ca_trace_text(native_coords[:2]),
        f"{BASE_KEY_PREFIX}/g": make_ca_trace_text(
            native_coords[:6] + rng.normal(size=(6, 3))
        ),
        f"{BASE_KEY_PREFIX}/h": "ENDMDL\n" + make_ca_trace_text(native_coords),
        f"{BASE_KEY_PREFIX}/i": "<html>not found</html>",
        f"{BASE_KEY_PREFIX}/j": None,
        f"{BASE_KEY_PREFIX}/late": make_atom_line(1, 0.0, name="H"),
        f"{BASE_KEY_PREFIX}/ü (2)+min": "",
        f"{BASE_KEY_PREFIX}/": make_ca_trace_text(random_walk(rng, 150)),
    }


def stored_candidates(rng: np.random.Generator) -> list[tuple]:
    def make_random_map() -> bytes:
        contacts = [
            (i, j) for i in range(3) for j in (6, 9, 13, 29) if rng.random() < 0.7
        ]
        return make_contact_map(30, contacts, rng.uniform(0.1, 30))

    scores = [
        NAN,
        None,
        -1,
        -0.1,
        -0.05,
        0,
        0.5,
        1.5,
        24.5,
        25,
        25.001,
        50,
        75,
        100,
        100.001,
        INF,
    ]
    corrupt_blobs = [
        None,
        b"",
        b"1234567",
        packed([1, 2, 3]),
        packed([NAN]),
        packed([[0, INF], [0, 0]]),
    ]
    edge_case_blobs = [
        packed([0.29999999999]),
        packed([[-0.0, 0], [0, 0]]),
        packed([[-1, 25.5], [25.49, 1e100]]),
    ]
    duplicate_row = ("T0950TS001_1", "T0950", make_random_map(), "casp13", 80.0)
    return [
        *[
            (
                f"T0950TS00{n % 9}_{n // 9 + 1}",
                "T0950",
                make_random_map(),
                "casp8",
                score,
            )
            for n, score in enumerate(scores)
        ],
        *[
            (
                f"T0950TS00{n}_1",
                "T0950",
                make_random_map(),
                "casp13",
                12.5 * (n // 2 * 2),
            )
            for n in range(8)
        ],
        *[duplicate_row, duplicate_row],
        *[
            ("T0390TS1_1", "T0390", blob, "casp8", 30.0)
            for blob in corrupt_blobs + edge_case_blobs
        ],
        ("T0390TS2_1", "T0390", packed([0.0]), "casp8", 30.0),
        ("T0390TS2_1", "T0390", packed(np.zeros((2, 2))), "casp8", 30.0),
        *[
            (f"T0391TS{n}_1", "T0391", make_contact_map(8, []), "casp9", 0.1)
            for n in (1, 2, 3)
        ],
        ("T0392TS1_1", "T0392", packed(np.tril(np.ones((9, 9)))), "casp9 ", NAN),
        ("T0392TS1_1", "T0392", None, None, None),
        ("T0392TS1_1", "T0392", None, "CASP9", NAN),
        ("T0393TS1_1", "T0393", None, "", -INF),
        ("T0393TS1_1", "T0393", None, "a/b=c%20*ü", NAN),
        ("T0950", None, make_random_map(), "casp13", 100.0),
        ("T0950", None, make_random_map(), "casp9", 100.0),
        ("T0950", None, make_contact_map(7, [(0, 6)]), None, 100.0),
        ("T0391", None, make_contact_map(8, []), "casp9", 100.0),
        *[
            (name, "T038", make_contact_map(7, [(0, 6)]), None, 60.0)
            for name in ("T038", "T038 ", "T0388TS1_1", "t0390")
        ],
        *[
            (name, "T0450", make_contact_map(7, [(0, 3), (3, 6)]), "casp8", 60.0)
            for name in ("T0450TS_1", "T0450TS07_", "a")
        ],
        ("T0400 ü%20+:*", "T0400", make_random_map(), "casp8", 99.5),
    ]


def images(rng: np.random.Generator) -> dict[str, bytes | None]:
    def make_random_png(height: int, width: int, max_intensity: int = 255) -> bytes:
        pixels = rng.integers(0, max_intensity + 1, (height, width)) * (
            rng.random((height, width)) < 0.3
        )
        return write_png(pixels, rng.integers(0, 5, 7).tolist())

    duplicate_png = make_random_png(6, 6)
    return {
        **{
            f"images/{split}/{class_dir}/T04{n}{n}TS{label}_{split}": make_random_png(
                9 + n, 9 + n, 60 * label
            )
            for split, count in (("train", 4), ("test", 2))
            for label, class_dir in enumerate(
                ("bad", "not_good", "good", "excellent"), 1
            )
            for n in range(count)
        },
        "images/train/good/twin": duplicate_png,
        "images/train/bad/twin": duplicate_png,
        "images/test/bad/T0950TS001_1": duplicate_png,
        "images/test/good/T0950TS001_1": make_random_png(1, 1),
        "images/test/excellent/ü (2)+min": make_random_png(3, 17),
        "images/test/excellent/T0950TS001_1": make_random_png(17, 3),
        "images/test/good/": make_random_png(5, 5),
        "images/test/good/cut off": duplicate_png[:-1],
        "images/train/good/empty": b"",
        "images/train/good/null": None,
        "images/train/good/colour": assemble_png(1, 1, bytes(4), colour=2),
        "images/train/good/T0390TS1_1": b"<html>slow down</html>",
        "images/train/bad/T0390TS1_1": duplicate_png,
        "images/train/GOOD/T0390TS1_1": duplicate_png,
        "images/test/bad/T0390TS1_1": duplicate_png,
        "images/train/good/deeper/T0390TS1_1": duplicate_png,
        "images/inbox/T0390TS1_1": None,
        "pictures/train/bad/T0390TS1_1": duplicate_png,
    }
