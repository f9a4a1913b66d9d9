"""Parse atoms from structure files in the fixed-width PDB format.

Each file's lines are parsed, sorted and deduplicated as an array within its row. This avoids the
full shuffle that a table with one row per line would need.
"""

import numpy as np
from pyspark.sql import DataFrame

from foldgrade.functions.text import is_finite, once, trim_whitespace

# Start position (1-based) and width of each field in an ATOM record.
_FIELDS = {
    "atom": (13, 4),
    "residue_name": (18, 3),
    "chain": (22, 1),
    "residue": (23, 4),
    "insertion": (27, 1),
    "x": (31, 8),
    "y": (39, 8),
    "z": (47, 8),
    "element": (77, 2),
}

# Matches lines that extend to the end of z and have only numeric characters in their numeric fields.
# On such lines, a cast succeeds if and only if the value is well-formed.
_NUMERIC_FIELDS_PATTERN = r"(?s)\A.{22}[-+0-9\s]{4}.{4}[-+.0-9eE\s]{23}(?!\r\z)[.0-9\s]"

# A residue code packs chain, residue number and insertion code into one integer that sorts in that order.
CHAIN_SHIFT = 40
_NUMBER_SHIFT, _NUMBER_OFFSET = 22, 1_000


def _raw_field(name: str, line: str = "line") -> str:
    start, width = _FIELDS[name]
    return f"substring({line}, {start}, {width})"


def _trimmed_field(name: str, line: str = "line") -> str:
    return trim_whitespace(_raw_field(name, line))


_RESIDUE_CODE = f"""
    shiftleft(bigint(ascii({_trimmed_field("chain")})), {CHAIN_SHIFT})
    + shiftleft(try_cast({_raw_field("residue")} AS BIGINT) + {_NUMBER_OFFSET}, {_NUMBER_SHIFT})
    + ascii({_trimmed_field("insertion")})"""

# SQL expressions over a single parsed line ``a``.
RESIDUE_NAME = _trimmed_field("residue_name", "a.line")
_ELEMENT = "IF(a.element = '', regexp_extract(a.atom, '[A-Za-z]', 0), a.element)"
_IS_VALID_ATOM = f"""(
    a.numeric AND a.residue IS NOT NULL
    AND {is_finite("a.x")} AND {is_finite("a.y")} AND {is_finite("a.z")}) IS TRUE"""


def decode_residue_codes(codes: np.ndarray) -> tuple[list[str], list[int], list[str]]:
    """Unpack residue codes into chains, residue numbers and insertion codes."""
    chains, remainder = np.divmod(codes, 1 << CHAIN_SHIFT)
    numbers, insertions = np.divmod(remainder, 1 << _NUMBER_SHIFT)
    return (
        _decode_code_points(chains),
        (numbers - _NUMBER_OFFSET).tolist(),
        _decode_code_points(insertions),
    )


def _decode_code_points(code_points: np.ndarray) -> list[str]:
    return [chr(code) if code else "" for code in code_points.tolist()]


def parse_atom_lines(body: str = "body", condition: str = "true") -> str:
    """Return SQL that parses the first model's ATOM lines matching ``condition`` into an array of structs."""
    first_model = rf"split(substring_index(concat('\n', {body}), '\nENDMDL', 1), '\n')"
    return f"""transform(
        filter({first_model}, line -> startswith(line, 'ATOM') AND {condition}),
        (line, line_no) -> named_struct(
            'residue', {_RESIDUE_CODE},
            'atom', {_trimmed_field("atom")},
            'line_no', line_no,
            'element', {_trimmed_field("element")},
            'x', try_cast({_raw_field("x")} AS DOUBLE),
            'y', try_cast({_raw_field("y")} AS DOUBLE),
            'z', try_cast({_raw_field("z")} AS DOUBLE),
            'numeric', line RLIKE r'{_NUMERIC_FIELDS_PATTERN}',
            'line', line))"""


def filter_malformed_lines(lines: str) -> str:
    """Return SQL that selects the parsed lines that are too short or have invalid numeric fields."""
    return f"filter({lines}, a -> NOT {_IS_VALID_ATOM})"


def atoms(lines: str) -> str:
    """Return SQL that sorts the valid parsed lines by residue and keeps the first per residue and atom name."""
    is_first = (
        "i = 0 OR a.residue != sorted[i - 1].residue OR a.atom != sorted[i - 1].atom"
    )
    # The single-element array binds the sorted lines to a lambda variable, so the sort runs only once.
    return f"""transform(
        array(sort_array(filter({lines}, a -> {_IS_VALID_ATOM}))),
        sorted -> filter(sorted, (a, i) -> {is_first}))[0]"""


def points(atom_array: str, **extra_fields: str) -> str:
    """Return SQL that projects atoms to their ``residue`` code, x, y, z and any ``extra_fields``."""
    extra_sql = "".join(f", {value} AS {name}" for name, value in extra_fields.items())
    return f"transform({atom_array}, a -> struct(a.residue AS residue, a.x AS x, a.y AS y, a.z AS z{extra_sql}))"


def heavy_atoms(body: str = "body") -> str:
    """Return SQL for the :func:`points` of a file's non-hydrogen atoms."""
    return points(f"filter({atoms(parse_atom_lines(body))}, a -> {_ELEMENT} != 'H')")


def alpha_carbons(body: str = "body", **extra_fields: str) -> str:
    """Return SQL for the :func:`points` of a file's alpha carbons. Other lines are not parsed."""
    return points(
        atoms(parse_atom_lines(body, f"{_trimmed_field('atom')} = 'CA'")),
        **extra_fields,
    )


def build_atom_table(structure_files: DataFrame) -> DataFrame:
    """Return one typed row per atom and per malformed line. ``bad_line`` is set only for malformed lines."""
    return (
        structure_files.selectExpr("object_key", once(parse_atom_lines(), "lines"))
        .selectExpr(
            "object_key",
            f"explode(concat({atoms('lines')}, {filter_malformed_lines('lines')})) AS a",
        )
        .selectExpr(
            "object_key",
            f"{_trimmed_field('chain', 'a.line')} AS chain",
            f"try_cast({_raw_field('residue', 'a.line')} AS INT) AS residue",
            f"{_trimmed_field('insertion', 'a.line')} AS insertion",
            "a.atom",
            f"{RESIDUE_NAME} AS residue_name",
            f"{_ELEMENT} AS element",
            "a.x",
            "a.y",
            "a.z",
            f"IF({_IS_VALID_ATOM}, NULL, a.line) AS bad_line",
        )
    )
