"""A minimal extractor program, and a template for wrapping a real one.

Usage: ``python sample_extractor.py KEY present|missing < structure``
or, to fetch the file itself, ``python sample_extractor.py --store FOLDER KEY``

Prints a binary contact matrix marking the alpha carbons that are at most 8 angstroms apart. Exits
with code 2 if the key has no file, or 1 if the file has no alpha carbons. The program is launched
once per structure, so imports are kept to a minimum to reduce startup time.
"""

import sys

SQUARED_CUTOFF = 64
NAME_BYTES = 255
WHITE_SPACE = " \t\n\v\f\r"


def parse_alpha_carbons(text):
    """Return the coordinates of the first model's alpha carbons, in residue order."""
    coords_by_residue = {}
    for line in text.split("\n"):
        if line.startswith("ENDMDL"):
            break
        if not line.startswith("ATOM") or line[12:16].strip(WHITE_SPACE) != "CA":
            continue
        numeric_fields = line[22:26] + line[30:54]
        if len(line.removesuffix("\r")) < 54 or numeric_fields.strip(
            "0123456789+-.eE" + WHITE_SPACE
        ):
            continue
        try:
            residue_key = (
                line[21].strip(WHITE_SPACE),
                int(line[22:26]),
                line[26].strip(WHITE_SPACE),
            )
            point = float(line[30:38]), float(line[38:46]), float(line[46:54])
        except ValueError:
            continue
        if max(map(abs, point)) < float("inf"):
            coords_by_residue.setdefault(residue_key, point)
    return [coords_by_residue[residue_key] for residue_key in sorted(coords_by_residue)]


def is_in_contact(first, second):
    """Return whether two points are within the cutoff, using exact decimal values near the boundary."""
    dx = first[0] - second[0]
    dy = first[1] - second[1]
    dz = first[2] - second[2]
    squared_distance = dx * dx + dy * dy + dz * dz
    if abs(squared_distance - SQUARED_CUTOFF) < 1e-6:
        from fractions import Fraction

        squared_distance = sum(
            (Fraction(repr(a)) - Fraction(repr(b))) ** 2 for a, b in zip(first, second)
        )
    return squared_distance <= SQUARED_CUTOFF


def fetch(store, key):
    """Read the file at ``key`` under the mounted directory ``store``, or return None if it is missing.

    A key that isn't a valid path, such as one with a trailing slash, is looked up at ``by-digest/SHA256``.
    This also prevents path traversal outside the store.
    """
    for path in _iter_lookup_paths(key):
        try:
            with open(f"{store}/{path}", "rb") as file:
                return file.read()
        except (FileNotFoundError, IsADirectoryError, NotADirectoryError):
            continue
    return None


def _iter_lookup_paths(key):
    segments = key.encode().split(b"/")
    if all(
        segment not in (b"", b".", b"..") and len(segment) <= NAME_BYTES
        for segment in segments
    ):
        yield key
    from hashlib import sha256

    yield f"by-digest/{sha256(key.encode()).hexdigest()}"


def main():
    """Print the contact matrix and return the exit code."""
    if len(sys.argv) == 4 and sys.argv[1] == "--store":
        content = fetch(*sys.argv[2:])
    else:
        content = None if sys.argv[-1] == "missing" else sys.stdin.buffer.read()
    if content is None:
        return 2
    points = parse_alpha_carbons(content.decode(errors="replace"))
    for i, first in enumerate(points):
        row = (
            "1" if i != j and is_in_contact(first, second) else "0"
            for j, second in enumerate(points)
        )
        sys.stdout.write(" ".join(row) + "\n")
    return 0 if points else 1


if __name__ == "__main__":
    sys.exit(main())
