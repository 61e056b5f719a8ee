"""Compute H3 cell ids from coordinates using only built-in Spark functions.

A point is projected onto the nearest icosahedron face and snapped to that face's fine lattice.
Moving up through the parent lattices, each with a seventh of the points, yields one octal digit
per level and finally a base cell. This is all per-row arithmetic, with no join or shuffle.
"""

import cmath
import itertools
import math
from collections.abc import Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import icosahedron
from ridegauge.functions.geo import is_valid_coordinate

FINEST_RESOLUTION = 15

# Bit offsets of the resolution and mode fields, relative to the base cell above the 15 digits.
_RESOLUTION_BIT, _MODE_BIT = 7, 14

# Child digits indexed by the remainder (mod 7) on the second axis, for odd and even levels.
_ODD_DIGITS = (0, 4, 2, 6, 1, 5, 3)
_EVEN_DIGITS = (0, 3, 6, 2, 5, 1, 4)

# Base cells lie at most this many steps from a face's centre along either axis.
_REACH = 2

LATTICE_POINT = ("_face", "_i", "_j")


def with_hex_cell(
    df: DataFrame,
    lat: str,
    lon: str,
    name: str,
    resolution: int = settings.HEX_RESOLUTION,
) -> DataFrame:
    """Add the H3 cell id as column ``name``; it is null for missing or invalid coordinates."""
    points = _round_to_lattice_point(_project_to_face(df, lat, lon, resolution)).select(
        *df.columns, *LATTICE_POINT
    )
    return with_cell_id(points, name, resolution)


def snap_to_lattice(df: DataFrame, lat: str, lon: str, resolution: int) -> DataFrame:
    """Filter to rows with valid coordinates and add their cell's :data:`LATTICE_POINT` columns.

    Group by these columns before calling :func:`with_cell_id`, to compute the id once per group.
    """
    points = _project_to_face(
        df.filter(is_valid_coordinate(lat, lon)), lat, lon, resolution
    )
    return _round_to_lattice_point(points).select(*df.columns, *LATTICE_POINT)


def with_cell_id(
    points: DataFrame, name: str, resolution: int, keep_point: bool = False
) -> DataFrame:
    """Add the H3 cell id as column ``name``. Drop :data:`LATTICE_POINT` unless ``keep_point``."""
    other_cols = points.drop(name, *LATTICE_POINT).columns
    if keep_point:
        points = points.withColumn("_fine", F.struct(*LATTICE_POINT))
        other_cols = [*other_cols, "_fine.*"]
    base_cells = reduce(_to_parent, range(resolution, 0, -1), points)
    return _encode(base_cells, name, resolution).select(*other_cols, name)


def lattice_unit(resolution: int) -> complex:
    """Return the lattice's first basis vector at ``resolution``, on a face's tangent plane.

    Its length is the maximum spacing of cell centres, in radians. Each level shrinks the lattice by
    a factor of sqrt(7), and odd levels are rotated relative to even levels.
    """
    if not 0 <= resolution <= FINEST_RESOLUTION:
        raise ValueError(f"the resolution must lie between 0 and {FINEST_RESOLUTION}")
    rotation = cmath.phase(2 + icosahedron.step(1)) * (resolution % 2)
    return cmath.rect(icosahedron.BASE_SPACING / math.sqrt(7) ** resolution, rotation)


def _lookup_literal(values: Iterable, index: Column) -> Column:
    # One SQL array expression is much faster to build than hundreds of separate literals.
    literals = (
        f"{value}D" if isinstance(value, float) else repr(value) for value in values
    )
    return F.get(F.expr(f"array({', '.join(literals)})"), index.cast("int"))


def _project_to_face(df: DataFrame, lat: str, lon: str, resolution: int) -> DataFrame:
    """Add the nearest ``_face`` and the projected coordinates ``_u``, ``_v`` in lattice units."""
    unit = lattice_unit(resolution)
    axes = np.array(
        [icosahedron.face_axes(face) for face in range(len(icosahedron.FACES))]
    )
    u_axes, v_axes = icosahedron.along_axes((axes[:, 1] + 1j * axes[:, 2]) / unit)

    def project_onto_axis(axis_by_face: np.ndarray) -> Column:
        x, y, z = (
            _lookup_literal(component, F.col("_face")) for component in axis_by_face.T
        )
        return (F.col("_x") * x + F.col("_y") * y + F.col("_z") * z) / F.col("_depth")

    lat_rad, lon_rad = F.col("_north"), F.radians(lon)
    xyz = {
        "_x": F.cos(lat_rad) * F.cos(lon_rad),
        "_y": F.cos(lat_rad) * F.sin(lon_rad),
        "_z": F.sin(lat_rad),
    }
    dot_products = ", ".join(
        f"_x * {x}D + _y * {y}D + _z * {z}D" for x, y, z in axes[:, 0]
    )
    return (
        df.withColumn("_north", F.when(is_valid_coordinate(lat, lon), F.radians(lat)))
        .withColumns(xyz)
        .withColumn("_depths", F.expr(f"array({dot_products})"))
        .withColumn("_depth", F.array_max("_depths"))
        .withColumn("_face", F.array_position("_depths", F.col("_depth")) - 1)
        .withColumns({"_u": project_onto_axis(u_axes), "_v": project_onto_axis(v_axes)})
    )


def _round_to_lattice_point(df: DataFrame) -> DataFrame:
    """Add the nearest lattice point ``_i``, ``_j``.

    Three families of parallel lines divide the plane into triangles, six of which form each cell.
    """
    u, v = F.col("_u"), F.col("_v")
    band_u = F.floor(2 * u - v)
    band_v = F.floor(2 * v - u)
    band_uv = F.floor(u + v)
    point = (
        F.col("_face"),
        F.floor((band_u + band_uv + 2) / 3),
        F.floor((band_v + band_uv + 2) / 3),
    )
    # The explode stops the optimizer from inlining these expressions into downstream filters.
    return df.withColumn("_point", F.explode(F.array(F.array(*point)))).withColumns(
        {name: F.get("_point", index) for index, name in enumerate(LATTICE_POINT)}
    )


def _to_parent(cells: DataFrame, level: int) -> DataFrame:
    """Replace ``_i``, ``_j`` with the parent's coordinates and add this level's child digit."""
    if level % 2:
        i_numerator = "3 * _i - _j"
        j_numerator = "_i + 2 * _j"
        digits = _ODD_DIGITS
    else:
        i_numerator = "2 * _i + _j"
        j_numerator = "3 * _j - _i"
        digits = _EVEN_DIGITS
    return cells.withColumns(
        {
            "_i": F.expr(f"floor(({i_numerator} + 3) / 7)"),
            "_j": F.expr(f"floor(({j_numerator} + 3) / 7)"),
            f"_digit{level}": _lookup_literal(
                digits, F.expr(f"pmod({j_numerator}, 7)")
            ),
        }
    )


def _encode(base_cells: DataFrame, name: str, resolution: int) -> DataFrame:
    """Encode the H3 id from the base cell at ``_i``, ``_j`` and the digits rotated to its axes."""
    offsets = range(-_REACH, _REACH + 1)
    digit_cycle = [int(digit) for digit in icosahedron.DIGITS]
    positions = itertools.product(range(len(icosahedron.FACES)), offsets, offsets)
    views = [
        icosahedron.base_cell_views().get(position, (0, (0,) * 6))
        for position in positions
    ]
    position = (
        (F.col("_face") * len(offsets) + F.col("_i") + _REACH) * len(offsets)
        + F.col("_j")
        + _REACH
    )

    digits = [F.col(f"_digit{level}") for level in range(1, resolution + 1)]
    leading_digit = F.coalesce(
        *(F.when(digit > 0, digit) for digit in digits), F.lit(1)
    )
    rotations_by_digit = (
        rotations[digit_cycle.index(digit)]
        for _, rotations in views
        for digit in range(1, 7)
    )
    rotated_digits = [
        digit and digit_cycle[(digit_cycle.index(digit) + rotations) % 6]
        for rotations in range(6)
        for digit in range(7)
    ]

    cell_id = _lookup_literal((base_cell for base_cell, _ in views), position).cast(
        "long"
    )
    cell_id += 1 << _MODE_BIT | resolution << _RESOLUTION_BIT
    for digit in digits:
        cell_id = cell_id * 8 + _lookup_literal(
            rotated_digits, F.col("_turns") * 7 + digit
        )
    # Pad the unused digits of the finer levels with 7.
    cell_id = (cell_id + 1) * 8 ** (FINEST_RESOLUTION - resolution) - 1
    oriented_cells = base_cells.withColumn(
        "_turns", _lookup_literal(rotations_by_digit, position * 6 + leading_digit - 1)
    )
    return oriented_cells.withColumn(name, F.explode(F.array(F.lower(F.hex(cell_id)))))
