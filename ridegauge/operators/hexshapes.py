"""Derive H3 cell geometry from lattice points: centres, corners, areas and neighbours.

This is all per-row arithmetic on the ``LATTICE_POINT`` columns. Beyond a face's edges, its lattice
matches that of the unfolded adjacent face, so points there are first mapped onto that face.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import icosahedron
from ridegauge.functions.geo import EARTH_RADIUS_KM
from ridegauge.functions.icosahedron import BASE_SPACING, step
from ridegauge.functions.logic import let
from ridegauge.operators.hexgrid import (
    LATTICE_POINT,
    lattice_unit,
    snap_to_lattice,
    with_cell_id,
)

_SECTOR_OFFSETS = range(-3, 4)
_NEIGHBOURS = [step(direction) for direction in range(6)]
_CORNERS = [(step(direction) + step(direction + 1)) / 3 for direction in range(6)]


def with_centre(points: DataFrame, resolution: int) -> DataFrame:
    """Add ``centre_lat`` and ``centre_lon``, in degrees."""
    with_lon_lat = points.withColumn(
        "_at", _lattice_to_lon_lat(F.col("_i"), F.col("_j"), resolution)
    )
    centre_cols = {"centre_lat": F.col("_at")[1], "centre_lon": F.col("_at")[0]}
    return with_lon_lat.withColumns(centre_cols).drop("_at")


def with_cell_geometry(points: DataFrame, resolution: int) -> DataFrame:
    """Add ``corners``, as counter-clockwise ``[longitude, latitude]`` pairs, and ``cell_km2``.

    The area is the planar area multiplied by the projection's scale factor at the cell centre. It
    is accurate to 0.1% at resolution 6 and finer.
    """

    def corner_to_lon_lat(offset: Column) -> Column:
        return _lattice_to_lon_lat(
            F.col("_i") + offset[0], F.col("_j") + offset[1], resolution
        )

    spacing = abs(lattice_unit(resolution))
    radius = F.hypot(*_on_plane(F.col("_i"), F.col("_j"), resolution))
    num_sides = F.when(radius > 2 * BASE_SPACING - spacing / 4, 5).otherwise(6)
    planar_km2 = num_sides * (EARTH_RADIUS_KM * spacing) ** 2 / (4 * math.sqrt(3))
    return points.withColumn(
        "corners", F.transform(_offsets(_CORNERS), corner_to_lon_lat)
    ).withColumn("cell_km2", planar_km2 / (1 + radius**2) ** 1.5)


def explode_neighbours(cells: DataFrame, id_col: str, resolution: int) -> DataFrame:
    """Explode each row into its own cell and each neighbour, with that cell's id and lattice point.

    ``id_col`` is the cell id column, and ``origin`` holds the source cell's id. For a pentagon,
    one of the five neighbours is duplicated.
    """
    offset = F.col("_offset")
    lon_lat = _lattice_to_lon_lat(
        F.col("_i") + offset[0], F.col("_j") + offset[1], resolution
    )
    centres = (
        cells.withColumnRenamed(id_col, "origin")
        .withColumn("_offset", F.explode(_offsets([0j, *_NEIGHBOURS])))
        .withColumn("_at", F.explode(F.array(lon_lat)))
        .withColumns({"_lat": F.col("_at")[1], "_lon": F.col("_at")[0]})
        .drop("_offset", "_at", *LATTICE_POINT)
    )
    points = snap_to_lattice(centres, "_lat", "_lon", resolution).drop("_lat", "_lon")
    return with_cell_id(points, id_col, resolution, keep_point=True)


def _numbers(rows) -> Column:
    arrays = (f"array({', '.join(f'{value}D' for value in row)})" for row in rows)
    return F.expr(f"array({', '.join(arrays)})")


def _offsets(points: list[complex]) -> Column:
    return _numbers(map(icosahedron.along_axes, points))


def _on_plane(i: Column, j: Column, resolution: int) -> tuple[Column, Column]:
    i_basis = lattice_unit(resolution)
    j_basis = i_basis * step(2)
    return i * i_basis.real + j * j_basis.real, i * i_basis.imag + j * j_basis.imag


def _sector_projection_matrix(corner: int, sector: int) -> np.ndarray:
    """Return the matrix mapping ``(1, x, y)`` to a 3D ray, for a sector around a face's corner.

    Rotating the point back by ``sector`` * 60 degrees puts it on the face. Rotating the icosahedron
    by ``sector`` * 72 degrees about that corner then moves the point to its actual face.
    """
    pivot = 2 * BASE_SPACING * step(2 * corner)
    inverse_rotation = step(-sector)
    affine_coeffs = np.array(
        [pivot - pivot * inverse_rotation, inverse_rotation, 1j * inverse_rotation]
    )
    axis = np.array([1, pivot.real, pivot.imag]) / math.hypot(1, abs(pivot))
    cross_matrix = np.cross(np.eye(3), axis)
    angle = sector * math.tau / 5
    rotation = (
        np.eye(3)
        + math.sin(angle) * cross_matrix
        + (1 - math.cos(angle)) * cross_matrix @ cross_matrix
    )
    return rotation @ np.array([[1, 0, 0], affine_coeffs.real, affine_coeffs.imag])


def _matrix_vector_product(
    matrices: list[np.ndarray], index: Column, vector: Column
) -> Column:
    entries = F.get(_numbers(map(np.ravel, matrices)), index.cast("int"))
    return F.array(
        *(sum(entries[3 * row + n] * vector[n] for n in range(3)) for row in range(3))
    )


def _lattice_to_lon_lat(i: Column, j: Column, resolution: int) -> Column:
    """Convert lattice coordinates on the row's face to ``[longitude, latitude]``."""
    projections = [
        _sector_projection_matrix(corner, sector)
        for corner in (-1, 0, 1)
        for sector in _SECTOR_OFFSETS
    ]
    face_bases = [
        icosahedron.face_axes(face).T for face in range(len(icosahedron.FACES))
    ]

    def to_local_ray(point: Column) -> Column:
        bearing = F.atan2(point[2], point[1])
        radius = F.hypot(point[1], point[2])
        nearest_corner = F.rint(bearing * 3 / math.tau)
        rel_bearing = bearing - nearest_corner * math.tau / 3
        corner_angle = F.atan2(
            -radius * F.sin(rel_bearing), 2 * BASE_SPACING - radius * F.cos(rel_bearing)
        )
        matrix_index = (
            F.pmod(nearest_corner + 1, 3) * len(_SECTOR_OFFSETS)
            + F.rint(corner_angle * 6 / math.tau)
            - _SECTOR_OFFSETS[0]
        )
        return let(
            matrix_index,
            lambda index: _matrix_vector_product(projections, index, point),
        )

    def to_lon_lat(ray: Column) -> Column:
        lat_rad = F.atan2(ray[2], F.hypot(ray[0], ray[1]))
        return F.array(F.degrees(F.atan2(ray[1], ray[0])), F.degrees(lat_rad))

    local_ray = let(F.array(F.lit(1.0), *_on_plane(i, j, resolution)), to_local_ray)
    return let(
        let(
            local_ray,
            lambda ray: _matrix_vector_product(face_bases, F.col("_face"), ray),
        ),
        to_lon_lat,
    )
