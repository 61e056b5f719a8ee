"""Icosahedron geometry for the H3 hexagonal grid: 20 triangular faces and 122 base cells.

Each face has a hexagonal lattice whose points are represented as complex numbers. The face centre
is 0, its neighbours are the six unit steps, and the vertices are two steps in directions 0, 2, 4.
"""

import cmath
import math
from collections import defaultdict
from functools import cache

import numpy as np

# Latitude and longitude of each face's centre and the azimuth of its first axis, in radians.
# Values are from the H3 specification.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# Home face of each base cell, ordered north to south. A base cell uses its home face's axes.
HOME_FACES = """
    1 2 1 2 0 1 1 2 0 2 1 1 3 3 11 4 0 6 0 2 7 2 0 6 10 6 3 11 4 3
    0 4 5 0 7 11 7 10 12 6 7 4 3 3 4 6 11 8 5 14 5 12 10 4 12 7 11 10 13 10
    11 9 8 6 8 9 14 5 16 8 5 12 7 12 10 9 13 16 15 15 16 14 13 5 8 14 9 14 17 12
    16 17 15 16 9 15 13 8 13 17 19 14 19 17 13 17 16 9 15 15 18 18 19 17 19 18 18 19 19 18
    19 18
"""

# The distance between base cell centres on a face's tangent plane, for a unit sphere.
BASE_SPACING = (3 - math.sqrt(5)) / 2

# The H3 index digit for each lattice direction, counter-clockwise.
DIGITS = "462315"

# Valid child directions for a pentagon, starting from its home face. Direction 4 has no children.
PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)


def step(direction: int) -> complex:
    return cmath.rect(1, direction * math.pi / 3)


def along_axes(points):
    """Convert a point or array of points to axial coordinates along directions 0 and 2."""
    j = points.imag / step(2).imag
    return points.real + j / 2, j


def to_axial(point: complex) -> tuple[int, ...]:
    return tuple(map(round, along_axes(point)))


@cache
def face_axes(face: int) -> np.ndarray:
    """Return a face's orthonormal basis: its centre vector and its tangent plane's x and y axes."""
    lat, lon, azimuth = FACES[face]
    centre = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    east = np.array([-math.sin(lon), math.cos(lon), 0.0])
    x_axis = math.cos(azimuth) * np.cross(centre, east) + math.sin(azimuth) * east
    return np.array([centre, x_axis, np.cross(centre, x_axis)])


def project_to_sphere(face: int, point: complex) -> np.ndarray:
    ray = np.array(
        [1, BASE_SPACING * point.real, BASE_SPACING * point.imag]
    ) @ face_axes(face)
    return ray / np.linalg.norm(ray)


def base_cells() -> list[dict[int, complex]]:
    """Return each base cell's lattice point on every face it overlaps, ordered north to south."""
    points = [
        0j,
        *map(step, range(6)),
        *(2 * step(direction) for direction in (0, 2, 4)),
    ]
    cells = defaultdict(dict)
    for face in range(len(FACES)):
        for point in points:
            cells[tuple(project_to_sphere(face, point).round(6))][face] = point
    return [cells[centre] for centre in sorted(cells, key=lambda centre: -centre[2])]


@cache
def base_cell_views() -> dict[tuple[int, int, int], tuple[int, tuple[int, ...]]]:
    """Map a face and lattice point to a base cell and the rotations into its coordinate system.

    There is one count of 60-degree rotations for each direction from the cell's centre to a
    descendant. The counts vary by direction only for pentagons.
    """
    lookup, edge_crossings = {}, []
    for cell_id, (face_points, home_face) in enumerate(
        zip(base_cells(), map(int, HOME_FACES.split()))
    ):
        for face, point in face_points.items():
            if len(face_points) == 5:
                rotations = _pentagon_rotations(face_points, face, home_face)
            else:
                rotations = (
                    (
                        0
                        if face == home_face
                        else _edge_rotations(point, face_points[home_face])
                    ),
                ) * 6
            lookup[face, *to_axial(point)] = cell_id, rotations
        if len(face_points) == 2:
            edge_crossings += [
                tuple(face_points.items()),
                tuple(reversed(face_points.items())),
            ]

    # Near an edge, a point can descend from a base cell that lies entirely on the adjacent face.
    for (face, source_point), (neighbour, target_point) in edge_crossings:
        rotations = _edge_rotations(source_point, target_point)
        for offset in (source_point * step(1), source_point * step(-1)):
            cell_id, _ = lookup[
                neighbour, *to_axial(target_point + offset * step(rotations))
            ]
            lookup[face, *to_axial(source_point + offset)] = cell_id, (rotations,) * 6
    return lookup


def _direction(point: complex) -> int:
    return round(cmath.phase(point) / (math.pi / 3)) % 6


def _edge_rotations(source_point: complex, target_point: complex) -> int:
    """Count the rotations between two faces' axes, given their shared edge's midpoint on each."""
    return (_direction(target_point) - _direction(-source_point)) % 6


def _pentagon_rotations(
    face_points: dict[int, complex], face: int, home_face: int
) -> tuple[int, ...]:
    vertex = project_to_sphere(face, face_points[face])
    start, end = (
        np.cross(vertex, face_axes(face_id)[0]) for face_id in (home_face, face)
    )
    face_offset = round(
        math.atan2(vertex @ np.cross(start, end), start @ end) / (math.tau / 5)
    )
    inward = _direction(-face_points[face])
    return tuple(
        (
            PENTAGON_DIRECTIONS[(face_offset + (direction - inward + 3) % 6 - 3) % 5]
            - direction
        )
        % 6
        for direction in range(6)
    )
