"""Test shapes and brute-force reference geometry for validating the grid joins."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np

METRES_PER_DEGREE = 111_195


def make_square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]


def make_tract(geoid, *open_rings):
    rings = [
        [{"x": float(x), "y": float(y)} for x, y in [*ring, ring[0]]]
        for ring in open_rings
    ]
    return {"geoid": geoid, "rings": rings}


def random_tracts(rng, count, x, y, extent):
    """Generate tracts of widely varying sizes with overlapping, self-intersecting rings."""

    def generate_rings():
        size = extent * rng.choice([0.03, 0.2, 0.8])
        left = x + rng.random() * extent
        bottom = y + rng.random() * extent
        for _ in range(rng.randint(1, 3)):
            vertex_indices = range(rng.randint(3, 8))
            yield [
                (left + rng.random() * size, bottom + rng.random() * size)
                for _ in vertex_indices
            ]

    return [make_tract(f"{i:011d}", *generate_rings()) for i in range(count)]


def get_edges(shape):
    return [
        (a["x"], a["y"], b["x"], b["y"])
        for ring in shape["rings"] or []
        for a, b in pairwise(ring)
    ]


def contains(shape, x, y):
    """Return whether the shape contains the point, using ray casting in exact arithmetic."""
    crossings = 0
    for edge in get_edges(shape):
        if (edge[1] > y) != (edge[3] > y):
            x1, y1, x2, y2 = map(Fraction, edge)
            crossings += x < x1 + (Fraction(y) - y1) * (x2 - x1) / (y2 - y1)
    return crossings % 2 == 1


def project_edges_to_metres(shape, x, y):
    x_scale = METRES_PER_DEGREE * math.cos(math.radians(y))
    return (np.reshape(get_edges(shape), (-1, 4)) - [x, y, x, y]) * [
        x_scale,
        METRES_PER_DEGREE,
        x_scale,
        METRES_PER_DEGREE,
    ]


def distance_to_boundary(shape, x, y):
    edges = project_edges_to_metres(shape, x, y)
    start = edges[:, :2]
    direction = edges[:, 2:] - edges[:, :2]
    projection = -(start * direction).sum(axis=1) / np.maximum(
        (direction * direction).sum(axis=1), 1e-300
    )
    closest = start + np.clip(projection, 0, 1)[:, None] * direction
    return np.hypot(*closest.T).min(initial=math.inf)


def scanline_area(edges, radius=math.inf, num_scanlines=1500):
    """Approximate a shape's area within ``radius`` of the origin by integrating over horizontal scanlines."""
    x1, y1, x2, y2 = edges[edges[:, 1] != edges[:, 3]].T
    y_coords = np.append(y1, y2)
    y_min = max(y_coords.min(initial=math.inf), -radius)
    y_max = min(y_coords.max(initial=-math.inf), radius)
    if y_min >= y_max:
        return 0.0
    y = (y_min + (np.arange(num_scanlines) + 0.5) * (y_max - y_min) / num_scanlines)[
        :, None
    ]
    crossings = np.where(
        (y1 > y) != (y2 > y), x1 + (y - y1) * (x2 - x1) / (y2 - y1), np.nan
    )
    half_chord = np.sqrt(radius**2 - y**2)
    sorted_x = np.clip(np.sort(crossings, axis=1), -half_chord, half_chord)
    return (
        (np.nansum(sorted_x[:, 1::2]) - np.nansum(sorted_x[:, ::2]))
        * (y_max - y_min)
        / num_scanlines
    )
