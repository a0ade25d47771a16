"""Column expressions shared by the operators: distances, the shard hash, number checks."""

from farcover.functions.distance import (
    distance_to_literal,
    squared_distance,
    squared_distance_to_literal,
)
from farcover.functions.hashing import point_hash

__all__ = [
    "distance_to_literal",
    "point_hash",
    "squared_distance",
    "squared_distance_to_literal",
]
