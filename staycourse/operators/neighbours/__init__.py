"""Exact and approximate k-nearest-neighbour joins that avoid a cross join."""

from staycourse.operators.neighbours.join import nearest_others, vector_search
from staycourse.operators.neighbours.search import VectorSearch

__all__ = ["VectorSearch", "nearest_others", "vector_search"]
