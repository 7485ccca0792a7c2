"""Search, ranking and path analysis for large directed graphs of titled pages, on PySpark."""

from pagehop.graph import LinkGraph, open_graph
from pagehop.operators.pagerank import Iterations, Tolerance

__all__ = [
    "Iterations",
    "LinkGraph",
    "Tolerance",
    "open_graph",
]
