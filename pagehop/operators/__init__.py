"""DataFrame transformations for search, neighbours, ranks, components and paths.

The operators share these schemas:

- ``pages``: ``(id, title)``, one row per id, with lower-cased titles.
- ``vertices``: ``pages`` plus the link endpoints that have no title row.
- ``pairs``: ``(src, dst, n_links)``, one row per linked pair, with its link count.
- ``shares``: ``(src, dst, share)``, the fraction of links from ``src`` that point to ``dst``.
"""
