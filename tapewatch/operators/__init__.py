"""DataFrame-to-DataFrame transformations.

`rows`, `skew`, `frames`, `ordered`, `percentiles` and `graphs` are FIX-agnostic building blocks
that keep work evenly distributed under key skew. The other modules compose them into the
analyses.
"""
