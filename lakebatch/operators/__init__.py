"""DataFrame-to-DataFrame operators shared by the jobs.

``tables``: header cleaning, filters, the null-safe join, grouped counts and
sums, table differences and top-k.
``quantiles``: exact nearest-rank percentiles without collecting a group.
``graph``: connected components and a damped random-walk rank.
``regression``: ordinary least squares from aggregated normal equations.
"""
