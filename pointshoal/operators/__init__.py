"""Clustering operators, implemented as DataFrame-to-DataFrame transformations.

All operators follow these conventions:

- ``coords`` names the coordinate columns, which must contain finite doubles; see ``points.filter_finite_points``.
- ``by`` names non-null grouping key columns. Each group is processed independently.
- ``point_id`` is a bigint that is unique within a group, and ``cluster_id`` is a bigint label.
- A model is a table of ``cluster_id`` and the coordinate columns.
- Distances are Euclidean, and ties are broken by the lowest id, so results never depend on partitioning.
"""
