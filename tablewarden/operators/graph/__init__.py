"""Algorithms on directed graphs, represented as a DataFrame of distinct edges with columns `src` and `dst`.

Each algorithm iterates joins and aggregations. Every iteration is materialized to shared storage, and only one
scalar per iteration is collected to the driver. There is no limit on traversal depth.
"""
