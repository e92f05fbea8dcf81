"""Collaboration graph of directors and writers, with an edge between people who share a title.

A crew of n people implies n * (n - 1) / 2 edges, so these jobs avoid enumerating all pairs; each
module documents its approach. Iterative jobs checkpoint their state to truncate lineage.
"""
