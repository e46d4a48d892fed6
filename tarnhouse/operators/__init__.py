"""Reusable DataFrame transformations.

All operators are designed for skewed keys: groups are reduced before the shuffle or split into
blocks, so no group has to fit in a single task.
"""
