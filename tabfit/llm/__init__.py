"""Training-corpus preparation: cleaning, deduplication, counting and mixing of
text collections, each operator a DataFrame-in, DataFrame-out function.

Operators with per-job entry points live in modules of their own; ``jobs``
applies each of them to the tables of one data folder.
"""
