"""Iterative graph algorithms, implemented as joins and aggregations.

Each iteration is checkpointed to shared scratch space, which truncates the query plan and limits recomputation after
executor loss to one iteration.
"""
