"""Operators over visit histories.

``visits`` has columns ``imsi``, ``ts`` and ``loc``. ``moves`` holds pairs of consecutive visits close in time, each row
representing ``weight`` identical pairs. ``counts`` holds ``cnt``, the number of moves from ``loc`` to ``next_loc``.
A ``model`` adds each origin's ``total`` and the transition ``probability``.
"""
