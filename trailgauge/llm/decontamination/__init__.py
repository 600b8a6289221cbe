"""Detect documents that leak benchmark items, either verbatim or paraphrased.

``latent`` retrieves candidates using latent semantic analysis, ``evidence`` verifies them by lexical overlap, and
``search`` contains the Spark job.
"""
