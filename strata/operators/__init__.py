"""DataFrame -> DataFrame building blocks.

Operators never trigger a Spark action unless their name says so (``*_gate`` functions
raise on a failed check; sinks live in :mod:`strata.sources`).
"""
