"""Bounded samples of training rows, chosen by a hash so that every run takes the same ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def highest_hash(wanted: int, rows: int) -> int:
    """The 64-bit hash up to which about ``wanted`` of ``rows`` rows lie; all of them if there are no more."""
    return 2**63 - 1 if wanted >= rows else wanted * 2**64 // rows - 2**63 - 1


def sampled(key: Column, wanted: int, rows: int) -> Column:
    """True for about ``wanted`` of ``rows`` rows, chosen by the hash of ``key``."""
    return F.xxhash64(key.cast("string")) <= F.lit(highest_hash(wanted, rows))
