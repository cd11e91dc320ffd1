"""Deterministic hash keys that need no sequence generator and are stable across rebuilds."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGN_MASK = 2**63 - 1


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def surrogate_key(columns: Sequence[str]) -> Column:
    """Return a non-negative 63-bit hash of the columns, or null if any of them is null.

    Columns are hashed separately, so (1, 23) and (12, 3) get different keys. Hash collisions
    become likely at a few billion rows, so never deduplicate on this key.
    """
    return F.when(all_not_null(columns), F.xxhash64(*columns).bitwiseAND(_SIGN_MASK))
