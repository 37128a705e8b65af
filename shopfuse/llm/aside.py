"""Keeping a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *roles: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Rename all columns to ``own_0``, ``own_1`` ... and show those in ``roles`` under their names too.

    Also returns a function that gives the renamed columns their names back and drops all others.
    An operator can so add columns of any name to a table that may already have one.
    """
    names = docs.columns
    plain = docs.select(*[F.col(f"`{c}`").alias(f"own_{i}") for i, c in enumerate(names)])
    shown = plain.select("*", *[F.col(f"own_{names.index(r)}").alias(r) for r in roles])
    return shown, lambda done: done.select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(names)])
