"""Column-name standardisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSAFE = re.compile(r"[^a-z0-9_]")
_RUNS = re.compile(r"_+")


def clean_name(name: str) -> str:
    """Lower-case ``name``, turn characters outside ``[a-z0-9_]`` into ``_``,
    collapse runs of ``_`` and trim them from both ends.

    Camel case is not split: ``priceChange`` gives ``pricechange``.
    """
    return _RUNS.sub("_", _UNSAFE.sub("_", name.lower())).strip("_")


def clean_name_col(name: Column) -> Column:
    """The same rule as :func:`clean_name`, as a Spark expression."""
    lowered = F.regexp_replace(F.lower(name), r"[^a-z0-9_]", "_")
    return F.regexp_replace(F.regexp_replace(lowered, r"_+", "_"), r"^_|_$", "")
