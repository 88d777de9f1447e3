"""Literals for column expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str = "string") -> Column:
    """Build an array that constant-folds to a literal, avoiding the per-element JVM calls of ``F.lit``."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
