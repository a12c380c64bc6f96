"""Column expressions shared by the loaders and reports.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so it runs inside whole-stage code generation with no Python per row.
"""

from blotter.functions.fields import (
    code_prefix,
    delimited_fields,
    fail_on,
    field_count,
    first_field,
    strip_trailing,
)
from blotter.functions.hashing import hashed_batch, random_batch, weight_thresholds

__all__ = [
    "code_prefix",
    "delimited_fields",
    "fail_on",
    "field_count",
    "first_field",
    "hashed_batch",
    "random_batch",
    "strip_trailing",
    "weight_thresholds",
]
