"""Column expressions shared by the operators and jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from creditflow.functions.expressions import (
    NUMBER_PATTERN,
    days_from,
    finite_or_null,
    flag,
    is_null_token,
    lenient_number,
    membership_flag,
    nan_to_null,
    safe_ratio,
    sanitize_name,
    truncated_ratio,
)
