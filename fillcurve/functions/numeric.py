"""Row-wise arithmetic helpers for handling null, NaN and infinite values.

Expressions over many columns are built as SQL strings, which take one JVM call instead of one per operator.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillcurve.schema import quoted


def _zero_if_finite(name: str) -> str:
    # Multiplying NaN or infinity by zero gives NaN. Over many columns this is several times faster than comparisons.
    return f"{quoted(name)} * 0D"


def double_sql(value: float) -> str:
    """Return a SQL double literal for ``value`` with no loss of precision."""
    return f"double('{float(value)!r}')"


def all_finite(columns: Sequence[str]) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    not_null_checks = [f"{quoted(name)} IS NOT NULL" for name in columns]
    # Constraint propagation keeps a copy of a predicate per combination of aliases, so limit the columns in each one.
    finite_checks = [
        " + ".join(map(_zero_if_finite, columns[start : start + 4])) + " = 0"
        for start in range(0, len(columns), 4)
    ]
    return F.expr(" AND ".join([*not_null_checks, *finite_checks]) or "true")


def non_finite_to_null(name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.expr(f"nanvl({quoted(name)} + {_zero_if_finite(name)}, null)")


def row_sum(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the columns, ignoring nulls, or 0 if all are null."""
    return F.expr(" + ".join(f"coalesce({quoted(name)}, 0)" for name in columns))


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the columns, ignoring nulls, or null if all are null."""
    non_null_count = F.expr(
        " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns)
    )
    return F.try_divide(row_sum(columns), non_null_count)
