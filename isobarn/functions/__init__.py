"""Column expressions built as Spark SQL strings.

Each function takes SQL expressions (usually column names) and returns one for use in `selectExpr`, `where` or
`pyspark.sql.functions.expr`. Strings are used because the tables are wide: converting fifty columns takes a few JVM
calls instead of the thousands needed to build the equivalent tree of `Column` objects.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as `agg` and `groupBy` that don't accept SQL strings."""
    return [expr(sql_expr) for sql_expr in sql_exprs]
