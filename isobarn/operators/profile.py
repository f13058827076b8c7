"""Profile multiple columns with a shared set of statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from isobarn.functions import exprs


def profile_columns(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    statistics: Mapping[str, str],
) -> DataFrame:
    """Return one row of statistics per group and `column_name`.

    Each statistic is a SQL aggregate template with `{0}` as the column placeholder. Unpivoting happens after
    aggregation, which avoids exploding the input rows.
    """

    def build_profile_expr(column: str) -> str:
        fields = ", ".join(
            f"{template.format(column)} AS {name}"
            for name, template in statistics.items()
        )
        return f"struct('{column}' AS column_name, {fields})"

    profiles_expr = f"array({', '.join(map(build_profile_expr, columns))}) AS profiles"
    wide_df = df.groupBy(*exprs(*group_by)).agg(*exprs(profiles_expr))
    return wide_df.selectExpr("* EXCEPT (profiles)", "inline_outer(profiles)")
