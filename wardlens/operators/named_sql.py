"""Run user-supplied SQL against named DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession, sql: str, tables: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Run a SQL query against named DataFrames.

    Names are case-insensitive, and a later entry overrides an earlier one with the same name. They
    are scoped to this query as CTEs, so no session views are modified or left behind.
    """
    dfs_by_name = {name.lower().replace("`", "``"): df for name, df in tables}
    if not dfs_by_name:
        return spark.sql(sql)
    dfs_by_placeholder = {
        f"table_{index}": df for index, df in enumerate(dfs_by_name.values())
    }
    ctes = ", ".join(
        f"`{_escape_braces(name)}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(dfs_by_name, dfs_by_placeholder, strict=True)
    )
    query_body = _escape_braces(sql.strip().removesuffix(";"))
    return spark.sql(f"WITH {ctes} (\n{query_body}\n)", **dfs_by_placeholder)


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
