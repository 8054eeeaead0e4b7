"""Small tables built inside the tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_epoch bigint, received_at timestamp_ntz"


def lines_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    """A DataFrame of raw text lines with line ids (1-based)."""
    return spark.createDataFrame([(i + 1, "f.csv", i + 1, s) for i, s in enumerate(lines)], "line_id bigint, file_name string, line_no bigint, line string")


def write_tables(spark: SparkSession, root: str, **tables: DataFrame) -> str:
    """Write each DataFrame as ``<root>/<name>.parquet`` and return ``root``."""
    for name, df in tables.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _order(t: tuple) -> list:
    return [(v is None, str(type(v)), v if v is not None else 0) for v in t]


def rows(df: DataFrame) -> list[tuple]:
    """Collected rows as tuples in a stable order (nulls last)."""
    return sorted((tuple(r) for r in df.collect()), key=_order)


def _steps(plan) -> Iterator:
    """A step of an executed plan and all steps below it, from the top down."""
    name = plan.getClass().getSimpleName()
    inner = [plan.executedPlan()] if name == "AdaptiveSparkPlanExec" else [plan.plan()] if name.endswith("QueryStageExec") else []
    yield plan
    for below in inner + [plan.children().apply(i) for i in range(plan.children().size())]:
        yield from _steps(below)


def _rows_given(plan) -> int | None:
    given = plan.metrics().get("numOutputRows")
    return given.get().value() if given.isDefined() else None


def most_rows(df: DataFrame) -> int:
    """The most rows that one step in the plan of an already collected ``df`` gave."""
    return max(_rows_given(plan) or 0 for plan in _steps(df._jdf.queryExecution().executedPlan()))


def most_sorted(df: DataFrame) -> int:
    """The most rows that one sort in the plan of an already collected ``df`` took."""
    sorts = [plan for plan in _steps(df._jdf.queryExecution().executedPlan()) if plan.getClass().getSimpleName() == "SortExec"]
    return max(next(n for n in map(_rows_given, _steps(plan)) if n is not None) for plan in sorts)
