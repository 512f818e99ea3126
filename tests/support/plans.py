"""Helpers for capturing physical plans, including those of a job's intermediate actions."""

from __future__ import annotations

from collections.abc import Callable


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def record_plans(spark, monkeypatch) -> list[str]:
    """Return a list that records the plan of every subsequent write, checkpoint and collect, including in micro-batches."""
    plans, empty_df = [], spark.range(0)

    def patch_action(cls: type, method_name: str, get_df: Callable) -> None:
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("checkpoint", "collect", "toArrow"):
        patch_action(type(empty_df), method_name, lambda df: df)
    for method_name in ("save", "parquet"):
        patch_action(type(empty_df.write), method_name, lambda writer: writer._df)
    return plans
