"""Column expressions shared by the jobs (all built-in Spark functions)."""

from riskframe.functions.time import (
    is_flash,
    iso_week,
    signup_purchase_gap,
    weekday_name,
)

__all__ = ["is_flash", "iso_week", "signup_purchase_gap", "weekday_name"]
