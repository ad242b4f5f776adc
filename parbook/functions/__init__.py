"""Column expressions shared by every job. All of them stay inside Spark's JVM codegen."""

from parbook.functions.dates import (
    as_of_instant,
    before_as_of,
    days_between,
    days_since,
    iso_date,
    loan_date,
    us_date,
    utc_date,
)
from parbook.functions.money import round_money
from parbook.functions.text import credit_score, file_id

__all__ = [
    "as_of_instant",
    "before_as_of",
    "days_between",
    "credit_score",
    "days_since",
    "file_id",
    "iso_date",
    "loan_date",
    "round_money",
    "us_date",
    "utc_date",
]
