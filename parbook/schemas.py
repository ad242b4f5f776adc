"""Table schemas and binding of landed columns to them.

Landed sources carry their own headers, which are not trusted: columns are bound
to the declared names by position, and a source with the wrong number of columns
is rejected rather than silently misread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


# Landed shapes: every date is still text.
BORROWERS_SCHEMA = _schema(
    ("borrower_id", StringType()),
    ("state", StringType()),
    ("city", StringType()),
    ("zip_code", StringType()),
    ("borrower_credit_score", StringType()),
)
LOANS_SCHEMA = _schema(
    ("borrower_id", StringType()),
    ("loan_id", StringType()),
    ("date_of_release", StringType()),
    ("term", DoubleType()),
    ("interest_rate", DoubleType()),
    ("loan_amount", DoubleType()),
    ("down_payment", DoubleType()),
    ("payment_frequency", DoubleType()),
    ("maturity_date", StringType()),
)
PAYMENT_SCHEDULES_SCHEMA = _schema(
    ("loan_id", StringType()),
    ("schedule_id", StringType()),
    ("expected_payment_date", StringType()),
    ("expected_payment_amount", DoubleType()),
)
LOAN_PAYMENTS_SCHEMA = _schema(
    ("loan_id", StringType()),
    ("payment_id", StringType()),
    ("date_paid", StringType()),
    ("amount_paid", DoubleType()),
)
RATES_SCHEMA = _schema(
    ("timestamp", TimestampType()),
    ("currency_from", StringType()),
    ("USD_to_currency_rate", DoubleType()),
    ("currency_to_USD_rate", DoubleType()),
    ("currency_to", StringType()),
)

LANDED_SCHEMAS = {
    "borrowers": BORROWERS_SCHEMA,
    "loans": LOANS_SCHEMA,
    "payment_schedules": PAYMENT_SCHEDULES_SCHEMA,
    "loan_payments": LOAN_PAYMENTS_SCHEMA,
}

# Typed shapes written by the loader: dates parsed.
TYPED_SCHEMAS = {
    "borrowers": BORROWERS_SCHEMA,
    "loans": _schema(
        *[(f.name, DateType() if f.name in ("date_of_release", "maturity_date") else f.dataType) for f in LOANS_SCHEMA]
    ),
    "payment_schedules": _schema(
        *[(f.name, DateType() if f.name == "expected_payment_date" else f.dataType) for f in PAYMENT_SCHEDULES_SCHEMA]
    ),
    "loan_payments": _schema(
        *[(f.name, DateType() if f.name == "date_paid" else f.dataType) for f in LOAN_PAYMENTS_SCHEMA]
    ),
}


class SchemaMismatch(ValueError):
    """A landed source does not have the declared number of columns."""


def conform_schema(df: DataFrame, schema: StructType, source: str = "source") -> DataFrame:
    """Rename columns by position to ``schema`` and cast them to its types.

    Raises ``SchemaMismatch`` when the column count differs. Casts are the lenient
    ``try_cast``, so a malformed number becomes NULL instead of failing the job.
    """
    if len(df.columns) != len(schema.fields):
        raise SchemaMismatch(
            f"{source}: expected {len(schema.fields)} columns {schema.fieldNames()}, got {len(df.columns)}"
        )
    renamed = df.toDF(*schema.fieldNames())
    return renamed.select(
        *[
            F.col(f.name) if renamed.schema[f.name].dataType == f.dataType else F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
