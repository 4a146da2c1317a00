"""Declared schemas of the raw CRM extracts.

Every column is nullable: the extracts arrive as exported, and cleaning is
the staging layer's job.  Reading with these schemas (instead of inferring)
makes a value of the wrong type fail the load.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, DBL, I, L, TS = T.StringType(), T.DateType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()

OPPORTUNITIES = _schema(
    ("opportunity_id", S),
    ("sales_agent", S),
    ("product", S),
    ("account", S),
    ("deal_stage", S),
    ("engage_date", D),
    ("close_date", D),
    ("close_value", DBL),
)

ACCOUNTS = _schema(
    ("account", S),
    ("sector", S),
    ("year_established", I),
    ("revenue", DBL),
    ("employees", I),
    ("office_location", S),
    ("subsidiary_of", S),
)

SALES_TEAMS = _schema(("sales_agent", S), ("manager", S), ("regional_office", S))

PRODUCTS = _schema(("product", S), ("series", S), ("sales_price", DBL))

OPPORTUNITY_UPDATES = _schema(
    ("change_id", L),
    ("opportunity_id", S),
    ("change_type", S),
    ("deal_stage", S),
    ("sales_agent", S),
    ("product", S),
    ("account", S),
    ("engage_date", D),
    ("close_date", D),
    ("close_value", DBL),
    ("changed_at", TS),
    ("loaded_at", TS),
)

DATA_DICTIONARY = _schema(("table_name", S), ("field", S), ("description", S))

# The four business extracts, by table name.
RAW_SCHEMAS = {
    "opportunities": OPPORTUNITIES,
    "accounts": ACCOUNTS,
    "sales_teams": SALES_TEAMS,
    "products": PRODUCTS,
}

ALL_SCHEMAS = {**RAW_SCHEMAS, "opportunity_updates": OPPORTUNITY_UPDATES, "data_dictionary": DATA_DICTIONARY}
