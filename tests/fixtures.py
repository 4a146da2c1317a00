"""Small hand-built CRM inputs (all names and amounts are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from dealflow.functions import schemas

D = dt.date


def worked_example(spark):
    """Seven deals over three reps, one product and three accounts; run date 2020-06-30."""
    teams = spark.createDataFrame([("r1", "m1", "East"), ("r2", "m1", "East"), ("r3", "m2", "West")], schemas.SALES_TEAMS)
    products = spark.createDataFrame([("P1", "S", 100.0)], schemas.PRODUCTS)
    accounts = spark.createDataFrame(
        [
            ("A1", "tech", 2000, 200_000_000.0, 1000, "US", None),
            ("A2", "tech", 2000, 10_000_000.0, 100, "US", None),
            ("A3", "tech", 2000, 5_000_000.0, 99, "US", None),
        ],
        schemas.ACCOUNTS,
    )
    deals = spark.createDataFrame(
        [
            ("d1", "r1", "P1", "A1", "Won", D(2020, 1, 10), D(2020, 2, 9), 1000.0),
            ("d2", "r1", "P1", "A1", "Lost", D(2020, 1, 20), D(2020, 2, 20), 0.0),
            ("d3", "r1", "P1", "A1", "Engaging", D(2020, 6, 16), None, None),
            ("d4", "r2", "P1", "A2", "Won", D(2019, 7, 1), D(2019, 12, 29), 800.0),
            ("d5", "r2", "P1", "A2", "Engaging", D(2020, 5, 30), None, None),
            ("d6", "r3", "P1", "A3", "Won", D(2020, 3, 1), D(2020, 4, 30), 600.0),
            ("d7", "r3", "P1", None, "Prospecting", None, None, None),
        ],
        schemas.OPPORTUNITIES,
    )
    return deals, teams, accounts, products


AS_OF = D(2020, 6, 30)
