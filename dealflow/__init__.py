"""dealflow: B2B CRM deal analytics on Spark.

Raw CRM extracts (deals, a deal change feed, reps, accounts, products) are
cleaned, joined into an enriched deal relation, and turned into funnel, rep
performance, deal scoring and cohort marts, with data-quality checks,
change-feed processing and streaming maintenance.  Every job is a
DataFrame -> DataFrame function built from Spark's own operators.
"""

__version__ = "0.1.0"
