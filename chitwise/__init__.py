"""Point-in-time ledger and instalment analytics for rotating savings groups, on Spark.

Every operator is a function from DataFrames to a DataFrame, built from Spark's own
expressions with exact decimal arithmetic, so Catalyst plans, prunes and pushes down
the whole report.  ``chitwise.jobs`` holds one ready-to-run job per report or
operator, taking a session and the folder that holds the exported tables.
"""

__version__ = "0.1.0"
