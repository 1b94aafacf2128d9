"""ledgerlint: reconcile two systems of record and grade their data quality on Spark."""
