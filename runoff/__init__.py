"""Claim run-off triangles on Spark.

The package turns policy, enrollment, claim and payment tables into claim
development triangles: for each month in which claims were incurred, how many
of them had received a first payment by development month 1, 2, ..., 28,
cumulatively, per 1,000 member-months of enrollment.

Every operator is a function from DataFrames to a DataFrame built from Spark
built-ins, so the whole report is one lazy plan that Catalyst optimises and
the cluster executes.

Layout:

* ``functions``  column expressions: month arithmetic, exact rounding, labels
* ``sources``    declared input schemas, validated readers, managed-table loads
* ``operators``  the relational steps (first payment, exposure, development)
* ``plans``      full reports composed from the operators, history and merges
* ``streaming``  Structured Streaming jobs that keep cells and filings current
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
