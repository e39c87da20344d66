"""pantau: Spark-native refresh jobs and reports for a lending dashboard.

The package turns loan-disbursement facts, a landed records feed and outstanding
balances into the dashboard's summary tables: headline totals, target progress, a
province map and percentage breakdowns by gender, age, term, contract type and
scheme. Every step is a DataFrame plan that Spark partitions and shuffles; the
driver only coordinates and publishes table versions.
"""

__version__ = "0.1.0"
