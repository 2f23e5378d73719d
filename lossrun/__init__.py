"""lossrun: Spark-native analytics for insurance claim tables.

The library reads a claims fact table and three lookup tables (policy rates,
claim handlers, claim statuses), conforms the lookups to canonical column
names, derives each claim's net amount and runs aggregate, window, banding,
data-quality, profiling, join, pivot and export jobs.  Every operator is a
lazy ``DataFrame -> DataFrame`` transformation built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
