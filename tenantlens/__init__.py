"""tenantlens: access and deployment analytics over exported tenant metadata, on Spark.

The package turns the raw exports of an analytics tenant (connection listings, role
assignments, a principal directory, deployment requests and responses) into the tables
an administrator needs: the connection inventory, the principals table, the access
report, audits of duplicate connections and inconsistent access, validated change
tables for deployment pipelines, and streaming variants of the ingest jobs.

Every operator is a function from DataFrames to DataFrames written with Spark's own
DataFrame and SQL API, so the same code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
