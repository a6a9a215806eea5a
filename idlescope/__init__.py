"""idlescope: a Spark-native warehouse usage audit.

From a query job log and snapshots of table and column metadata, the library
finds who last touched each table, which tables sit idle and what they cost to
store, when each column was last named in a query, and which columns look
unused. Every step is a DataFrame-to-DataFrame function built from Spark's own
operators, so one run covers every project and dataset of a warehouse.
"""

TABLE_KEY = ("project_id", "dataset_id", "table_id")

__all__ = ["TABLE_KEY"]
