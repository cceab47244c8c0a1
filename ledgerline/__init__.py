"""Sales lakehouse jobs on Spark.

The library turns two landed feeds -- orders whose rows carry a JSON item list, and
price lists -- into dated bronze snapshots, priced silver order lines and five gold
sales marts, and publishes the marts for dashboards.  Every step is a DataFrame
transformation, so the same code runs in local mode and on a cluster.

Layout:

- ``functions``: column expressions (payload parsing, dates, prices, stamps).
- ``operators``: DataFrame -> DataFrame steps (checks, numbering, lines, marts, audits).
- ``sources``:   readers and writers (landing tables, CSV files, snapshots, lake, sinks).
- ``plans``:     composite jobs (bronze ingest, silver and gold builds, publishing).
- ``streaming``: the same jobs fed continuously from a landing folder.
- ``queries``:   ready-made jobs over a folder of landing tables.
"""

__version__ = "0.1.0"
