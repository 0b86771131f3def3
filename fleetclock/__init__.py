"""fleetclock: machine uptime reports from cloud lifecycle logs, as PySpark jobs.

``plans`` holds the jobs (one function per report), ``operators`` the
DataFrame building blocks, ``functions`` the column expressions,
``sources`` readers, schemas, table writes and exports, and ``streaming``
the streaming and incremental jobs.
"""
