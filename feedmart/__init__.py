"""feedmart: turn paged JSON feeds into warehouse tables and reporting marts on Spark.

The package is organised by role:

* ``functions``  – column expressions (URL keys, strict measure parsing, exact rounding, JSON).
* ``sources``    – table readers with declared schemas, the paged-API source, versioned
                   warehouse tables, the landing area and the JDBC connector.
* ``operators``  – reusable DataFrame operators (last-write-wins, contracts, upsert,
                   surrogate ids, top-k, grouped profiles, shares, chain walking, sketches).
* ``plans``      – the jobs a data team runs: ingest, staging, audits, marts, lookups.
* ``streaming``  – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
