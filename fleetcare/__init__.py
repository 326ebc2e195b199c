"""fleetcare: upkeep and reporting jobs for a fleet of database servers, written as Spark jobs.

The library turns the monitoring tables of a database fleet (statement trace, table access
events, storage file listing, column catalog, object definitions, grants, registry, inventory,
retention, purge and masking rules) into reports, and runs the upkeep jobs that refresh, mask,
purge, archive and snapshot collections of tables.

Subpackages:

- ``functions``: column expressions (name folding, time parts, masks, statement fingerprints).
- ``operators``: reusable DataFrame operators (deduplication, identity numbering, constraint
  checks, exact rank selection, least-squares trends, bin packing, graph reachability).
- ``sources``: declared table shapes, reading the input tables, a generation-based Parquet table
  store, snapshots and JDBC copies.
- ``plans``: the jobs, one function per report or upkeep task, each taking ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs over the trace and the access log.
"""

__version__ = "0.1.0"
