"""sluice: CRM API ingestion and its replay archive, as Spark jobs.

The package turns paginated JSON API responses into date-partitioned
datasets and reports. Layout:

- ``sources``: archive readers and the paginated fetchers.
- ``functions``: column helpers for JSON (VARIANT) payloads and time.
- ``operators``: reusable DataFrame -> DataFrame steps of the ingest job.
- ``plans``: queries over an archive folder, one function per query.
- ``sinks``: landing datasets and reading them back.
- ``streaming``: incremental, checkpointed ingestion.
"""

__version__ = "0.1.0"
