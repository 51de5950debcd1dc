"""ratefold: Spark jobs for health-plan negotiated-rate data.

Two ingestion tracks feed one set of analytics tables:

* the CSV track loads payer rate and provider exports into landing tables,
  types and unnests them into ``rates``, ``providers``, ``rates_expanded``
  and ``flattened_rates``;
* the document track splits raw payer rate documents (plain or gzip JSON)
  into file headers, segment headers, provider references and staged rate
  chunks, and unnests those into typed prices.

Analytics (price comparisons, averages, distributions), ingest monitoring,
column masking and data-quality profiles run on top of both.
Every job is a DataFrame -> DataFrame function; I/O lives in ``sources`` and
the versioned table store in ``plans.warehouse``.
"""

__version__ = "0.1.0"
