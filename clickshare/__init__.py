"""clickshare: share-of-total analytics on click logs and other event tables, on Spark.

The central question is: for each key (an app, a user, a customer...), what
fraction of its events has each value of a chosen attribute (device model, OS
version, event type...)?  Everything is written as DataFrame transformations so
Catalyst plans the scan, the partial aggregation and the exchanges.

Layout:

* ``functions``  -- column expressions: tokenizer, digit tests, share and
  share-text expressions, JSON readers and the report renderer.
* ``sources``    -- readers and writers for raw text logs, stored counts,
  stored totals, stored reports, the wide log and typed click tables.
* ``operators``  -- DataFrame -> DataFrame building blocks: counting, share
  tables, joins of counts with totals, report folding, de-duplication,
  upserts, approximate estimates and clustering.
* ``plans``      -- end-to-end jobs (counts job, totals job, direct and staged
  reports, incremental refresh) and the catalog of named queries over a
  folder of tables.
* ``streaming``  -- Structured Streaming versions of the counting jobs.
"""

__version__ = "0.1.0"
