"""Data-catalog usage and governance analytics on Apache Spark.

The library reads a catalog export (users, objects, an entity-attribute-value
store of object attributes, page visits, executed queries and flags) and
produces usage and stewardship reports as lazy Spark DataFrames.

Layout:

* ``sources``   -- declared table schemas, the validating catalog reader and
  the snapshot ingest job.
* ``functions`` -- small column expressions and join helpers shared by all
  reports.
* ``operators`` -- reusable catalog building blocks (attribute lookup, live
  objects, steward resolution, attribute pivoting, last visits, flags).
* ``plans``     -- the governance reports built from the operators, plus the
  report suite and output writers.
* ``streaming`` -- the same reports kept current from event logs read as
  streams or as arriving batches.
"""

from catalogscope.sources.catalog import Catalog, CatalogSchemaError, read_catalog

__all__ = ["Catalog", "CatalogSchemaError", "read_catalog"]
