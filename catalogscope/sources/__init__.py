"""Catalog inputs: declared schemas, the validating reader and snapshot ingest."""
