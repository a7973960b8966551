"""The governance reports, each a lazy DataFrame built from the catalog operators."""
