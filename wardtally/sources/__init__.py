"""Batch and streaming readers for extracts, catalogs and workbooks."""
