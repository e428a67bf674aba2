"""Readers and writers: API documents, partitioned tables and the document store."""
