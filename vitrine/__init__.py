"""vitrine: Spark jobs for a second-hand marketplace catalogue.

The package cleans listing exports, derives category labels, links listings to
their photos, decodes and prepares images, keeps an embedding store, trains and
evaluates a category head on stored vectors, and answers similar-item searches.

Layout:

- ``sources``    readers and writers for the catalogue tables and file formats
- ``functions``  Column -> Column helpers (price parsing, root category, hashing)
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      named jobs of ``(spark, data_dir)`` that read the catalogue tables
- ``streaming``  incremental versions of the jobs on Structured Streaming
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
