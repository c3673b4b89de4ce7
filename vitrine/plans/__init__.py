"""Named jobs of ``(spark, data_dir)`` over the catalogue tables in ``data_dir``."""
