"""Runnable jobs ``job(spark, data_dir) -> DataFrame`` and the DuckDB SQL stating their results."""
