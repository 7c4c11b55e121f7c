"""End-to-end jobs over the trip export and rider registry.

Each public job takes ``(spark, data_dir)``, reads the tables it needs from
that folder with explicit schemas and returns a lazy DataFrame. The
building blocks take DataFrames, so callers can run them on any source.
"""
