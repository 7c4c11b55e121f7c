"""Preparation of training text: filters, de-duplication, counting and encoding.

The modules take DataFrames of documents and return DataFrames. Work inside
the tasks uses Spark functions, or NumPy over Arrow batches where a text has
to be read word by word. Nothing outside this package imports it.
"""
