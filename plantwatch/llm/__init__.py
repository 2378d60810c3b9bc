"""Preparation of training text for language models, as Spark jobs over a document table.

Every module holds one operation with a general interface and a thin query
function of (spark, data_dir) that applies it to a data folder's tables.
"""
