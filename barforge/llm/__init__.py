"""Preparation of text corpora for language-model training, on Spark.

One module per operator, each ``DataFrame -> DataFrame`` with column names and
limits as arguments; :mod:`barforge.llm.queries` holds the named jobs that run
them over a folder of tables.
"""
