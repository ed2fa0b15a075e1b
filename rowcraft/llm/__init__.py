"""Preparation of training text for language models.

Each module holds one operator over a table of documents or web pages. The
operators take DataFrames and column names; the ``*_report``-style functions of
(spark, data_dir) beside them apply an operator to the whole table of a data
folder. All results cover every input row and every character of a text.
"""
