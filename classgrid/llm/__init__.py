"""Operators that prepare text, vectors and web pages for training language models.

Every module holds one operator and the query that applies it to a data
folder. Heavy text work runs in Arrow batches inside Spark tasks
(:mod:`classgrid.llm.words`); Spark scans, shuffles and joins the rows.
"""
