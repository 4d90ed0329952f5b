"""Preparation of training text at scale: filters, de-duplication, tokens and searches.

The modules take DataFrames and return DataFrames. Work on text runs inside Arrow batches on the
executors; Spark moves, groups and orders the rows. :mod:`stockledger.llm.queries` applies each
operator to the tables of a data folder.
"""
