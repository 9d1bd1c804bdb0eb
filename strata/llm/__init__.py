"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames, works on whole texts and whole
tables, and states in its docstring what null, empty, repeated and very long
rows give.  :mod:`strata.llm.queries` applies each one to a data folder.
"""
