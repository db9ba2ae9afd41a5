"""Operators that prepare text and vectors for training large language models.

Nothing else in the library imports this subpackage.  :mod:`microrec.llm.queries` applies
each operator to a folder of tables; the other modules hold the operators themselves.
"""
