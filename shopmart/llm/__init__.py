"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame-in, DataFrame-out functions;
``jobs`` applies them to the stored tables with production parameters.
"""
