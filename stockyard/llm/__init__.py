"""Preparation of text corpora for training language models.

One module per operator. Each takes and returns DataFrames, reads only the columns it names, and
works on whole texts; ``stockyard`` itself never imports this package.
"""
