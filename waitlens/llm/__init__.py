"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operation; `queries` applies each of them to a folder of landed
tables with production settings. Nothing outside this package imports it.
"""
