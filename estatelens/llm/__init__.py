"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns DataFrames; text work that Spark's
own functions can't express runs in Arrow batches inside tasks. Nothing here is
imported by the rest of the library.
"""
