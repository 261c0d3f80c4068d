"""Operators that prepare text corpora and embeddings for language-model training.

Every module holds one operator with a DataFrame interface and a ready-made job
``(spark, folder)`` that runs it over the folder's ``documents`` or
``embeddings`` table.  The rest of the library doesn't depend on this package.
"""
