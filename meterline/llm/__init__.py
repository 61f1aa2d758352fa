"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames; :mod:`meterline.llm.queries`
applies them to the ``documents``, ``pages``, ``labels`` and ``benchmark``
tables with production parameters.
"""
