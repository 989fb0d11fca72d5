"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with ``doc_id`` and ``text``, pass through the columns listed in
``keep`` and ignore the rest. An output column replaces a passthrough column of the same name.
``queries`` applies the operators to the tables in a data directory.
"""
