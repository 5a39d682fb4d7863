"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise,
null text is treated as empty, every row (including duplicates) gets a result, and empty input
produces empty output. Other columns are passed through, except that an output column replaces an
input column of the same name.

Nothing else in parqline depends on this package.
"""
