"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame of documents (``doc_id`` long, ``text``
string and any further columns) and works on whole texts.  Nothing else in
the library imports this subpackage.
"""
