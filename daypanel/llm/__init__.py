"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text``
column, and process each text without truncation. The rest of the library does not depend on this
package.
"""
