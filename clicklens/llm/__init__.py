"""Preparation of text corpora for language-model training, as Spark jobs over documents.

Every operator takes a DataFrame with at least ``doc_id`` (bigint) and ``text`` (string) and
reads no other column unless it says so, so extra columns never clash. A null text counts as
an empty one. ``clicklens.llm.queries`` applies the operators to the stored tables.
"""
