"""Prepare text corpora for LLM training: filter, deduplicate, mix, pack and write.

The rest of the library does not depend on this subpackage. Its operators take DataFrames, and
``queries`` applies each operator to a directory of tables.
"""
