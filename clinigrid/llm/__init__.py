"""Preparing text and vector corpora for language-model training.

Each module holds one operation on whole corpora; :mod:`clinigrid.llm.queries` applies
them to a folder of tables. Nothing else in the library imports this subpackage.
"""
