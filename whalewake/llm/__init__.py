"""Text preprocessing for LLM training: extraction, filtering, deduplication, search and encoding.

Operators take and return DataFrames; :mod:`whalewake.llm.plans` applies each to a directory of
tables. Unless documented otherwise, an operator preserves its input columns, overwriting one only
if it has the same name as an output column. Nothing else in the library depends on this
package.
"""
