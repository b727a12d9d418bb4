"""Preparing text corpora for training language models: extracting, filtering, deduplicating, tokenizing, packing.

``samefolk.llm.jobs`` holds the runnable jobs. Each operator is a separate module that takes and returns DataFrames.
Nothing else in samefolk depends on this package.

Operators read only their required columns, so extra columns may have any name. Null text is treated as empty.
Long texts are not truncated and use memory proportional to their length. Empty input produces an empty result.
"""
