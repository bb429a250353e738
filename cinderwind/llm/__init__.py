"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and output.

Operators take DataFrames with ``doc_id`` and ``text`` columns; some also use ``lang`` and ``source``.
Null text is treated as an empty string, texts are processed in full, and empty input produces an empty
result. Extra input columns never affect an operator, regardless of their names; where they are passed
through, an output column replaces any input column of the same name. Task memory scales with the
longest text, never with the size of the corpus or of any group in it.
"""
