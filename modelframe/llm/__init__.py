"""Prepare text corpora for language-model training: filtering, deduplication, tokenization, packing and output.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and handle edge cases consistently:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Rows with a null id are kept and sort after all rows with an id.
- Ids need not be unique. Reports have one row per input row, including duplicates.
- Other columns never affect the result, whatever their names, unless an operator documents that it reads them; it then
  treats a missing column as null. Filters pass them through unchanged.
- Empty input gives an empty result with the usual schema.
- Texts are processed whole. A single text must fit in task memory, but no group of texts has to.
"""
