"""Prepare text for training language models: filter, deduplicate, score, tokenize and pack it.

Nothing else in the library depends on this package. Its operators share these conventions:

- A *word* is a sequence of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. A null text has no words. Texts are always processed in full.
- Operators that add columns return one row per input row, including duplicates. An input column
  with the same name as an added column is overwritten, and all others pass through.
- Empty input produces an empty result with the usual schema.
"""
