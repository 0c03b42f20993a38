"""Text preprocessing for language model training.

- Filtering: ``toxicity``, ``quality``, ``url_filters``, ``licenses`` and ``decontamination``.
- Near-duplicate detection: ``jaccard_join`` for texts and ``embedding_dedup`` for vectors.
- Lexical processing: ``spelling_variants`` and ``lexical_search``.
- Tokenization: ``bpe`` and ``token_counts``.
- Storage: ``warc`` and ``sharding``.

Each operator takes DataFrames and lists its output columns in its docstring. Operators that add
columns preserve all rows and all other columns, but overwrite any input column with the same name
as an output column. ``queries`` applies the operators to the tables in a data directory. The
remaining modules are shared helpers.

Nothing else in the library imports this package.
"""
