"""Text preprocessing for language model training: filtering, deduplication, tokenization and packing.

Nothing else in storeflow depends on this package. Its operators follow these conventions:

* Documents are rows with a `text` column, plus `doc_id` for operators that compare rows.
* Null text is treated as empty, and empty input produces empty output.
* Added columns overwrite existing columns of the same name; all other columns pass through.
"""
