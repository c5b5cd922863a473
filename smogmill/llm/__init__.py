"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with a string column `text`. Operators that compare
documents also require a bigint `doc_id`. Edge cases are handled consistently:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
- Texts are always processed in full. Memory per task grows only with the longest single text.
- Empty input produces an empty result with the usual schema.
- Operators that annotate documents preserve all rows, including duplicates, and all other columns.
  An input column with the same name as an output column is overwritten.
- Operators that compare documents identify them by `doc_id` and text. Rows that match on both are
  one document, and different texts with the same ID are evaluated independently. A row with a null
  ID is not compared with other documents, but is still checked against benchmarks.

Intermediate tables are written to the shared directory set by `spark.checkpoint.dir`, so jobs
tolerate executor loss.
"""
