"""Text preprocessing operators for language model training.

All operators follow these conventions:

- Null text is treated as an empty string, and texts are always processed in full.
- Operators that add columns preserve all rows and all other columns. An existing column with the
  same name as an output column is replaced.
- Empty input produces empty output.
- Intermediate tables are written to ``spark.checkpoint.dir`` to tolerate executor loss.
"""
