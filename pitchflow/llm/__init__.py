"""Operators that turn raw text, pages, chats and embeddings into training data for language models.

They share these conventions:

- Documents have the columns `doc_id` and `text`. Null text is treated as empty unless documented otherwise.
- Other columns never affect a result. Added columns overwrite existing columns with the same name.
- Each text is processed in full. A task holds a few megabytes of text at a time, or a single larger text.
- Intermediate results are written to `spark.checkpoint.dir`, so jobs can recover from executor loss.
"""
