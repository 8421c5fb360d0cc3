"""Operators that prepare a text corpus for training language models.

Documents are rows with a bigint `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- An operator that adds columns overwrites input columns of the same name and preserves all
  others. Its temporary columns never collide with the caller's.
- Intermediate results are written under `spark.checkpoint.dir` and never cached, so losing an
  executor only requires rerunning that executor's tasks.

Nothing else in the library depends on this package.
"""
