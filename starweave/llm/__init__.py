"""Text corpus preparation for language model training: filter, deduplicate, scan and tokenize.

An operator takes documents with the columns `doc_id` and `text`, and returns one row per document.
Except for the manifest, which describes a table as is, all operators follow the same input rules:

- Null text is treated as an empty string.
- Rows with a null id are dropped.
- Rows are deduplicated by id. If their texts differ, the one that sorts last is kept.
- Long texts are processed in full by a single task, without truncation or sampling.
- Extra columns have no effect, regardless of their names.
- Empty input produces empty output.
"""
