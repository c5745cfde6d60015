"""Preparing text corpora for language-model training.

Operators take and return DataFrames. Unless its docstring says otherwise, each one handles edge
cases as follows:

* Null text is treated as empty. Text is never truncated.
* Rows with a null id are dropped, because the output could not reference them.
* Rows are deduplicated by id, keeping the row whose text sorts last.
* Among identical documents, the one with the lowest id is treated as the first occurrence.
* Empty input returns an empty result with the usual schema.
* Extra columns are ignored regardless of name. Functions that filter documents preserve them.
"""
