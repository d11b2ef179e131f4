"""Operators that prepare a text corpus for training language models.

They take `documents` with the columns `doc_id` and `text`, or `vectors` with `vec_id` and `embedding`. Unless an
operator documents otherwise:

- null text is treated as empty, and text of any length is processed without truncation;
- every row gets a result, even if its id is null or the row is a duplicate;
- other columns pass through regardless of name, and an output column overwrites an input column of the same name;
- empty input produces empty output.
"""
