"""Operators that prepare text for training language models. Nothing else in the library depends on them.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Each docstring describes how
nulls, empty strings and duplicate rows are handled. The following applies to all operators:

- Empty input produces an empty result with the usual schema.
- Each document is processed in full by a single task, so task memory scales with the longest text, not corpus size.
- Extra columns never affect results, regardless of name. Operators that filter or rewrite documents preserve them.
"""

from tengen.session import register_pickle_by_value

register_pickle_by_value(__name__)
