"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text``. Unless documented otherwise, null text is treated
as empty, other columns are ignored regardless of name, and empty input produces empty output.

Operators that compare documents need unique ids, so they first apply ``rows.deduplicate_by_id``,
which drops rows with a null id and keeps one row per id.
"""

from isotherm.session import register_pickle_by_value

register_pickle_by_value(__name__)
