"""Prepare text corpora for language-model training: filtering, deduplication and mixing.

See `pulsegrid.llm.documents` for the conventions shared by these operators.
"""

from pulsegrid.session import register_module_by_value

register_module_by_value(__name__)
