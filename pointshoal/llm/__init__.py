"""Text corpus preprocessing for language-model training: extraction, filtering, deduplication and packing.

The document schema is a bigint ``doc_id`` and a string ``text``; the page schema is ``page_id``, ``url`` and ``html``.
All columns are nullable and rows may be duplicated. An operator that adds columns overwrites input columns with the
same names and preserves all others. Nothing else in the library depends on this package.
"""
