"""Operations that prepare large text corpora for language-model training.

Every module works on a table of documents (``doc_id``, ``text``, ``lang``,
``source``, ...) and returns one row per document or per piece of text.  The
operators read ``doc_id`` and ``text`` by name and ignore every other column,
so tables may carry further columns of any name.  A ``doc_id`` names one
document: rows that repeat it share one decision.
"""
