"""Jobs that prepare text corpora for training language models.

Nothing outside this subpackage imports it. Every job reads ``documents``
(``doc_id``, ``text`` and any other columns); a null text counts as an empty one.
"""
