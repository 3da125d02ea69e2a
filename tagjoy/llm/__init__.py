"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents:

* ``passages``      - remove word passages that an earlier document already has.
* ``fingerprints``  - similarity digests of a document's most improbable byte windows.
* ``quality``       - a quality score learned from preference pairs.
* ``personal``      - find and redact personal data.
* ``contamination`` - a positional inverted index, searched for benchmark passages.
* ``tokencounts``   - tokens per section of a document.
* ``pieces``        - SentencePiece encoding and decoding.
* ``simhash``       - near-duplicate groups by SimHash.
* ``urlrules``      - nested allow and block rules for urls.
* ``languages``     - language identification.

``queries`` applies them to stored tables; ``text``, ``blocks`` and
``components`` are shared helpers.  Nothing else in the library imports this
subpackage.
"""
