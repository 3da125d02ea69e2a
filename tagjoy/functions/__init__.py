"""Column expressions shared by batch and streaming jobs.

* ``time``   - creation-time parsing and zone-free UTC rendering.
* ``smiles`` - text-smile and emoji scores.
* ``tags``   - hashtag texts, display keys and result lines.
* ``json``   - classification of raw stream lines.
"""
