"""Table transforms shared by the batch plans and the streaming jobs.

* ``posts``      - narrowing statuses, scoring, exploding tags.
* ``filters``    - keyword, language, smile, freshness and score filters.
* ``aggregates`` - distinct posts and scores, first score per key.
* ``ranking``    - top-n per group and a distributed global rank.
* ``windows``    - trigger batches and sliding arrival windows.
* ``dedup``      - collapsing redelivered statuses.
"""
