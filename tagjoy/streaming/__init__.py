"""Structured Streaming jobs built from the same operators as the batch plans.

* ``sources``    - landed statuses and raw lines read as streams.
* ``hourly``     - the hourly job: per arrival batch, closed by watermark.
* ``sliding``    - the sliding job: per arrival window, closed by watermark.
* ``watermark``  - first score per creation hour with an event-time watermark.
* ``wall_clock`` - both jobs as deployed, on processing time.
"""
