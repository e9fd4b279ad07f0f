"""DataFrame-to-DataFrame transformations.

Data may be heavily skewed towards a single key, entity or run. The primitives in ``keyed``, ``pairing``,
``ordered`` and ``chains`` distribute skewed groups across many tasks; the other modules build on them.
"""
