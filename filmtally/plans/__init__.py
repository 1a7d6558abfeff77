"""The queries.

* :mod:`catalog` - searches by genre and year, label and year summaries
* :mod:`ratings` - per-movie statistics, rankings, rating-table summaries
* :mod:`users` - activity, genre profiles, favourite genres
* :mod:`tags` - tag summaries and usage counts
* :mod:`quality` - validation, de-duplication, keyed merges
* :mod:`audiences` - similar movies, recommendations, retention
* :mod:`tastes` - groups of similar taste, predicted scores
* :mod:`datasets` - small datasets for development, releases of the stored tables
* :mod:`sketches` - bounded-memory estimates
* :mod:`requests`, :mod:`reports`, :mod:`batched` - the request queue: checks,
  the batch that stores every result, and queues answered in one job per option
* :mod:`steps` - the relational steps above, runnable on their own
* :mod:`reference` - reference SQL (``sql/``) stating what the queries return
"""
