"""Functions from DataFrames to DataFrames.

A parameter named after a dump (``title_episode``, ``name_basics``, ...) takes that dump's columns.
The other recurring shapes are:

* ``facts``: series_id, episode_id, season, episode, rating, votes
* ``credits``: episode_id, role, person_id
* ``people``: nconst, primaryname (``name_basics`` itself will do)
* ``requests``: tconst, startyear
* ``readings``: the columns of ``rating_updates``

Results are lazy. But operators that order a series or compare an episode with its season run a job
when they are called, to find hot keys or to store an intermediate table.
"""
