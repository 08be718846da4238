"""Pipeline jobs: warehouse loads, reports, data quality checks, analyses, ratings and models.

Each package contains DataFrame transformations, a ``queries`` module that runs them on a feed
directory, and reference SQL definitions in ``sql`` that they are tested against.
"""
