"""jobstar: a Spark-native warehouse loader and analytics library for job postings.

Raw inputs from six kinds of providers (CSV exports, yearly JSON-lines files, two
paged JSON APIs, RSS feeds and crawled HTML) are parsed, normalised into a star of
``job_vacancies``, ``companies`` and ``tags``, loaded repeatably (first write wins),
checked, and exported as daily search documents.  Every step is a DataFrame plan.
"""

__all__ = ["schemas", "session"]
