"""Column expressions: every function takes and returns a pyspark ``Column``.

They compile to built-in Spark SQL expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from jobstar.functions.salary import salary_bounds, split_pay_text
from jobstar.functions.text import (
    company_slug,
    compose_text,
    composite_slug,
    content_hash_id,
    dot_tags_normalise,
    namespaced_hash_id,
    skills_of,
    strip_unicode,
    tags_join,
    truncate_utf8,
    unicode_scrub,
    url_last_segment,
    url_second_last_segment,
)
from jobstar.functions.timestamps import (
    ctime_timestamp,
    date_to_timestamp,
    feed_timestamp,
    iso_wall_timestamp,
)

__all__ = [
    "company_slug", "compose_text", "composite_slug", "content_hash_id", "ctime_timestamp",
    "date_to_timestamp", "dot_tags_normalise", "feed_timestamp", "iso_wall_timestamp",
    "namespaced_hash_id", "salary_bounds", "skills_of", "split_pay_text", "strip_unicode",
    "tags_join", "truncate_utf8", "unicode_scrub", "url_last_segment", "url_second_last_segment",
]
