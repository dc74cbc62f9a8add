"""Text keys and normalisations used across providers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters folded by the company slug, grouped by the letter they become.
# Only these 52 characters are folded ('ł' or 'š', for example, are not).
SLUG_FOLDS = {
    "a": "áàâãäåāăą",
    "c": "çćĉč",
    "e": "èéêëēĕėęěæ",
    "h": "ḩ",
    "i": "ìíîïĩīĭ",
    "n": "ñ",
    "o": "óôõöōŏőòø",
    "s": "ßş",
    "u": "ùúûüũūŭů",
    "y": "ý",
}
_FOLD_FROM = "".join(chars for chars in SLUG_FOLDS.values())
_FOLD_TO = "".join(letter * len(chars) for letter, chars in SLUG_FOLDS.items())

# Suffix that namespaces feed guids before hashing them into fact ids.
FEED_ID_SUFFIX = "_stackoverflow_jobs"

# Stand-ins for missing texts in the content hash of yearly ads.
HASH_NULL_AGENCY = "agency"
HASH_NULL_TITLE = "title"
HASH_NULL_DESCRIPTION = "job_desc"

# Code points replaced by U+FFFD in API titles and descriptions: U+0800..U+DFFF and
# everything above the Basic Multilingual Plane.
SCRUB_PATTERN = "[\\x{0800}-\\x{DFFF}\\x{10000}-\\x{10FFFF}]"
REPLACEMENT_CHAR = "�"

MIDDLE_DOT = "·"

# Leading/trailing Unicode white space, newlines and no-break spaces included.
_UNICODE_EDGE_SPACE = "(?U)^\\s+|\\s+$"


def company_slug(name: Column) -> Column:
    """Company key from a name: lower-case, fold accents, runs of other characters
    to one space, trim, spaces to hyphens.  Existing hyphens are kept.  NULL stays NULL."""
    folded = F.translate(F.lower(name), _FOLD_FROM, _FOLD_TO)
    spaced = F.regexp_replace(folded, "[^a-z0-9-]+", " ")
    return F.regexp_replace(F.trim(spaced), " ", "-")


def _iso_date_text(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def content_hash_id(agency: Column, title: Column, description: Column, published: Column) -> Column:
    """md5 of agency + title + description + ISO date, no separator; NULL date gives NULL."""
    return F.md5(F.concat(
        F.coalesce(agency, F.lit(HASH_NULL_AGENCY)),
        F.coalesce(title, F.lit(HASH_NULL_TITLE)),
        F.coalesce(description, F.lit(HASH_NULL_DESCRIPTION)),
        _iso_date_text(published),
    ))


def composite_slug(agency: Column, title: Column, published: Column) -> Column:
    """Slug of agency, title and ISO date joined by spaces; NULL when any part is NULL."""
    return company_slug(F.concat(agency, F.lit(" "), title, F.lit(" "), _iso_date_text(published)))


def namespaced_hash_id(guid: Column) -> Column:
    """md5 of the feed guid followed by the provider suffix."""
    return F.md5(F.concat(guid, F.lit(FEED_ID_SUFFIX)))


def compose_text(*parts) -> Column:
    """Concatenate columns and literal strings; NULL when any part is NULL."""
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def unicode_scrub(text: Column) -> Column:
    """Replace each code point in U+0800..U+DFFF or above U+FFFF with U+FFFD."""
    return F.regexp_replace(text, SCRUB_PATTERN, REPLACEMENT_CHAR)


def tags_join(tags: Column) -> Column:
    """Comma-join a list of tags; an empty list gives '' and a missing list NULL."""
    return F.array_join(tags, ",")


def strip_unicode(text: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(text, _UNICODE_EDGE_SPACE, "")


def dot_tags_normalise(tag_text: Column) -> Column:
    """Split on the middle dot, strip each part, comma-join.  Empty parts stay."""
    parts = F.split(tag_text, MIDDLE_DOT, -1)
    return F.array_join(F.transform(parts, strip_unicode), ",")


def dot_tags_array(tag_text: Column) -> Column:
    return F.transform(F.split(tag_text, MIDDLE_DOT, -1), strip_unicode)


def url_last_segment(url: Column) -> Column:
    """Final '/'-separated part of a URL; '' when the URL ends in '/'."""
    return F.element_at(F.split(url, "/", -1), -1)


def url_second_last_segment(url: Column) -> Column:
    """The part before the final one; NULL when there is only one part."""
    parts = F.split(url, "/", -1)
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


# Trailing bytes of an incomplete UTF-8 sequence, as upper-case hex pairs: a lead
# byte of a 2-, 3- or 4-byte sequence followed by fewer continuation bytes than it needs.
_PARTIAL_UTF8_HEX = "(?:[CD][0-9A-F]|E[0-9A-F](?:[89AB][0-9A-F])?|F[0-7](?:[89AB][0-9A-F]){0,2})$"


def truncate_utf8(text: Column, width: int) -> Column:
    """Longest prefix of whole characters whose UTF-8 encoding fits ``width`` bytes."""
    cut = F.hex(F.substring(F.encode(text, "UTF-8"), 1, width))
    whole = F.regexp_replace(cut, _PARTIAL_UTF8_HEX, "")
    return F.when(F.octet_length(text) > width, F.decode(F.unhex(whole), "UTF-8")).otherwise(text)


def skills_of(tags: Column) -> Column:
    """Distinct skills of a comma-joined tag list: split, strip, lower-case, no empties."""
    parts = F.transform(F.split(F.coalesce(tags, F.lit("")), ",", -1), lambda t: F.lower(strip_unicode(t)))
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def slug_sql(expr: str) -> str:
    """The company slug as a DuckDB SQL expression over ``expr`` (for the expected-result queries)."""
    return (f"replace(trim(regexp_replace(translate(lower({expr}), '{_FOLD_FROM}', '{_FOLD_TO}'), "
            f"'[^a-z0-9-]+', ' ', 'g'), ' '), ' ', '-')")
