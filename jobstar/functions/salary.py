"""Pay texts of crawled listings, such as '$80k – $120k · 0.1% – 0.5%'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobstar.functions.text import MIDDLE_DOT, strip_unicode

EN_DASH = "–"


def split_pay_text(pay: Column) -> tuple[Column, Column]:
    """Salary text (before the middle dot) and equity text (after it), both stripped."""
    parts = F.split(pay, MIDDLE_DOT, -1)
    salary_text = strip_unicode(F.element_at(parts, 1))
    equity_text = F.when(F.size(parts) >= 2, strip_unicode(F.element_at(parts, 2)))
    return salary_text, equity_text


def _bound(part: Column) -> Column:
    number = F.regexp_replace(part, "[^0-9.]", "")
    thousands = part.rlike("[0-9.]k")
    value = F.when(number.rlike("[0-9]"), number.try_cast("decimal(20,4)"))
    scaled = F.when(thousands, value * F.lit(1000)).otherwise(value)
    return scaled.try_cast("decimal(18,2)")


def salary_bounds(salary_text: Column) -> tuple[Column, Column]:
    """Lower and upper salary from a salary text.

    Equity texts (containing '%') and texts without an en dash give NULL bounds; a
    hyphen is not a range.  Each of the first two dash-separated parts keeps its digits
    and dots; a 'k' right after the number multiplies by 1000; no number gives NULL.
    """
    ranged = salary_text.contains(EN_DASH) & ~salary_text.contains("%")
    parts = F.split(salary_text, EN_DASH, -1)
    low = F.when(ranged, _bound(F.element_at(parts, 1)))
    high = F.when(ranged & (F.size(parts) >= 2), _bound(F.element_at(parts, 2)))
    return low, high
