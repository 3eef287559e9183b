"""Availability percentage from a stored status page, as one Column expression.

A page names several percentages. Readings are listed from the most to the least
telling; the first one that yields a plausible value decides.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A service that publishes its availability is up at least this much of the time.
PLAUSIBLE = (90.0, 100.0)

ANY_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
EXACT_NUMBER = r"[0-9]{2,3}\.[0-9]+"


class Reading(NamedTuple):
    """A percentage in the page's text: the word it follows, if any, and how its number is written."""

    label: str
    number: str

    def pattern(self) -> str:
        lead = rf"(?:{self.label})[\s:]*" if self.label else r"(?<![0-9.])"
        return rf"{lead}({self.number})\s*%"


READINGS = [
    Reading("Availability|availability|AVAILABILITY", ANY_NUMBER),
    Reading("", EXACT_NUMBER),
    Reading("Uptime", ANY_NUMBER),
]
#: Looked at last: elements with one of these words in their class.
LABELLED_CLASSES = ("metric", "availability", "uptime")


def strip_tags(html: Column) -> Column:
    return F.regexp_replace(html, "<[^>]*>", " ")


def _plausible(text: Column, reading: Reading) -> Column:
    """The first plausible value of this reading; null if there is none."""
    found = F.transform(F.regexp_extract_all(text, F.lit(reading.pattern()), 1), lambda v: v.try_cast("double"))
    return F.get(F.filter(found, lambda v: v.between(*PLAUSIBLE)), F.lit(0))


def _labelled_elements(html: Column) -> Column:
    """The contents of the elements whose class holds one of the words."""
    word = "|".join(LABELLED_CLASSES)
    start_tag = rf"<(\w+)\s(?:[^>]*\s)?class\s*=\s*(['\"])(?:(?!\2).)*(?:{word})(?:(?!\2).)*\2[^>]*>"
    return F.regexp_extract_all(html, F.lit(rf"(?s){start_tag}(.*?)</\1\s*>"), 3)


def extract_availability(html: Column | str) -> Column:
    """The page's availability; null without a page or a plausible value."""
    page = F.col(html) if isinstance(html, str) else html
    inside = strip_tags(F.array_join(_labelled_elements(page), " | "))
    return F.coalesce(*[_plausible(strip_tags(page), reading) for reading in READINGS],
                      _plausible(inside, Reading("", EXACT_NUMBER)))
