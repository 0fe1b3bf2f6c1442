"""URL helpers: publisher domain and display name, and times encoded in story links."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Public suffixes of the hosts the jobs see; the longest suffix that ends a host applies.
DEFAULT_SUFFIXES = ("test", "co.test", "com.test")

_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/?#]+)"


def authority(url: Column) -> Column:
    """Host with port, without scheme, user info, path, query or fragment; null without one."""
    found = F.regexp_extract(url, _AUTHORITY, 1)
    return F.when(found != "", found)


def host(url: Column) -> Column:
    """Lower-cased host name of a URL (authority without the port)."""
    a = authority(url)
    return F.lower(F.regexp_replace(a, r":\d*$", ""))


def title_case_runs(label: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case all other letters.

    Meant for host labels (letters, digits, hyphens; never spaces): a space is put before
    every letter that follows a non-letter, ``initcap`` capitalises each word, and the
    inserted spaces are removed again.
    """
    spaced = F.regexp_replace(F.lower(label), r"(?<=[^\p{L}])(?=\p{L})", " ")
    return F.regexp_replace(F.initcap(spaced), " ", "")


def publisher_name(url: Column, suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> Column:
    """Title-cased host label directly before the longest public suffix ending the host."""
    h = host(url)
    label = None
    for suffix in sorted(suffixes, key=len, reverse=True):
        pattern = rf"([^.]+)\.{re.escape(suffix.lower())}$"
        found = F.regexp_extract(h, pattern, 1)
        cond = h.rlike(pattern)
        label = F.when(cond, found) if label is None else label.when(cond, found)
    return title_case_runs(label)


def link_timestamp(href: Column) -> Column:
    """UTC instant named by a link's file name ``yyMMddHHmmss`` (yy 69-99 -> 19yy).

    The href is cut at its first ``.``; its last ``/`` segment must be exactly twelve digits
    naming a valid date and time, otherwise the result is null.
    """
    segment = F.substring_index(F.substring_index(href, ".", 1), "/", -1)
    yy = F.substring(segment, 1, 2).cast("int")
    century = F.when(yy >= 69, F.lit("19")).otherwise(F.lit("20"))
    full = F.concat(century, segment)
    return F.when(segment.rlike(r"^\d{12}$"), F.try_to_timestamp(full, F.lit("yyyyMMddHHmmss")))
