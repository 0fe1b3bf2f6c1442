"""Classifying landed replies into usable ones and rejects with one reason each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons, in the order they are checked.
NO_RESPONSE = "no_response"
HTTP_STATUS = "http_status"
EMPTY = "empty"
MALFORMED = "malformed"
ERROR_OBJECT = "error_object"
MISSING_FIELD = "missing_field"


def opens_json_object(body: Column) -> Column:
    """True for text whose first character after white space is ``{``; valid JSON of this kind is an object."""
    return F.coalesce(body.rlike(r"^\s*\{"), F.lit(False))


def json_member(variant: Column, name: str) -> Column:
    """The member ``name`` of a parsed JSON object as a variant (SQL null when absent)."""
    escaped = name.replace("'", "\\'")
    return F.try_variant_get(variant, f"$['{escaped}']", "variant")


def has_member(variant: Column, name: str) -> Column:
    """True when the parsed JSON object holds member ``name`` with a non-null value."""
    member = json_member(variant, name)
    return member.isNotNull() & ~F.is_variant_null(member)


def json_reply_reason(
    status: Column,
    body: Column,
    error_members: Sequence[str] = (),
    complete: Column | None = None,
) -> Column:
    """Reason a JSON reply is unusable, or null when it is usable.

    The first failing check wins: no body, a status other than 200, an empty body, text
    that is not valid JSON, an object holding one of ``error_members``, and finally
    ``complete`` (a condition on the parsed body held in column ``_v``) being false.
    """
    parsed = F.try_parse_json(body)
    is_object = opens_json_object(body)
    err = F.lit(False)
    for m in error_members:
        err = err | has_member(parsed, m)
    reason = (
        F.when(body.isNull(), F.lit(NO_RESPONSE))
        .when(status.isNull() | (status != 200), F.lit(HTTP_STATUS))
        .when(F.trim(body, F.lit(" \t\r\n")) == "", F.lit(EMPTY))
        .when(parsed.isNull(), F.lit(MALFORMED))
        .when(is_object & err, F.lit(ERROR_OBJECT))
    )
    if complete is not None:
        reason = reason.when(~F.coalesce(complete, F.lit(False)), F.lit(MISSING_FIELD))
    return reason
