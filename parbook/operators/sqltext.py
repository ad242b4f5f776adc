"""Filling the parameters of the reference SQL texts kept beside each query.

The texts use ``{today}`` (a DATE literal body), ``{as_of_days}`` (the reporting
moment as fractional days since 1970-01-01 UTC) and ``{day}``. Plain replacement is
used because the texts also contain regular-expression braces.
"""

from __future__ import annotations

import datetime as dt

from parbook.functions.dates import as_of_instant

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def render(sql: str, as_of: dt.datetime | None = None, **values: object) -> str:
    if as_of is not None:
        instant = as_of_instant(as_of)
        values.setdefault("today", instant.date().isoformat())
        values.setdefault("as_of_days", repr((instant - _EPOCH) / dt.timedelta(days=1)))
    for name, value in values.items():
        sql = sql.replace("{" + name + "}", str(value))
    return sql
