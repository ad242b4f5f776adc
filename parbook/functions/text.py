"""Text expressions over landed metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share links carry the file id right after the first '/d/'.
FILE_ID_PATTERN = r"/d/([A-Za-z0-9_-]*)"


def file_id(url: Column | str) -> Column:
    """The file id of a share link; NULL when the link has no '/d/' or the id is empty."""
    c = F.col(url) if isinstance(url, str) else url
    return F.nullif(F.regexp_extract(c, FILE_ID_PATTERN, 1), F.lit(""))


def credit_score(text: Column | str) -> Column:
    """A credit score cell read leniently: trimmed, digits only (leading zeros allowed), else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("bigint"))
