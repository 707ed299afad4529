"""String helpers used by request plans and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PLACEHOLDER = "{id}"


def fill_template(url_template: str, ident: Column) -> Column:
    """``url_template`` with every ``{id}`` replaced by the decimal id; nothing else changes."""
    if ID_PLACEHOLDER not in url_template:
        raise ValueError(f"url template lacks {ID_PLACEHOLDER}: {url_template!r}")
    return F.replace(F.lit(url_template), F.lit(ID_PLACEHOLDER), ident.cast("string"))

