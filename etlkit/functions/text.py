"""String expressions: recoding, labels and case folding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Abbreviations of the ticket statuses used in history labels, full name -> code.
STATUS_CODES: dict[str, str] = {
    "Зарегистрирован": "З",
    "Назначен": "Н",
    "В работе": "ВР",
    "Решен": "Р",
    "Исследование ситуации": "ИС",
    "Закрыт": "ЗТ",
}


def recode(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace values found in ``mapping`` (exact match); other values pass through."""
    col = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)


def concat_label(cols: Sequence[Column | str], sep: str) -> Column:
    """Join parts with ``sep``; NULL if any part is NULL (unlike ``concat_ws``)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c) if isinstance(c, str) else c)
    return F.concat(*parts)


def lowercase(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Lower-case text columns with full Unicode case rules; nothing is trimmed."""
    return df.withColumns({c: F.lower(F.col(c)) for c in cols})
