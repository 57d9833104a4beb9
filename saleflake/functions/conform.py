"""Typing sale-record text into staging values.

Every rule is a built-in Spark expression, so typing runs inside whole-stage
code generation with no Python on the row path. A value that cannot be typed
never becomes NULL silently: it marks its row as refused, with a reason.

Typing is two stacked projections over columns named ``t_<field>`` (the
text): the first computes each typed value once, the second derives the
failure flags from the text and typed columns by reference. Keeping each
expression small keeps plans and generated code small even with fifty
fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleflake.schemas import DATE_TEXT_FORMAT, DATE_TEXT_PATTERN, SALE_FIELDS, Field

# Integral values are checked through a wide decimal, which also accepts
# exponent notation such as ``1.0E7``. A plain fraction is judged by its digits, however
# many there are.
_WIDE_DECIMAL = "decimal(38,18)"
_FRACTION = r"^[^eE.]*\.[0-9]*[1-9][0-9]*\s*$"


def text_column(name: str) -> str:
    return f"t_{name}"


def parse_date_text(text: Column) -> Column:
    """Month/day/year text to a date; NULL for empty or NULL text."""
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.try_to_date(text, DATE_TEXT_FORMAT))


def typed_value(field: Field, text: Column) -> Column:
    """The staging value of one field's text (NULL when it does not fit)."""
    if field.kind == "int":
        wide = text.try_cast(_WIDE_DECIMAL)
        return F.when((wide == F.floor(wide)) & ~text.rlike(_FRACTION), wide.try_cast("int"))
    if field.kind == "decimal":
        return text.try_cast(f"decimal({field.precision},{field.scale})")
    return text


def failed(field: Field, text: Column, value: Column) -> Column:
    """True when text is present and breaks the field's rule."""
    present = text.isNotNull()
    if field.kind in ("int", "decimal"):
        return present & value.isNull()
    if field.kind == "date":
        ok = (text == F.lit("")) | parse_date_text(text).isNotNull()
        return present & ~ok
    if field.limit is None:
        return F.lit(False)
    return present & (F.length(text) > F.lit(field.limit))


def _failure_label(field: Field) -> str:
    if field.kind == "int":
        return f"{field.name}: not an integer"
    if field.kind == "decimal":
        return f"{field.name}: not a decimal({field.precision},{field.scale})"
    if field.kind == "date":
        return f"{field.name}: not a month/day/year date"
    return f"{field.name}: longer than {field.limit} characters"


def conform(df: DataFrame, keep: list[str]) -> DataFrame:
    """Type the ``t_<field>`` text columns of ``df``.

    Returns ``keep`` columns, the fifty typed staging columns and ``reason``
    (NULL when every field conforms, else the failing fields listed).
    """
    texts = [F.col(text_column(f.name)) for f in SALE_FIELDS]
    typed = df.select(
        *keep, *texts,
        *[typed_value(f, F.col(text_column(f.name))).cast(f.spark_type).alias(f.name) for f in SALE_FIELDS],
    )
    failures = [
        F.when(failed(f, F.col(text_column(f.name)), F.col(f.name)), F.lit(_failure_label(f)))
        for f in SALE_FIELDS
    ]
    listed = F.array_compact(F.array(*failures))
    reason = F.when(F.size(listed) > 0, F.array_join(listed, "; "))
    return typed.select(*keep, *[f.name for f in SALE_FIELDS], reason.alias("reason"))
