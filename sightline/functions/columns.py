"""Column builders: scalar functions applied to whole tables.

Every function returns a native Spark ``Column`` so that it runs inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions import vocab

# Unicode white space, including tabs and no-break spaces.
_BLANK = r"(?U)^\s*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def col(name: str) -> Column:
    """A column by name, quoting names that contain dots or spaces."""
    return F.col(f"`{name}`")


def ordinal_rank(c: Column, values: Sequence[str], missing: int = vocab.UNLISTED_RANK) -> Column:
    """Zero-based position of ``c`` in ``values``; ``missing`` when absent or null."""
    mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
    return F.coalesce(F.try_element_at(mapping, c), F.lit(missing)).cast("int")


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | c.rlike(_BLANK)


def trim_unicode(c: Column) -> Column:
    """Strip Unicode white space (spaces, tabs, no-break spaces) from both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def species_id(c: Column) -> Column:
    """Parse an id written as text: a plain base-ten integer after trimming spaces, else null."""
    t = F.trim(c.cast("string"))
    return F.when(t.rlike(_PLAIN_INTEGER), t.try_cast("long"))


def decimal_comma(c: Column, name: str = "value") -> Column:
    """Parse a number written with a decimal comma or point; unreadable text fails the job."""
    text = F.translate(c.cast("string"), ",", ".")
    # Spark also casts text such as '60.1d', which is no number here.
    parsed = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unreadable {name}: "), text))).otherwise(parsed)


def individual_count(c: Column) -> Column:
    """Number of individuals: null gives 1, the text before '/' is read with a decimal comma or
    point and truncated toward zero. Text that is no number fails the job."""
    head = F.translate(F.substring_index(c, "/", 1), ",", ".")
    # Spark also casts text such as '7d' or 'Infinity', which is no count.
    parsed = F.when(head.rlike(_NUMBER), head.try_cast("double"))
    checked = F.when(c.isNotNull() & parsed.isNull(),
                     F.raise_error(F.concat(F.lit("unreadable individualCount: "), c))).otherwise(parsed)
    return F.when(c.isNull(), F.lit(1).cast("long")).otherwise(checked.cast("long"))


def common_date(d: Column) -> Column:
    """The same month and day in the leap year 2024, so 29 February keeps its own day."""
    return F.make_date(F.lit(2024), F.month(d), F.dayofmonth(d))


def year_span_label(lo: Column, hi: Column) -> Column:
    """'2020' when both years agree, else '2018-2021'."""
    return F.when(lo == hi, lo.cast("string")).otherwise(F.concat_ws("-", lo.cast("string"), hi.cast("string")))


def month_list_label(months: Column) -> Column:
    """Distinct month numbers as labels in calendar order, joined by ', '."""
    labels = F.array(*[F.lit(m) for m in vocab.MONTHS])
    ordered = F.array_sort(F.array_distinct(F.filter(months, lambda m: m.isNotNull())))
    return F.array_join(F.transform(ordered, lambda m: F.element_at(labels, m)), ", ")


def yes(c: Column) -> Column:
    """True when a flag is exactly 'Ja', or true when the flag is already boolean."""
    return F.coalesce(c.cast("string") == F.lit("Ja"), F.lit(False))


def category_label(code: Column, count: Column) -> Column:
    """'<name> [<code>]; <count>', an unknown code standing for its own name."""
    names = F.create_map(*[x for k, v in vocab.CATEGORY_CHART for x in (F.lit(k), F.lit(v))])
    name = F.coalesce(F.try_element_at(names, code), code)
    return F.concat(name, F.lit(" ["), code, F.lit("]; "), count.cast("string"))


def flag_list_label(flags: Sequence[tuple[str, str]]) -> Column:
    """Names of the flags that are 'Ja', joined by ', '; empty text when none is."""
    return F.concat_ws(", ", *[F.when(yes(col(c)), F.lit(label)) for c, label in flags])
