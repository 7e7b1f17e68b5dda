"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, as the reports print them.
SPANISH_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

# Document kinds on ledger lines.
ADVANCE = "CONSIGNACION"
SETTLEMENT = "LEGALIZACION"

# Status of a posted document.
POSTED = "CONTABILIZADO"
SIGNED = "EN FIRME"
PENDING = "PENDIENTE"

# Dates a clerk types when the real one is unknown.
PLACEHOLDER_START_DATES = (dt.date(1900, 1, 1),)
PLACEHOLDER_LEAVING_DATES = (dt.date(1900, 1, 1), dt.date(1900, 1, 2), dt.date(1990, 1, 1))

# The earliest business date statements accept.
EARLIEST_DATE = dt.date(1900, 1, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name_es(d: str | Column, names: tuple[str, ...] = SPANISH_MONTHS) -> Column:
    """Capitalised month name of a date (Spanish by default); NULL for a NULL date."""
    month = F.month(col(d))
    return F.when(month.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), month))


def whole_units(x: str | Column) -> Column:
    """Round a decimal half away from zero to whole units, as a long."""
    return F.round(col(x), 0).cast("long")


def dec(value: str | float | Decimal) -> Column:
    """An exact decimal literal (never a double)."""
    return F.lit(Decimal(str(value)))


def area_of(document_number: str | Column) -> Column:
    """Text before the first '-' of a document number (all of it when there is none)."""
    return F.substring_index(col(document_number), "-", 1)


def is_blank(x: str | Column) -> Column:
    """NULL, empty or only spaces."""
    return F.trim(F.coalesce(col(x), F.lit(""))) == ""


def posted_trimmed(status: str | Column) -> Column:
    """Status equals CONTABILIZADO after trimming and upper-casing."""
    return F.coalesce(F.upper(F.trim(col(status))) == POSTED, F.lit(False))


def posted_exact(status: str | Column) -> Column:
    """Upper-cased status equals CONTABILIZADO, spaces included."""
    return F.coalesce(F.upper(col(status)) == POSTED, F.lit(False))


def posted_substring(status: str | Column) -> Column:
    """Upper-cased status contains CONTABILIZADO (so NO CONTABILIZADO passes too)."""
    return F.coalesce(F.upper(col(status)).contains(POSTED), F.lit(False))


def signed_movement(kind: str | Column, amount: str | Column) -> Column:
    """+amount for an advance line, -amount for a settlement line, 0 for any other kind."""
    k, v = col(kind), col(amount)
    return F.when(k == ADVANCE, v).when(k == SETTLEMENT, -v).otherwise(dec("0.00"))


def approved_amount(with_invoice: str | Column, without_invoice: str | Column) -> Column:
    """Both amounts with NULL taken as zero."""
    return F.coalesce(col(with_invoice), dec("0")) + F.coalesce(col(without_invoice), dec("0"))


def charge_code(ot: str | Column, cost_centre: str | Column, blank_centre_gives_c: bool) -> Column:
    """Work order when it is not blank, else 'C' + cost centre.

    With ``blank_centre_gives_c`` a NULL cost centre gives 'C'; without it the
    code is NULL, as in the expense-detail report.
    """
    o, cc = col(ot), col(cost_centre)
    centre = F.coalesce(cc, F.lit("")) if blank_centre_gives_c else cc
    return F.when(is_blank(o), F.concat(F.lit("C"), centre)).otherwise(o)


def integer_text(x: str | Column) -> Column:
    """Text ID as a long; surrounding spaces allowed, anything else fails the job."""
    return F.trim(col(x)).cast("long")


def numeric_id(x: str | Column) -> Column:
    """A text ID as a long where it is one (surrounding spaces allowed), else NULL.

    For exports that show IDs as numbers where possible next to the text column,
    since one column cannot mix numbers and text.
    """
    t = F.trim(col(x))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("long"))


def plain_number(x: str | Column) -> Column:
    """The digits of a text ID of any length as a number is written, without spaces and leading zeros; NULL for any other text."""
    t = F.trim(col(x))
    return F.when(t.rlike(r"^[0-9]+\z"), F.regexp_replace(t, r"^0+(?=[0-9])", ""))


def numeric_text(x: str | Column, dtype: str = "decimal(18,2)") -> Column:
    """Numeric text with blanks as NULL; any other junk fails the job."""
    return F.nullif(F.trim(col(x)), F.lit("")).cast(dtype)


def yes_no(flag: str | Column) -> Column:
    """SI for true, NO for false or NULL."""
    return F.when(col(flag), F.lit("SI")).otherwise(F.lit("NO"))


def null_placeholder_dates(d: str | Column, placeholders: tuple[dt.date, ...]) -> Column:
    c = col(d)
    return F.when(~c.isin(*[F.lit(p) for p in placeholders]) | c.isNull(), c)


def age_in_years(birth: str | Column, as_of: Column) -> Column:
    """Completed years from ``birth`` to ``as_of``; a birthday not yet reached does not count."""
    b = col(birth)
    not_yet = (F.month(as_of) < F.month(b)) | (
        (F.month(as_of) == F.month(b)) & (F.dayofmonth(as_of) < F.dayofmonth(b))
    )
    return (F.year(as_of) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def english_month_abbrev(d: str | Column) -> Column:
    return F.date_format(col(d), "MMM")


def time_to_seconds(t: str | Column) -> Column:
    """A ``HH:MM:SS.ffffff`` time truncated to whole seconds."""
    return F.substring(col(t), 1, 8)


def at_midnight(d: str | Column) -> Column:
    return col(d).cast("timestamp_ntz")


def parse_currency(text: str | Column) -> Column:
    """Spreadsheet currency text as a double.

    Every '$', '.' and space is removed and the first ',' becomes the decimal
    point; the result must be an optional '-' then digits with at most one '.'
    inside, else NULL. '$ 1.234.567,89' gives 1234567.89 and '1234.5' 12345.
    """
    stripped = F.regexp_replace(col(text), r"[$. ]", "")
    pointed = F.regexp_replace(stripped, r"^([^,]*),", "$1.")
    return F.when(pointed.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), pointed.cast("double"))


def exact_integer(text: str | Column) -> Column:
    """Text that is exactly an optionally negative integer, as a long; NULL otherwise."""
    c = col(text)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("long"))


def format_money(x: str | Column) -> Column:
    """Whole-unit currency text: $1,234,567 and -$1,234 ($0 for zero, '' for NULL)."""
    units = F.round(col(x), 0)
    digits = F.format_number(F.abs(units), 0)
    text = F.concat(F.when(units < 0, F.lit("-$")).otherwise(F.lit("$")), digits)
    return F.coalesce(text, F.lit(""))


def format_day(d: str | Column) -> Column:
    """dd/mm/yyyy, '' for NULL."""
    return F.coalesce(F.date_format(col(d), "dd/MM/yyyy"), F.lit(""))
