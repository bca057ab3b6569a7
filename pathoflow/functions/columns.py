"""Column expressions shared by the queries.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that marks an unusable collection date, besides null, a leading "19"
# and any slash.
BAD_DATE_TEXT = ["NaT", "nan", "Unknown", "missing"]
# Host values that mark an environmental, not a clinical, sample.
ENVIRONMENTAL_HOSTS = ["Environment", "Environmental"]
# Prefix whose trailing digits form the key shared by genome ids and taxa.
SAMPLE_KEY_MARK = "GENO-"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epiweek(date: str | Column) -> Column:
    """CDC epidemiological week of a date: the Sunday on or before it.

    ``dayofweek`` is 1 on Sunday, so subtracting ``dayofweek - 1`` days lands
    on that Sunday (``date_trunc('week')`` would land on Monday).
    """
    d = col(date)
    return F.date_sub(d, F.dayofweek(d) - 1)


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def parse_iso_date(text: str | Column) -> Column:
    """``yyyy-MM-dd`` text to DATE; anything else (or an impossible day) to null."""
    t = col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def usable_collection_date(text: str | Column) -> Column:
    """The screen's date rule: present, not starting '19', no '/', not a null marker."""
    t = col(text)
    return (t.isNotNull() & ~t.startswith("19") & ~t.contains("/")
            & ~t.isin(*BAD_DATE_TEXT))


def zip_rest(raw: str | Column) -> Column:
    """Raw ZIP text cut at the first '-' and then at the first ':'."""
    return F.substring_index(F.substring_index(col(raw), "-", 1), ":", 1)


def _zip_number(raw: str | Column) -> tuple[Column, Column, Column]:
    rest = zip_rest(raw)
    blank = col(raw).isNull() | rest.rlike(r"^\s*$")
    trimmed = strip_ws(rest)
    numeric = trimmed.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    return blank, numeric, trimmed


def clean_zip(raw: str | Column) -> Column:
    """Plain integer ZIP string, or null when blank or not a number.

    ``92101-1234`` and ``92101:lab`` keep the part before the separator;
    ``92101.0`` becomes ``92101`` (rounded half to even, no sign, no leading
    zeros).
    """
    blank, numeric, trimmed = _zip_number(raw)
    as_int = F.abs(F.bround(trimmed.try_cast("decimal(38,10)"), 0)).cast("decimal(38,0)")
    return F.when(~blank & numeric, as_int.cast("string"))


def zip_is_text(raw: str | Column) -> Column:
    """True when the ZIP text is present but not a number (reported, then dropped)."""
    blank, numeric, _ = _zip_number(raw)
    return ~blank & ~numeric


def sample_key(value: str | Column) -> Column:
    """Key linking genome ids to lineage-call taxa.

    The digits right after the first ``GENO-`` when at least one digit follows
    it; otherwise the whole value.  ``hCoV-19/USA/WL-GENO-124374/2021`` and
    ``GENO-124374`` both give ``124374``.
    """
    v = col(value)
    at = F.instr(v, SAMPLE_KEY_MARK)
    after = F.substring(v, at + len(SAMPLE_KEY_MARK), 1 << 30)
    digits = F.regexp_extract(after, r"^([0-9]+)", 1)
    return F.when((at > 0) & (digits != ""), digits).otherwise(v)


def logistic(t: Column, x0: Column | float, r: Column | float) -> Column:
    """L(t) = 1 / (1 + (1/x0 - 1) * exp(-r t)); null where 1/x0 is undefined."""
    x0c = x0 if isinstance(x0, Column) else F.lit(float(x0))
    rc = r if isinstance(r, Column) else F.lit(float(r))
    inv = F.try_divide(F.lit(1.0), x0c)
    return F.try_divide(F.lit(1.0), F.lit(1.0) + (inv - 1.0) * F.exp(-rc * t.cast("double")))


def logistic_mixture(t: Column, theta) -> Column:
    """Five-component mixture L1 - L2 + L3 - L4 + L5(t - 50).

    ``theta`` is (x0_1, r_1, ..., x0_5, r_5), as floats or columns.
    """
    th = list(theta)
    if len(th) != 10:
        raise ValueError("theta needs ten values: x0 and r for five components")
    td = t.cast("double")
    return (logistic(td, th[0], th[1]) - logistic(td, th[2], th[3])
            + logistic(td, th[4], th[5]) - logistic(td, th[6], th[7])
            + logistic(td - 50.0, th[8], th[9]))


def guarded_ratio(num: Column, den: Column) -> Column:
    """num / den with 0/0 = 0 and x/0 = null (never infinite)."""
    return (F.when((num == 0) & (den == 0), F.lit(0.0))
            .otherwise(F.try_divide(num.cast("double"), den.cast("double"))))


def clip_at_zero(c: Column) -> Column:
    """Negative to 0; null stays null (``greatest`` would turn null into 0)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)
