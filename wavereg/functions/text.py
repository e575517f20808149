"""Column expressions that turn record fields into published text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine published licence columns, in export order, with the landed
# column each one comes from.
SILVER_COLUMNS = [
    ("licenceId", "licence_id"),
    ("licenceNumber", "licence_number"),
    ("licensee", "licensee"),
    ("channel", "channel"),
    ("frequency", "frequency"),
    ("location", "location"),
    ("status", "status"),
    ("txrx", "txrx"),
    ("suppressed", "suppressed"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: Column | str) -> Column:
    """A double as plain decimal text: ``850`` and ``463.3``, never ``850.0``
    or ``1.2E7``."""
    text = _col(c).cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*$|[-.]", ""), r"0+$", "")
    exponent = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    # The point stands behind the first digit, moved by the exponent.
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), F.lit("0"))
    large = F.concat(sign, F.substring(whole, F.lit(1), exponent + 1),
                     F.when(F.length(digits) > exponent + 1, F.concat(F.lit("."), F.substring(whole, exponent + 2, F.length(digits)))).otherwise(""))
    return F.when(exponent < 0, small).when(exponent >= 0, large).otherwise(F.regexp_replace(text, r"\.0$", ""))


def empty_to_null(c: Column | str) -> Column:
    """``''`` becomes null, as a CSV round trip reads it; spaces are kept."""
    return F.nullif(_col(c), F.lit(""))


def field_text(name: str, c: Column | str) -> Column:
    """One landed field as the text the silver export carries."""
    x = _col(c)
    if name == "frequency":
        return number_text(x)
    return x.cast("string")


def silver_text_columns(prefix: str = "") -> list[Column]:
    """The nine silver columns as text with ``''`` turned into null."""
    return [empty_to_null(field_text(src, F.col(prefix + src))).alias(out)
            for out, src in SILVER_COLUMNS]


def display_cell(c: Column | str) -> Column:
    """A cell as a preview shows it: null as ``N/A``, double quotes removed."""
    return F.replace(F.coalesce(_col(c), F.lit("N/A")), F.lit('"'), F.lit(""))


def is_current(status: Column | str) -> Column:
    """Case-sensitive substring test for ``CURRENT`` used to colour a row."""
    return F.coalesce(_col(status).contains("CURRENT"), F.lit(False))


def name_key(c: Column | str) -> Column:
    """Holder name key: upper case, white space runs collapsed, trimmed, and a
    final word ``LTD`` spelled ``LIMITED``."""
    up = F.upper(_col(c))
    collapsed = F.trim(F.regexp_replace(up, r"\s+", " "))
    return F.regexp_replace(collapsed, r"(^| )LTD$", "$1LIMITED")


def cluster_key(c: Column | str) -> Column:
    """Holder name key for spelling clusters: upper case, white space runs
    collapsed, trimmed."""
    return F.trim(F.regexp_replace(F.upper(_col(c)), r"\s+", " "))


def location_kind(location: Column | str) -> Column:
    """``unknown`` (null), ``empty`` (''), ``mobile_exact`` (exactly MOBILE),
    ``mobile_variant`` (MOBILE after trim and upper case) or ``site``."""
    loc = _col(location)
    return (F.when(loc.isNull(), "unknown")
            .when(loc == "", "empty")
            .when(loc == "MOBILE", "mobile_exact")
            .when(F.upper(F.trim(loc)) == "MOBILE", "mobile_variant")
            .otherwise("site"))


def is_fixed_site(location: Column | str) -> Column:
    """True for a location that is not null, not '' and not exactly MOBILE."""
    loc = _col(location)
    return loc.isNotNull() & (loc != "") & (loc != "MOBILE")
