"""Text and URL expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailgauge.functions.columns import ColumnOrName, as_column

# Matches an http, https or ftp URL and captures the host, without user and port. Spark's parse_url is unsuitable:
# it fails on pipes and underscores, which occur in real referrers, and accepts any scheme.
URL_PATTERN = r"(?is)\A(?:https?|ftp)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[0-9]*)?(?:[/?#].*)?\z"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    text = as_column(text)
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowered).otherwise(text)


def unquote(field: ColumnOrName) -> Column:
    """Strip the enclosing quotes from an access-log field; the format does not allow embedded quotes."""
    return F.replace(field, F.lit('"'))


def host_or_text(url: ColumnOrName) -> Column:
    """Extract the host from a web URL, preserving case; return any other input unchanged."""
    return F.regexp_replace(url, URL_PATTERN, "$1")


def referrer_host(referrer: ColumnOrName, legacy_trim: bool = False) -> Column:
    """Extract the host from a raw referrer field; return an empty string for direct traffic.

    ``legacy_trim`` strips the first character and the last two instead of the quotes, as older reports did. It turns
    ``"http://a.example"`` into ``a.exampl`` and exists only to keep new reports comparable with those.
    """
    referrer = as_column(referrer)
    if legacy_trim:
        return host_or_text(referrer.substr(F.lit(2), F.length(referrer) - 3))
    return F.when(referrer.isin("-", '"-"'), "").otherwise(
        host_or_text(unquote(referrer))
    )


def query_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the undecoded value of the first query parameter ``name``, or an empty string if it is missing."""
    return F.regexp_extract(url, rf"\A[^?#]*\?(?:[^#]*?&)??\Q{name}\E=([^&#]*)", 1)


def form_decode(value: ColumnOrName) -> Column:
    """Decode ``+`` and ``%XX`` once; return null for a malformed escape or invalid UTF-8."""
    value = as_column(value)
    decoded = F.try_url_decode(value)
    return F.when(
        ~value.rlike("%(?![0-9A-Fa-f]{2})")
        & ~decoded.contains("\N{REPLACEMENT CHARACTER}"),
        decoded,
    )


def file_extension(path: ColumnOrName) -> Column:
    """Return the lowercase extension of a path, or an empty string if the path has none or is null."""
    return F.coalesce(
        ascii_lower(F.regexp_extract(path, r"\.([A-Za-z0-9]+)\z", 1)), F.lit("")
    )


def ipv4_to_long(ip: ColumnOrName) -> Column:
    """Convert a dotted IPv4 address to a long; return null for any other input."""
    ip = as_column(ip)
    octet_pattern = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    ip_long = F.aggregate(
        F.split(ip, r"\."),
        F.lit(0).cast("long"),
        lambda acc, octet: acc * 256 + octet.cast("long"),
    )
    return F.when(ip.rlike(rf"\A{octet_pattern}(?:\.{octet_pattern}){{3}}\z"), ip_long)
