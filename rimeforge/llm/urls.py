"""Canonicalize URLs to the form ``host/path?query``.

- Scheme, userinfo, port and fragment are dropped. As in browsers, backslashes count as slashes.
- The host is percent-decoded and lowercased, with internationalized labels encoded as Punycode. IP
  addresses are converted to standard notation, including integer, octal and hexadecimal forms.
- Empty path segments are removed and dot segments are resolved. Query parameters are sorted.
- Characters are percent-encoded only where required, using uppercase hex digits.

Most URLs are simple enough for native Spark expressions. Only the rest are processed in Python.
"""

import ipaddress
import re
import socket
import unicodedata
from contextlib import suppress
from urllib.parse import quote, unquote, unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, make_valid_utf8, regexp_replace, when

from rimeforge.llm.tasks import add_columns

# Optional scheme and userinfo, followed by host, port, path and query.
_URL_PATTERN = re.compile(
    r"(?:(?i:https?):[/\\]*|(?:[A-Za-z][A-Za-z0-9+.-]*:)?[/\\]{2})?(?:[^/\\?#]*@)?"
    r"(\[[^\]]*\]|[^/\\?#:]*)[^/\\?#]*([^?#]*)\??([^#]*)"
)
# A URL whose host, path and optional single parameter are already canonical.
_SIMPLE_URL_PATTERN = (
    r"^(?:https?://)?(?!.*(?://|/\.|0x))([a-z0-9][a-z0-9.-]*[a-z](?:/[\w~./-]*[\w~.-])?)/?"
    r"(\?[\w~.-]+=[\w~.-]+)?\z"
)
_NUMERIC_HOST_PATTERN = re.compile(
    r"(?:0x[0-9a-f]+|[0-9]+)(?:\.(?:0x[0-9a-f]+|[0-9]+)){0,3}"
)
# Characters that need no percent-encoding in a path segment, or in a parameter name or value.
_SAFE_IN_SEGMENT = "!$&'()*+,;=:@"
_SAFE_IN_PARAMETER = "!$'()*,;:@/"


def add_canonical(df: DataFrame, url: str, out: str) -> DataFrame:
    """Add column ``out`` with the ``canonicalize_url`` form of column ``url``, preserving nulls."""
    url_col = make_valid_utf8(url)
    is_simple = url_col.rlike(_SIMPLE_URL_PATTERN)

    def canonicalize_batch(urls: pa.Array) -> dict:
        return {
            "_rewritten": [
                raw_url and canonicalize_url(raw_url) for raw_url in urls.to_pylist()
            ]
        }

    rewritten = add_columns(
        df, when(~is_simple, url_col), "_rewritten string", canonicalize_batch
    )
    canonical_url = coalesce(
        "_rewritten", regexp_replace(url_col, _SIMPLE_URL_PATTERN, "$1$2")
    )
    return rewritten.withColumn(out, canonical_url).drop("_rewritten")


def canonicalize_url(url: str) -> str:
    """Canonicalize any string as a URL. If it has no host, the result's host part is empty."""
    host, path, query = _URL_PATTERN.match(re.sub("[\t\n\r]", "", url).strip()).groups()
    segments = []
    for segment in re.split(r"[/\\]", path):
        segment = _normalize_percent_encoding(segment, _SAFE_IN_SEGMENT)
        if segment == "..":
            del segments[-1:]
        elif segment not in ("", "."):
            segments.append(segment)
    parameters = {
        "=".join(
            _normalize_percent_encoding(part, _SAFE_IN_PARAMETER)
            for part in parameter.split("=", 1)
        )
        for parameter in query.replace("+", " ").split("&")
    }
    base_url = "/".join([_canonicalize_host(host), *segments])
    return f"{base_url}?{'&'.join(sorted(parameters - {''}))}".removesuffix("?")


def _normalize_percent_encoding(text: str, safe: str) -> str:
    return quote(unquote_to_bytes(text), safe)


def _canonicalize_host(host: str) -> str:
    normalized = unicodedata.normalize("NFKC", unquote(host)).lower().replace("。", ".")
    hostname = "".join(
        char for char in normalized if unicodedata.category(char) != "Cf"
    ).strip("*.")
    with suppress(ValueError, OSError):
        if hostname.startswith("["):
            return f"[{ipaddress.IPv6Address(hostname[1:-1])}]"
        if _NUMERIC_HOST_PATTERN.fullmatch(hostname):
            return str(ipaddress.IPv4Address(socket.inet_aton(hostname)))
    return ".".join(quote(_to_ascii_label(label), "") for label in hostname.split("."))


def _to_ascii_label(label: str) -> str:
    """Punycode-encode a non-ASCII label.

    Labels over 63 characters cannot be registered and are left for the caller to percent-encode.
    """
    if label.isascii() or len(label) > 63:
        return label
    return f"xn--{label.encode('punycode').decode()}"
