"""Column expressions that extract text and metadata from HTML and URLs. Each returns null for a missing value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches boilerplate elements, comments, tags and character references, in that order.
_NON_CONTENT_PATTERN = r"(?is)<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^(?:[^:/?#]*+://)?+(?:[^/?#@]*+@)?+([^/?#:]*[^/?#:.])"
# Many country-code TLDs register names under these second-level domains, e.g. example.co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)


def _found(text: Column, pattern: str) -> Column:
    return F.lower(F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")))


def extract_visible_text(html: Column) -> Column:
    return F.regexp_replace(html, _NON_CONTENT_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Extract the language code from the root element or a meta tag, without the region subtag."""
    return F.coalesce(*(_found(html, pattern) for pattern in _LANGUAGE_PATTERNS))


def extract_host(url: Column) -> Column:
    return _found(url, _HOST_PATTERN)


def extract_domain(host: Column) -> Column:
    """Extract the registered domain of a host. A hostname without dots is returned unchanged."""
    return F.coalesce(_found(host, _DOMAIN_PATTERN), host)


def extract_tld(host: Column) -> Column:
    return _found(host, r"\.([^.]++)$")
