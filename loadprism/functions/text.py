"""Normalization of paths, URLs and error messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    trim,
    url_decode,
    url_encode,
)

_ID_SEGMENT_PATTERN = r"/(?:[0-9]++|[0-9a-fA-F]{16,}+)(?![^/])"
_AUTHORITY_PATTERN = r"\A[A-Za-z]++://([^/?#]*+)"
_PORT_PATTERN = r":[0-9]++\z"


def normalize_endpoint(path: Column | str) -> Column:
    """Replace each numeric or long hexadecimal path segment with ``{id}``."""
    # Temporarily prepend a slash so the regex can start with a literal, which is much faster to search for.
    return substr(
        regexp_replace(concat(lit("/"), path), _ID_SEGMENT_PATTERN, "/{id}"), lit(2)
    )


def extract_authority(url: Column | str) -> Column:
    """Return the authority component of an absolute URL, or an empty string for other URLs."""
    return regexp_extract(url, _AUTHORITY_PATTERN, 1)


def extract_host(url_authority: Column | str) -> Column:
    """Return the lowercase host of a URL authority, without user info or port, or null if it is empty."""
    host = regexp_replace(substring_index(url_authority, "@", -1), _PORT_PATTERN, "")
    return nullif(lower(host), lit(""))


def first_line(message: Column | str) -> Column:
    """Return the first line of a message, dropping any stack trace that follows."""
    return substring_index(message, "\n", 1)


def error_signature(message: Column | str) -> Column:
    """Return the first line of a message, lowercased, with numbers masked and whitespace collapsed."""
    masked = regexp_replace(lower(first_line(message)), "[0-9]+", "#")
    return trim(regexp_replace(masked, r"[ \t\r]+", " "))


def extract_parent_dir(path: Column | str) -> Column:
    """Return the path up to its last slash, or an empty string if it has none."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def extract_run_name(dump_path: Column | str) -> Column:
    """Return a dump's file name without its four-character extension."""
    file_name = substring_index(dump_path, "/", -1)
    return left(file_name, length(file_name) - len(".sql"))


def encode_partition_value(text: Column | str) -> Column:
    """Encode text as an ASCII partition value that is safe on any file system and in any locale.

    Letters, digits, spaces and ``._-`` are preserved; every other byte is escaped as a tilde and two hex digits.
    """
    encoded = url_encode(text)
    for old, new in (("*", "%2A"), ("%", "~"), ("+", " ")):
        encoded = replace(encoded, lit(old), lit(new))
    return encoded


def decode_partition_value(value: Column | str) -> Column:
    """Invert ``encode_partition_value``. Null decodes to an empty string, as Spark reads empty values back as null."""
    return url_decode(replace(coalesce(value, lit("")), lit("~"), lit("%")))
