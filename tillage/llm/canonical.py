"""Canonicalize URL hosts and paths, based on RFC 3986, section 6.2."""

from __future__ import annotations

import re
import string

import pyarrow as pa
import pyarrow.compute as pc

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Characters that are equivalent to their percent-encoded form.
UNRESERVED = frozenset(string.ascii_letters + string.digits + "-._~")

_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})")
_PORT = re.compile(r":[0-9]*\Z")
_MAYBE_NON_CANONICAL = r"%|/[./]|^[^/]*([@:]|\./)|^[^/]+$"


def canonicalize_urls(urls: pa.Array) -> pa.Array:
    """Apply ``canonical_url`` to each URL, given as a lowercase host followed by its path.

    A vectorized check skips most URLs, which are already canonical.
    """
    may_change = pc.match_substring_regex(urls, _MAYBE_NON_CANONICAL)
    canonicalized = pa.array(
        map(canonical_url, urls.filter(may_change).to_pylist()), urls.type
    )
    return pc.replace_with_mask(urls, may_change, canonicalized)


def canonical_url(url: str) -> str:
    """Return the canonical form of a host and path.

    Strips userinfo, the port and trailing dots from the host, decodes unnecessary percent-encoding, and resolves
    empty, ``.`` and ``..`` segments. A missing path becomes ``/``, and ``..`` never goes above the root.
    An empty URL stays empty.
    """
    authority, _, path = _ESCAPE.sub(_normalize_escape, url).partition("/")
    host = _PORT.sub("", authority.rpartition("@")[2]).rstrip(".").translate(TO_LOWER)
    segments, resolved_segments = path.split("/"), []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment not in ("", "."):
            resolved_segments.append(segment)
    if segments[-1] in ("", ".", ".."):
        resolved_segments.append("")
    return url and "/".join([host, *resolved_segments])


def _normalize_escape(escape: re.Match) -> str:
    character = chr(int(escape[1], 16))
    return character if character in UNRESERVED else escape[0].upper()
