"""Extract the redirect and canonical URLs declared in a page's HTML."""

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

# Comments and scripts are matched too, with an empty group, so that tags inside them are skipped.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|((?:base\s|link\s(?=[^<>]*canonical)|meta\s(?=[^<>]*refresh))[^<>]*>))"
)
_REFRESH = re.compile(r"""(?is)\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""")


def extract_link_targets(url: Column, html: Column) -> Column:
    """Return the absolute URLs of a page's canonical links and meta refreshes.

    Null input gives an empty array. Spark extracts the few candidate tags, so only those are parsed
    in Python.
    """

    @arrow_udf("array<string>")
    def resolve(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_targets, urls.to_pylist(), tags.to_pylist()),
            pa.list_(pa.string()),
        )

    tags = array_remove(regexp_extract_all(html, lit(_TAGS), 1), "")
    return resolve(make_valid_utf8(url), tags)


def _resolve_targets(url: str | None, tags: list[str] | None) -> list[str]:
    if not url or not tags:
        return []
    parser = _LinkTagParser()
    for tag in tags:
        parser.feed(f"<{tag}")
        parser.reset()
    base = _safe_urljoin(url, parser.bases[0]) if parser.bases else url
    return [
        target
        for reference in parser.references
        if (target := _safe_urljoin(base or url, reference))
    ]


def _safe_urljoin(base: str, reference: str) -> str | None:
    try:
        return urljoin(base, reference)
    except ValueError:
        return None


class _LinkTagParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.bases, self.references = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if refresh := _REFRESH.match(attributes.get("content", "")):
                self.references.append(refresh[1].strip())
        elif tag == "base" and attributes.get("href"):
            self.bases.append(attributes["href"])
        elif "canonical" in attributes.get(
            "rel", ""
        ).lower().split() and attributes.get("href"):
            self.references.append(attributes["href"])
