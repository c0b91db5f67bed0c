"""Wiki link spans and their cleaning, as array expressions (no shuffle, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A link span: ``[[`` up to the first ``]]`` on the same line (lazy, never across a newline).
LINK_SPAN = r"\[\[([^\n]*?)\]\]"


def raw_spans(text: Column) -> Column:
    """All link spans of ``text`` left to right, unchanged (possibly empty or holding ``[[``).

    A ``[[`` without a ``]]`` later on its line opens nothing; scanning resumes
    after each closing ``]]``.
    """
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LINK_SPAN), 1)


def clean_target(span: Column) -> Column:
    """Cut a span at its first ``|``, then at its first ``#``; upper-case the first character."""
    cut = F.substring_index(F.substring_index(span, "|", 1), "#", 1)
    return F.concat(F.upper(F.substring(cut, 1, 1)), F.substring(cut, 2, 1 << 30))


def cleaned_links(text: Column) -> Column:
    """The kept link targets of ``text`` in order, repeats kept.

    Targets that are empty after cutting, or contain ``:`` (files, categories,
    interwiki links), are dropped.
    """
    cut = F.transform(
        raw_spans(text), lambda s: F.substring_index(F.substring_index(s, "|", 1), "#", 1)
    )
    kept = F.filter(cut, lambda t: (t != "") & ~t.contains(":"))
    return F.transform(kept, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30)))
