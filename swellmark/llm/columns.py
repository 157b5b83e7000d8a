"""Column expressions for text and text spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{NON_SPACE}+"), 0)


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for each array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def format_spans(spans: Column) -> Column:
    """Format an array of spans as the string ``kind:start:end,kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
