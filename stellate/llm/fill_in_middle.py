"""Texts rearranged so that a model learns to fill in their middle.

One match of a repeated group covers a whole text; the regex library keeps where every
repetition ended, which gives both the number of units and the places of the two cuts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stellate.llm.texts import blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = regex.compile("([A-Za-z]+|[^A-Za-z])*")


def rearrange(text: str, first: int, second: int, form: str) -> tuple[int, str, int | None, int | None, str]:
    """Cut a text after two numbers of units: ``(units, form, prefix and middle characters, result)``.

    The numbers are taken modulo the units plus one.  ``form`` is ``psm`` or ``spm`` for the
    order of the parts, or ``plain``; an empty text and one that holds a mark stay plain.
    """
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    if not text or form == "plain" or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = (ends[k - 1] if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    return n, form, a, b - a, prefix + suffix + middle if form == "psm" else suffix + prefix + middle


def restored(output: Column, form: Column) -> Column:
    """The text that a result was made from."""
    part = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output))


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
    plain_percent: int = 10, suffix_first_percent: int = 20,
) -> DataFrame:
    """The documents, all their columns in ``document``, rearranged.

    ``units`` counts runs of ASCII letters and single other characters.  A checksum of seed and id
    chooses the cuts and the ``form``, so reruns agree and repeated rows are treated alike;
    a NULL id counts as an empty one.  ``plain_percent`` of the texts stay as they are, and
    ``suffix_first_percent`` of the others begin with the suffix.  ``prefix_chars`` and
    ``middle_chars`` are NULL for plain texts.  A NULL text is an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    form = F.when(h[2] % 100 >= 100 - plain_percent, "plain").when(h[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    schema = T.StructType([
        T.StructField("document", docs.schema), T.StructField("units", T.LongType()), T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType())])
    arrow = to_arrow_schema(schema)
    place = docs.columns.index(text_col)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(place)
            for start, end, _, _ in blocks(texts):
                part = batch.slice(start, end - start)
                rows = zip(texts.slice(start, end - start).to_pylist(), *(part.column(c).to_pylist() for c in (1, 2, 3)))
                found = zip(*(rearrange(text or "", *choice) for text, *choice in rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, f.type) for c, f in zip(found, list(arrow)[1:]))],
                    names=arrow.names)

    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"), h[0].alias("first"), h[1].alias("second"), form.alias("form"),
    ).mapInArrow(cut, schema)
