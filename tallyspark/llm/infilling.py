"""Fill-in-the-middle: documents cut in three, so that a model learns to fill gaps.

A text is cut into units, words with the white space before them.  Two seeded draws
choose where its prefix and its middle end.  The three pieces are then written in one
of two orders with a marker before each: prefix, suffix, middle ("psm") or suffix,
prefix, middle ("spm").  Other texts stay "plain".

The cutting works on whole Arrow batches: all units of a batch lie in one array with
the index of their text, their place in the text says which piece they belong to, and
the pieces are joined from the units left after filtering.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
# Texts that are cut, and those among them with the suffix first, of a hundred.
CUT_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

# Texts cut in one go have about this many bytes.
CHUNK_BYTES = 8 << 20

# NUL is written as NUL SOH inside texts, so that NUL STX can only be a cut.
_NUL, _WRITTEN_NUL, _CUT = "\x00", "\x00\x01", "\x00\x02"


def _draw(number: int, seed: int) -> Column:
    """The ``number``-th group of eight digits of the SHA-256 of seed and document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def _units(texts: pa.Array) -> pa.Array:
    """The units of each text as a list; an empty text has one empty unit."""
    marked = pc.replace_substring_regex(
        pc.replace_substring(texts, _NUL, _WRITTEN_NUL),
        r"([^\x20\x09-\x0D])([\x20\x09-\x0D])",
        rf"\1{_CUT}\2",
    )
    return pc.split_pattern(marked, _CUT)


def _remainder(value: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, divisor), divisor))


def _joined(units: pa.Array, chosen: pa.Array, sizes: pa.Array) -> pa.Array:
    """The ``chosen`` units joined again, ``sizes`` of them for each text."""
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(sizes)]).cast(pa.int32())
    lists = pa.ListArray.from_arrays(offsets, units.filter(chosen))
    return pc.replace_substring(pc.binary_join(lists, pa.scalar("", pa.large_string())), _WRITTEN_NUL, _NUL)


def _cut_texts(batch: pa.Table, cut_percent: int, suffix_first_percent: int) -> list[pa.Array]:
    texts = pc.fill_null(batch["text"].combine_chunks().cast(pa.large_string()), "")
    draws = [batch[f"draw{number}"].combine_chunks() for number in range(4)]
    empty = pc.equal(pc.binary_length(texts), 0)
    lists = _units(texts)
    listed = pc.list_value_length(lists).cast(pa.int64())
    count = pc.if_else(empty, 0, listed)
    ends = [_remainder(draw, pc.add(count, 1)) for draw in draws[:2]]
    first, last = pc.min_element_wise(*ends), pc.max_element_wise(*ends)

    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    starts = pc.subtract(pc.cumulative_sum(listed), listed)
    ordinals = pc.subtract(pa.array(np.arange(len(units))), starts.take(parents))
    in_prefix = pc.less(ordinals, first.take(parents))
    in_suffix = pc.greater_equal(ordinals, last.take(parents))
    prefix = _joined(units, in_prefix, first)
    middle = _joined(units, pc.invert(pc.or_(in_prefix, in_suffix)), pc.subtract(last, first))
    suffix = _joined(units, in_suffix, pc.subtract(listed, last))

    marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE)))
    plain = pc.or_(pc.or_(empty, marked), pc.greater_equal(_remainder(draws[2], 100), cut_percent))
    suffix_first = pc.less(_remainder(draws[3], 100), suffix_first_percent)
    form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    marks = [pa.scalar(mark, pa.large_string()) for mark in (PREFIX, SUFFIX, MIDDLE, "")]
    psm = pc.binary_join_element_wise(marks[0], prefix, marks[1], suffix, marks[2], middle, marks[3])
    spm = pc.binary_join_element_wise(marks[1], suffix, marks[0], prefix, marks[2], middle, marks[3])
    output = pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm))
    none = pa.scalar(None, pa.int64())
    lengths = [pc.if_else(plain, none, pc.utf8_length(piece).cast(pa.int64())) for piece in (prefix, middle)]
    return [batch["doc_id"].combine_chunks(), count, form.cast(pa.string()), *lengths, output.cast(pa.string())]


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Slices of ``batch`` with a bounded size of text each, or one row."""
    table = pa.Table.from_batches([batch])
    sizes = pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy()
    chunk_of = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_of, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
        yield table.slice(start, end - start)


def fill_in_middle(
    documents: DataFrame,
    seed: int = SEED,
    cut_percent: int = CUT_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Rewrite each document (``doc_id``, ``text``) for learning to fill gaps.

    Returns ``doc_id``, ``n`` (units), ``form`` ("plain", "psm" or "spm"),
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``.  Null texts
    count as empty; empty texts and those that hold a marker stay plain.  The draws
    depend on ``seed`` and ``doc_id`` alone, so repeated rows are cut alike; rows
    without an id share one draw.  Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch):
                columns = _cut_texts(chunk, cut_percent, suffix_first_percent)
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    drawn = documents.select("doc_id", "text", *(_draw(number, seed).alias(f"draw{number}") for number in range(4)))
    return drawn.mapInArrow(
        cut, f"doc_id {doc_id}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""

    def between(start: str, end: str | None) -> Column:
        after = F.split_part(output, F.lit(start), F.lit(2))
        return after if end is None else F.split_part(after, F.lit(end), F.lit(1))

    middle = between(MIDDLE, None)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
