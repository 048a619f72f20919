"""Fill-in-the-middle training texts, rearranged in batches by Arrow's own functions.

A text is a row of units: a word with the white space before it, or white space at the end.
It is cut into a prefix, a middle and a suffix.  Training texts give the middle last, so that
a model learns to write it from what stands on both sides of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks before the prefix, the suffix and the middle.  Texts that hold one of them stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A byte that UTF-8 never uses stands before every unit until they are split.
BORDER = b"\xff"
UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"
# Bytes of text that are split at a time.
SLICE = 8 << 20

RESULT = pa.struct([("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that the key and the seed decide alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _slices(batch: pa.StructArray) -> Iterator[pa.StructArray]:
    """Rows of a batch in slices of about ``SLICE`` bytes of text."""
    sizes = np.cumsum(pc.binary_length(batch.field("text")).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + SLICE, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def _pieces(text: pa.Array, draw: list[np.ndarray]) -> tuple[np.ndarray, list[pa.Array]]:
    """How many units every text has, and its prefix, middle and suffix."""
    units = pc.split_pattern(pc.replace_substring_regex(text, UNIT, BORDER + rb"\1"), BORDER)
    # What stands before the first border is empty and has ordinal 0.
    counts = pc.list_value_length(units).to_numpy() - 1
    parents, flat = pc.list_parent_indices(units).to_numpy(), pc.list_flatten(units)
    ordinals = np.arange(len(flat)) - (np.cumsum(counts + 1) - counts - 1)[parents]
    cuts = np.sort([d % (counts + 1) for d in draw], axis=0)
    pieces = []
    for after, upto in ((np.zeros_like(counts), cuts[0]), (cuts[0], cuts[1]), (cuts[1], counts)):
        role = (ordinals > after[parents]) & (ordinals <= upto[parents])
        begins = np.append(0, np.cumsum(upto - after))
        lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), flat.filter(pa.array(role)))
        pieces.append(pc.binary_join(lists, b"").cast(pa.string()))
    return counts, pieces


def _rearrange(batch: pa.StructArray) -> pa.StructArray:
    form = batch.field("form")
    counts, (prefix, middle, suffix) = _pieces(batch.field("text"), [batch.field(c).to_numpy() for c in ("first", "second")])
    plain = pc.equal(form, "plain")
    arranged = pc.if_else(
        pc.equal(form, "psm"),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
    )
    lengths = [pc.if_else(plain, None, pc.utf8_length(piece).cast(pa.int64())) for piece in (prefix, middle)]
    output = pc.if_else(plain, batch.field("text").cast(pa.string()), arranged)
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), *lengths, output], fields=list(RESULT))


def _arrange(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        parts = [_rearrange(part) for part in _slices(batch)]
        yield pa.concat_arrays(parts) if parts else pa.array([], RESULT)


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80
) -> DataFrame:
    """Every row of ``docs`` as a training text: key, n, form, prefix_chars, middle_chars, output.

    ``percent`` of the texts are rearranged, and ``suffix_first`` percent of those as form
    ``spm``: suffix, prefix, middle.  The others are ``psm``: prefix, suffix, middle.  The
    rest, empty and null texts, and texts that hold a mark already are ``plain``: output is
    the text itself and the two lengths, in characters, are null.  n is the number of
    units.  The key and the seed alone decide; rows that repeat a key are cut alike, and
    rows without one as if it were empty.  Bytes that are not UTF-8 become U+FFFD.
    """
    first, second, third, fourth = draws(F.col(key), seed)
    whole = F.make_valid_utf8(F.coalesce(F.col(text), F.lit("")))
    marked = F.contains("_text", F.lit(PREFIX)) | F.contains("_text", F.lit(SUFFIX)) | F.contains("_text", F.lit(MIDDLE))
    form = (
        F.when((F.col("_text") == "") | marked | (third % 100 >= percent), "plain")
        .when(fourth % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    texts = docs.select(F.col(key), whole.alias("_text")).withColumn("form", form)
    arrange = F.arrow_udf(_arrange, "n long, prefix_chars long, middle_chars long, output string")
    parts = F.struct(F.col("_text").cast("binary").alias("text"), "form", first.alias("first"), second.alias("second"))
    return texts.select(key, "form", arrange(parts).alias("_found")).select(
        key, "_found.n", "form", "_found.prefix_chars", "_found.middle_chars", "_found.output"
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    def between(left: str, right: str) -> Column:
        return F.substring_index(F.substring_index(output, left, -1), right, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
